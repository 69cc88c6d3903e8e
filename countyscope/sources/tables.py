"""Readers for the Parquet input tables in a data folder, and helpers for small constant tables."""

import hashlib
from collections.abc import Iterable, Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from countyscope.domain import ALL_MEASURES, BIENNIAL_MEASURES, ESTIMATE_YEARS
from countyscope.schemas import INPUT_TABLE_SCHEMAS
from countyscope.settings import get_key_width
from countyscope.storage.files import Folder
from countyscope.storage.tables import StoredTable


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table (a single file or a folder of files) with its declared schema."""
    return spark.read.schema(INPUT_TABLE_SCHEMAS[name]).parquet(
        table_path(data_dir, name)
    )


def get_raw_table(spark: SparkSession, folder: str, name: str) -> StoredTable:
    """Return the raw table that a load or refresh writes under its output folder."""
    return StoredTable(spark, f"{folder}/raw/{name}")


def resolve_raw_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of the raw table written by a load, falling back to the input table."""
    stored_paths = get_raw_table(spark, data_dir, name).folders()
    return stored_paths[0] if stored_paths else table_path(data_dir, name)


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the raw table written by a load, falling back to the input table."""
    raw_table = get_raw_table(spark, data_dir, name)
    return raw_table.read() if raw_table.exists() else read_table(spark, data_dir, name)


def read_raw_with_source_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    """Read a raw table with the schema in its files, or return ``None`` if it is missing."""
    path = resolve_raw_path(spark, data_dir, name)
    return spark.read.parquet(path) if Folder(spark, path).exists() else None


def read_catalog(
    spark: SparkSession, data_dir: str, catalog_dir: str | None = None
) -> DataFrame:
    """Return the accepted measures and their survey years.

    Sources, in order of precedence: ``catalog_dir``, the data folder, the published measures.
    """
    if catalog_dir or Folder(spark, table_path(data_dir, "measure_catalog")).exists():
        catalog = read_table(spark, catalog_dir or data_dir, "measure_catalog")
        return catalog.select("measure_id", "survey_year")
    earlier_year, later_year = ESTIMATE_YEARS
    published = [
        (name, earlier_year if name in BIENNIAL_MEASURES else later_year)
        for name in ALL_MEASURES
    ]
    return create_small_dataframe(
        spark, published, "measure_id string, survey_year int"
    )


def fingerprint_inputs(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Fingerprint the given input tables so a job can detect output already built from them."""
    signatures = [
        Folder(spark, table_path(data_dir, name)).signature() for name in names
    ]
    return hashlib.sha256(repr((signatures, get_key_width(spark))).encode()).hexdigest()


def spread(documents: DataFrame) -> DataFrame:
    """Repartition scanned documents to at least one partition per core before parsing.

    Text compresses so well that a single input split can take minutes to parse. Inputs that already
    have enough partitions, as any large input does, are not shuffled.
    """
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    if documents.rdd.getNumPartitions() >= parallelism:
        return documents
    return documents.repartition(parallelism)


def read_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of raw response bodies, partitioned for parallel parsing."""
    return spread(read_table(spark, data_dir, name))


def timestamp_ntz_literal(timestamp: datetime | str) -> Column:
    """Return a ``timestamp_ntz`` literal for comparisons independent of the session time zone."""
    return F.lit(str(timestamp)).cast("timestamp_ntz")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which avoids starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
