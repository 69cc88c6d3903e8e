"""Parsing of hand-off CSV files, stored one per row or read by path, each with its own header.

Spark's CSV reader applies one column order to all files and pads ragged records, so the files are
parsed with expressions instead, and their columns are matched by header name, ignoring case.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countyscope.functions.documents import (
    prevent_inlining,
    parse_csv_fields,
    split_csv_records,
    header_indices,
)
from countyscope.functions.labels import first_match
from countyscope.functions.parsing import is_integer_string, parse_columns, parse_number
from countyscope.operators.joins import join_lookup
from countyscope.schemas import CENSUS_RECORD_SCHEMA, ESTIMATE_RECORD_SCHEMA
from countyscope.session import run_concurrently
from countyscope.sources.csv_folder import CsvFolder
from countyscope.sources.csv_paths import read_csv_records
from countyscope.sources.tables import read_table
from countyscope.storage.tables import StoredTable
from countyscope.storage.workspace import materialize, resolve_output_folder

# The target raw table and the record schema of each dataset.
RAW_TABLE_BY_DATASET = {"places": "places_county", "acs": "acs_county"}
RECORD_SCHEMAS = {"places": ESTIMATE_RECORD_SCHEMA, "acs": CENSUS_RECORD_SCHEMA}

# Numeric-looking codes that must stay strings to preserve leading zeros.
TEXT_COLUMNS = ("locationid", "fips", "state", "county")

# A hand-off file is later read as one value, so it is limited to a few megabytes.
RECORDS_PER_FILE = 20_000


def get_handoff_folder(spark: SparkSession, folder: str, dataset: str) -> CsvFolder:
    """Return a dataset's hand-off folder under an ingest job's output folder."""
    return CsvFolder(spark, f"{folder}/handoff", dataset, RECORDS_PER_FILE)


def read_files_as_rows(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """Read each CSV file as a row in the ``csv_files`` schema, using its path hash as its ID."""
    return spark.read.text(path, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.lit(dataset).alias("dataset"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("written_at"),
        F.col("value").alias("csv_text"),
    )


def read_handoff_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the files written by the ingest jobs, falling back to the ``csv_files`` table."""
    dataset_files = [
        read_files_as_rows(spark, folder.location, dataset)
        for dataset in RAW_TABLE_BY_DATASET
        if (folder := get_handoff_folder(spark, data_dir, dataset)).exists()
    ]
    return (
        reduce(DataFrame.union, dataset_files)
        if dataset_files
        else read_table(spark, data_dir, "csv_files")
    )


def select_by_dataset(build_column: Callable[[str], Column]) -> Column:
    """Select the column expression that matches each row's dataset."""
    cases = (
        F.when(F.col("dataset") == dataset, build_column(dataset))
        for dataset in RAW_TABLE_BY_DATASET
    )
    return F.coalesce(*cases)


def parse_csv_records(records: DataFrame) -> DataFrame:
    """Parse each ``record`` into ``fields`` and validate their count against the file's ``header``.

    Record 0 is the header and represents the file itself. A data record is flagged ``sound`` if it
    has as many fields as the header, and ``rejected`` otherwise. For valid records, ``texts`` holds
    the fields in declared schema order, with null for empty or missing fields.
    """

    def get_field(index: Column) -> Column:
        text = F.get("fields", index)
        return F.when(text != "", text)

    is_data = F.col("record_no") > 0
    matches_header = F.size("fields") == F.size("header")
    return records.withColumn(
        "fields", prevent_inlining(parse_csv_fields(F.col("record")))
    ).select(
        "file_id",
        "dataset",
        "record_no",
        (is_data & matches_header).alias("sound"),
        (is_data & ~matches_header).alias("rejected"),
        "header",
        "fields",
        F.when(is_data & matches_header, F.transform("slots", get_field)).alias(
            "texts"
        ),
    )


def _with_header(files: DataFrame, first_record: Column) -> DataFrame:
    """Add each file's ``header``, and the header indices of its declared columns as ``slots``."""
    indices = select_by_dataset(
        lambda dataset: header_indices(F.col("header"), RECORD_SCHEMAS[dataset].names)
    )
    return files.withColumn(
        "header", parse_csv_fields(F.lower(first_record))
    ).withColumn("slots", indices)


def parse_csv_files(files: DataFrame) -> DataFrame:
    """Apply :func:`parse_csv_records` to each distinct estimate or census file, even if empty."""
    known_files = files.filter(F.col("dataset").isin(*RAW_TABLE_BY_DATASET))
    deduplicated = known_files.dropDuplicates(["file_id", "dataset"])
    with_records = deduplicated.withColumn(
        "records", prevent_inlining(split_csv_records(F.col("csv_text")))
    )
    return parse_csv_records(
        _with_header(with_records, F.get("records", 0))
        .select("*", F.posexplode_outer("records").alias("index", "record"))
        .withColumn("record_no", F.coalesce("index", F.lit(0)))
    )


def parse_csv_paths(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Apply :func:`parse_csv_records` to each dataset's file or folder, of any size or origin."""

    def parse_dataset(dataset: str) -> DataFrame:
        records = read_csv_records(spark, paths[dataset]).withColumn(
            "dataset", F.lit(dataset)
        )
        # Most files share a few layouts, so join on a hash to avoid a header per file in lookups.
        header_hash = F.xxhash64("record").alias("layout")
        header_records = materialize(
            records.filter("record_no = 0").select("*", header_hash)
        )
        layouts = header_records.select("layout", "dataset", "record").distinct()
        headers = _with_header(layouts, F.col("record")).select(
            "layout", "header", "slots"
        )
        with_layout = join_lookup(
            records, header_records.select("file_id", "layout"), ["file_id"]
        )
        return parse_csv_records(join_lookup(with_layout, headers, ["layout"]))

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(parse_dataset, name) for name in paths)),
    )


def materialize_parsed_files(files: DataFrame) -> DataFrame:
    """Materialize :func:`parse_csv_files` for reuse. Valid records keep only ``texts``."""
    diagnostic_columns = {
        name: F.when(~F.col("sound"), F.col(name)) for name in ("header", "fields")
    }
    return materialize(parse_csv_files(files).withColumns(diagnostic_columns))


def field_text(dataset: str, name: str) -> Column:
    """Return the raw text of a declared column from a dataset's :func:`parse_csv_files` rows."""
    return F.get("texts", RECORD_SCHEMAS[dataset].names.index(name))


def cast_to_declared_schema(parsed: DataFrame, dataset: str) -> DataFrame:
    """Cast a dataset's valid records to its declared schema, leaving string values unchanged."""
    schema = RECORD_SCHEMAS[dataset]
    raw_values = parsed.filter(F.col("sound") & (F.col("dataset") == dataset)).select(
        "file_id",
        "record_no",
        *(field_text(dataset, name).alias(name) for name in schema.names),
    )
    return parse_columns(raw_values, schema)


def cast_to_inferred_schema(
    parsed: DataFrame, dataset: str, types: Mapping[str, str]
) -> DataFrame:
    """Cast a dataset's valid records to the given column types. All values must be castable."""
    headers = parsed.filter("record_no = 0").select("header").distinct()
    layouts = headers.withColumn("slots", header_indices(F.col("header"), list(types)))
    raw_values = F.transform("slots", lambda index: F.get("fields", index))
    records = parsed.filter(F.col("sound") & (F.col("dataset") == dataset))
    columns = [
        F.nullif(F.col("texts")[index], F.lit("")).cast(data_type).alias(name)
        for index, (name, data_type) in enumerate(types.items())
    ]
    with_layout = join_lookup(records, layouts, ["header"])
    return with_layout.select(prevent_inlining(raw_values).alias("texts")).select(
        columns
    )


def rejected_records(parsed: DataFrame) -> DataFrame:
    """Return the records with the wrong number of fields, along with their file's header."""
    return parsed.filter("rejected").select(
        "file_id", "dataset", "record_no", "header", "fields"
    )


def infer_column_types(
    parsed: DataFrame, text_columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Infer each column's narrowest type (``bigint``, ``double`` or ``string``) from all values.

    An empty field rules out ``bigint``, and ``text_columns`` are always strings.
    """
    is_header = F.col("record_no") == 0
    cells = parsed.filter(is_header | F.col("sound")).select(
        "dataset",
        is_header.alias("is_header"),
        F.inline(
            F.arrays_zip(
                F.when(is_header, F.array_distinct("header")).otherwise(
                    F.col("header")
                ),
                F.when(is_header, F.array()).otherwise(F.col("fields")),
            )
        ).alias("column_name", "text"),
    )
    text = F.col("text")
    column_stats = cells.groupBy("dataset", "column_name").agg(
        F.count_if("is_header").alias("file_count"),
        F.count_if(text != "").alias("value_count"),
        F.count_if(text == "").alias("empty_count"),
        F.count_if(is_integer_string(text)).alias("whole_numbers"),
        F.count(parse_number(text)).alias("numbers"),
    )
    value_count = F.col("value_count")
    all_integers = (
        (value_count > 0)
        & (F.col("empty_count") == 0)
        & (F.col("whole_numbers") == value_count)
    )
    type_rules = [
        (F.col("column_name").isin([name.lower() for name in text_columns]), "string"),
        (all_integers, "bigint"),
        (F.col("numbers") == value_count, "double"),
    ]
    return column_stats.select(
        "dataset",
        "column_name",
        first_match(type_rules, "string").alias("inferred_type"),
        "file_count",
        "value_count",
        "empty_count",
    )


def run_read_estimate_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read all estimate files into one typed table, and write malformed records separately."""
    folder = resolve_output_folder(spark, output_dir, "estimate_files")
    files = read_handoff_files(spark, data_dir).filter("dataset = 'places'")
    parsed = materialize_parsed_files(files)
    StoredTable(spark, f"{folder}/rejected_records").replace(rejected_records(parsed))
    return cast_to_declared_schema(parsed, "places")


def run_infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a type for every column of the hand-off files from all of its values."""
    return infer_column_types(parse_csv_files(read_handoff_files(spark, data_dir)))
