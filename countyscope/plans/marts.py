"""The marts layer: the county dimension and the county-by-measure fact table."""

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyscope.domain import DEMOGRAPHIC_FIGURES, QUARTILE_FIGURES, SIZE_TIERS
from countyscope.functions.labels import tier_label
from countyscope.operators.levels import with_percent_ranks
from countyscope.operators.ordering import with_tiles
from countyscope.plans.staging import (
    join_census,
    read_demographics,
    read_estimates,
    stage_stored_estimates,
    get_version_columns,
)
from countyscope.schemas import KEY_COLUMN
from countyscope.session import run_concurrently
from countyscope.settings import KEY_WIDTH_CONF, get_key_width
from countyscope.sources.tables import resolve_raw_path, read_raw
from countyscope.storage.files import Folder
from countyscope.storage.tables import StoredTable
from countyscope.storage.workspace import (
    materialize,
    materialize_as_parquet,
    create_scratch_folder,
)

log = logging.getLogger(__name__)

RANK_SCOPES = {
    "national_pct_rank": ("measure_id",),
    "state_pct_rank": ("measure_id", "state_abbr"),
}

# Fact columns that rank a row against all the others. Each kind requires a separate pass.
RANKING_COLUMNS = (*RANK_SCOPES, *QUARTILE_FIGURES)

ESTIMATE_FACT_COLUMNS = (
    "county_fips",
    "measure_id",
    "county_name",
    "state_abbr",
    "state_name",
    "data_year",
    "measure_category",
    "measure_name",
    "measure_short",
    "prevalence_pct",
    "ci_low",
    "ci_high",
    "total_population",
    "population_18_plus",
)
COUNTY_FACT_COLUMNS = (
    *DEMOGRAPHIC_FIGURES,
    *QUARTILE_FIGURES,
    "population_size_category",
)
FACT_COLUMNS = (
    *ESTIMATE_FACT_COLUMNS,
    *DEMOGRAPHIC_FIGURES,
    *RANKING_COLUMNS,
    "population_size_category",
    "has_acs_data",
)


class KeyMismatchError(ValueError):
    """Raised when the estimates and census data are both non-empty but share no join keys."""


class MissingMartError(FileNotFoundError):
    """Raised when a required mart has not been built."""


def county_dimension(
    demographics: DataFrame, ranking_columns: Collection[str] = RANKING_COLUMNS
) -> DataFrame:
    """Build the county dimension with national quartiles and a population size tier.

    Quartiles are ascending, so 1 is the lowest income or the lowest uninsured rate. Suppressed
    values sort highest, placing them in the top quartile and the largest size tier.
    """
    metrics = {
        name: metric
        for name, metric in QUARTILE_FIGURES.items()
        if name in ranking_columns
    }
    with_quartiles = with_tiles(
        demographics.drop("county_code"), metrics, "county_fips", tiles=4
    )
    size_tier = tier_label(F.col("total_population"), SIZE_TIERS)
    return with_quartiles.withColumn("population_size_category", size_tier)


def rank_estimates(
    estimates: DataFrame, ranking_columns: Collection[str] = RANKING_COLUMNS
) -> DataFrame:
    """Add the national and state percent rank of every estimate within its measure.

    Counties with no census data or a null value are included, so filtering ``estimates`` by
    anything but the measure would change the ranks.
    """
    scopes = {
        name: keys for name, keys in RANK_SCOPES.items() if name in ranking_columns
    }
    return with_percent_ranks(estimates, "prevalence_pct", scopes)


def assemble_fact(
    estimates: DataFrame, dimension: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Join estimates to the dimension's census columns, preserving any existing rank columns."""
    county_columns = [name for name in COUNTY_FACT_COLUMNS if name in dimension.columns]
    fact = join_census(estimates, dimension, county_columns)
    available_columns = set(fact.columns)
    return fact.select(
        *(name for name in FACT_COLUMNS if name in available_columns), *keep
    )


def _require_shared_keys(fact: DataFrame, dimension: DataFrame) -> None:
    fact_keys, census_keys = (df.select("county_fips") for df in (fact, dimension))
    if (
        fact.filter("has_acs_data").isEmpty()
        and fact_keys.first()
        and census_keys.first()
    ):
        raise KeyMismatchError(
            f"No estimate key, such as {fact_keys.first()[0]}, is a census key, such as "
            f"{census_keys.first()[0]}. Is {KEY_WIDTH_CONF}={get_key_width(fact_keys.sparkSession)} right?"
        )


def health_fact(raw: DataFrame, dimension: DataFrame) -> DataFrame:
    """Build the fact table: one row per current estimate, with ranks, demographics and tiers.

    The raw version columns are appended so that incremental updates can compare against them.
    Rows are shuffled once, by county, and stay in that order, which lets Parquet store a county's
    name and demographics once for all its measures.
    """
    version_columns = get_version_columns(raw)
    staged = stage_stored_estimates(
        raw, keep=version_columns, columns=ESTIMATE_FACT_COLUMNS
    )
    unranked = materialize_as_parquet(
        assemble_fact(staged, dimension, keep=version_columns)
    )
    ranked, _ = run_concurrently(
        raw.sparkSession,
        lambda: rank_estimates(unranked),
        lambda: _require_shared_keys(unranked, dimension),
    )
    return ranked.select(*FACT_COLUMNS, *version_columns)


class Marts:
    """The dimension and fact tables written under a folder by a build or refresh."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.dimension_table = StoredTable(spark, f"{folder}/marts/county_dimension")
        self.fact_table = StoredTable(spark, f"{folder}/marts/health_fact")

    @classmethod
    def stored_or_built(cls, spark: SparkSession, data_dir: str) -> "Marts":
        """Return the stored marts, or build them from the raw tables in a scratch folder."""
        if (stored := cls(spark, data_dir)).fact_table.exists():
            return stored
        built = cls(spark, create_scratch_folder(spark))
        dimension = built.dimension_table.replace(load_dimension(spark, data_dir))
        built.fact_table.replace(
            health_fact(read_raw(spark, data_dir, "places_county"), dimension)
        )
        return built

    def _read(self, table: StoredTable, raw_tables: Collection[str]) -> DataFrame:
        if not table.exists():
            raise MissingMartError(
                f"There is no mart at {table.location}; run build_all_models first"
            )
        built_at = Folder(self.spark, *table.folders()).modified()
        for name in raw_tables:
            raw_folder = Folder(
                self.spark, resolve_raw_path(self.spark, self.folder, name)
            )
            if raw_folder.exists() and raw_folder.modified() > built_at:
                log.warning(
                    "%s is older than the raw table %s; rebuild it",
                    table.location,
                    name,
                )
        return table.read()

    def dimension(self) -> DataFrame:
        return self._read(self.dimension_table, ["acs_county"])

    def fact(self) -> DataFrame:
        return self._read(self.fact_table, KEY_COLUMN).select(*FACT_COLUMNS)


def read_stored_fact(spark: SparkSession, folder: str) -> DataFrame | None:
    """Read the fact table stored under ``folder``, or return ``None`` if it does not exist."""
    marts = Marts(spark, folder)
    return marts.fact() if marts.fact_table.exists() else None


def load_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored county dimension, or compute it from the raw census table if missing."""
    marts = Marts(spark, data_dir)
    if marts.dimension_table.exists():
        return marts.dimension()
    return county_dimension(read_demographics(spark, data_dir))


def load_ranked_estimates(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] | None,
    needs: Collection[str],
) -> DataFrame:
    """Load the estimates side of :func:`load_fact`, for queries that use no census columns."""
    if (stored := read_stored_fact(spark, data_dir)) is not None:
        return stored
    estimates = read_estimates(spark, data_dir, measures)
    partition_keys = {
        key for name, keys in RANK_SCOPES.items() if name in needs for key in keys
    }
    if not partition_keys:
        return estimates
    required = {"county_fips", "prevalence_pct", *partition_keys, *needs}
    staged = materialize(
        estimates.select([name for name in ESTIMATE_FACT_COLUMNS if name in required])
    )
    return rank_estimates(staged, needs)


def load_fact_parts(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] | None,
    needs: Collection[str],
) -> list[DataFrame]:
    """Load the ranked estimates and dimension that :func:`load_fact` joins if no fact is stored."""
    return run_concurrently(
        spark,
        lambda: load_ranked_estimates(spark, data_dir, measures, needs),
        lambda: county_dimension(read_demographics(spark, data_dir), needs),
    )


def load_fact(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] | None = None,
    needs: Collection[str] = (),
) -> DataFrame:
    """Read the stored fact table, or compute rows for ``measures`` from raw tables if missing.

    When using raw tables, only the rank and quartile columns listed in ``needs`` are computed, to
    avoid a full build for a single query. Ranking scans the estimates twice, so they are
    materialized; if ``needs`` includes a rank, it must also list the estimate columns to keep.
    """
    if (stored := read_stored_fact(spark, data_dir)) is not None:
        return stored
    return assemble_fact(*load_fact_parts(spark, data_dir, measures, needs))
