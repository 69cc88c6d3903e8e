"""Year-over-year and release-over-release comparisons of estimates."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countyscope.functions.exact import rounded_mean
from countyscope.functions.keys import state_code
from countyscope.operators.latest import first_per_key, first_per_stored_key
from countyscope.plans.staging import (
    ESTIMATE_KEY,
    convert_estimates,
    version_desc_order,
    get_version_columns,
)
from countyscope.sources.handoff import (
    read_handoff_files,
    parse_csv_files,
    cast_to_declared_schema,
)
from countyscope.sources.tables import read_raw
from countyscope.storage.catalog import publish_table
from countyscope.storage.tables import StoredTable
from countyscope.storage.workspace import resolve_output_folder

YEARLY_KEY = (*ESTIMATE_KEY, "data_year")


def stage_yearly_estimates(raw: DataFrame, stored: bool = True) -> DataFrame:
    """Stage raw estimates, keeping the latest version per county, measure and year.

    With ``stored=False`` the input is scanned only once, which suits data parsed on the fly.
    """
    deduplicate = first_per_stored_key if stored else first_per_key
    version_columns = get_version_columns(raw)
    valid_rows = raw.filter(F.col("measureid").isNotNull() & F.col("year").isNotNull())
    staged = convert_estimates(valid_rows, keep=version_columns)
    return deduplicate(staged, YEARLY_KEY, version_desc_order(version_columns)).drop(
        *version_columns
    )


def year_over_year_change(yearly: DataFrame) -> DataFrame:
    """Compare each yearly estimate with that of the immediately preceding year.

    ``intervals_apart`` is true when the two confidence intervals do not overlap, meaning the
    change is unlikely to be noise.
    """
    window = Window.partitionBy(*ESTIMATE_KEY).orderBy("data_year")
    is_consecutive_year = (
        F.col("data_year").cast("long") - F.lag("data_year").over(window) == 1
    )

    def get_prior_year_value(column: str) -> Column:
        return F.when(is_consecutive_year, F.lag(column).over(window))

    increased = F.col("ci_low") > get_prior_year_value("ci_high")
    decreased = get_prior_year_value("ci_low") > F.col("ci_high")
    return yearly.select(
        *YEARLY_KEY,
        "prevalence_pct",
        get_prior_year_value("prevalence_pct").alias("previous_pct"),
        (F.col("prevalence_pct") - get_prior_year_value("prevalence_pct")).alias(
            "change_points"
        ),
        F.when(
            increased.isNotNull() & decreased.isNotNull(), increased | decreased
        ).alias("intervals_apart"),
    )


def compute_state_trends(changes: DataFrame) -> DataFrame:
    """Aggregate :func:`year_over_year_change` by state, over counties with values in both years.

    Comparing the same counties prevents a change in coverage from appearing as a trend.
    """
    change = F.col("change_points")
    is_significant = F.col("intervals_apart")
    return (
        changes.filter(change.isNotNull())
        .groupBy(
            state_code(F.col("county_fips")).alias("state_fips"),
            "measure_id",
            "data_year",
        )
        .agg(
            F.count("*").alias("paired_counties"),
            rounded_mean(change, 7).alias("avg_change_points"),
            F.count_if(is_significant & (change > 0)).alias("clearly_up"),
            F.count_if(is_significant & (change < 0)).alias("clearly_down"),
        )
    )


def compare_releases(archived: DataFrame, loaded: DataFrame) -> DataFrame:
    """Summarize the overlap and revisions between two releases, per measure and year."""

    def nest_prevalence(yearly: DataFrame, alias: str) -> DataFrame:
        return yearly.select(*YEARLY_KEY, F.struct("prevalence_pct").alias(alias))

    joined = nest_prevalence(archived, "old").join(
        nest_prevalence(loaded, "new"), list(YEARLY_KEY), "full"
    )
    old, new = F.col("old"), F.col("new")
    in_both = old.isNotNull() & new.isNotNull()
    is_revised = in_both & ~old["prevalence_pct"].eqNullSafe(new["prevalence_pct"])
    revision = F.abs(new["prevalence_pct"] - old["prevalence_pct"])
    return joined.groupBy("measure_id", "data_year").agg(
        F.count_if(in_both).alias("in_both"),
        F.count_if(new.isNull()).alias("archived_only"),
        F.count_if(old.isNull()).alias("loaded_only"),
        F.count_if(is_revised).alias("revised"),
        rounded_mean(revision, 7).alias("avg_revision"),
        F.max(revision).alias("max_revision"),
    )


def run_year_over_year_change(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild and publish the full time series with year-over-year changes."""
    folder = resolve_output_folder(spark, output_dir, "models")
    series_table = StoredTable(spark, f"{folder}/marts/health_time_series")
    raw = read_raw(spark, data_dir, "places_county")
    series_table.replace(year_over_year_change(stage_yearly_estimates(raw)))
    return publish_table("marts.health_time_series", series_table)


def run_state_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean year-over-year change per state, measure and year."""
    raw = read_raw(spark, data_dir, "places_county")
    return compute_state_trends(year_over_year_change(stage_yearly_estimates(raw)))


def run_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the archived release in the hand-off files with the loaded one."""
    archived = cast_to_declared_schema(
        parse_csv_files(read_handoff_files(spark, data_dir)), "places"
    )
    loaded = read_raw(spark, data_dir, "places_county")
    return compare_releases(
        stage_yearly_estimates(archived, stored=False), stage_yearly_estimates(loaded)
    )
