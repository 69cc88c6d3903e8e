"""Streaming jobs that process incoming estimate pages."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyscope.operators.joins import Lookup
from countyscope.plans.marts import county_dimension, load_ranked_estimates
from countyscope.plans.page_target import PageSink
from countyscope.plans.staging import (
    PAGE_VERSION_COLUMNS,
    convert_estimates,
    read_demographics,
)
from countyscope.session import run_concurrently
from countyscope.sources.pages import crude_records, parse_pages
from countyscope.storage.tables import StoredTable
from countyscope.storage.workspace import materialize, resolve_output_folder
from countyscope.streaming.feeds import FILES_PER_BATCH, apply_batches, stream_table

_RECORD_COLUMNS = (
    "locationid",
    "stateabbr",
    "measureid",
    "year",
    "data_value",
    "low_confidence_limit",
    "high_confidence_limit",
    "totalpopulation",
    "totalpop18plus",
)


def compute_alert_threshold(
    ranked_df: DataFrame, measure: str, min_rank: float
) -> Decimal | None:
    """Return the measure's lowest value with a national rank of at least ``min_rank``, if any."""
    meets_min_rank = F.col("national_pct_rank") >= min_rank
    high_rank_df = ranked_df.filter((F.col("measure_id") == measure) & meets_min_rank)
    return high_rank_df.agg(F.min("prevalence_pct")).first()[0]


def filter_alert_records(
    pages: DataFrame, measure: str, threshold: Decimal | None
) -> DataFrame:
    """Return the measure's deduplicated records at or above the threshold.

    Deduplication runs after the filter, so the state store holds only matching records.
    """
    return (
        convert_estimates(crude_records(parse_pages(pages)), keep=PAGE_VERSION_COLUMNS)
        .withColumn("threshold_pct", F.lit(threshold).cast("decimal(6,2)"))
        .filter(F.col("measure_id") == measure)
        .filter("prevalence_pct >= threshold_pct")
        .select(
            *PAGE_VERSION_COLUMNS,
            "county_fips",
            "data_year",
            "prevalence_pct",
            "threshold_pct",
        )
        .dropDuplicates(list(PAGE_VERSION_COLUMNS))
    )


def run_stream_page_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest incoming estimate pages with exactly-once semantics."""
    folder = f"{resolve_output_folder(spark, output_dir, 'streams')}/page_ingest"
    sink = PageSink(spark, folder)
    pages = stream_table(spark, data_dir, "places_pages", folder, files_per_batch)
    apply_batches(pages, lambda batch_df, _: sink.ingest(batch_df), folder)
    return sink.records().select(*PAGE_VERSION_COLUMNS, *_RECORD_COLUMNS)


def run_stream_priority_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    measure: str = "DIABETES",
    min_rank: float = 75,
) -> DataFrame:
    """Alert when a new estimate puts a low-income county in the loaded release's worst quartile."""
    folder = f"{resolve_output_folder(spark, output_dir, 'streams')}/priority_alerts"

    def load_threshold() -> Decimal | None:
        ranked_df = load_ranked_estimates(
            spark, data_dir, [measure], ["national_pct_rank"]
        )
        return compute_alert_threshold(ranked_df, measure, min_rank)

    def build_low_income_lookup() -> Lookup:
        county_dim = county_dimension(
            read_demographics(spark, data_dir), ["income_quartile"]
        )
        low_income_df = county_dim.filter("income_quartile = 1")[
            "county_fips", "median_household_income"
        ]
        return Lookup(low_income_df, ["county_fips"])

    pages, low_income_lookup, threshold = run_concurrently(
        spark,
        lambda: stream_table(spark, data_dir, "places_pages", folder, files_per_batch),
        build_low_income_lookup,
        load_threshold,
    )
    alerts = StoredTable(spark, f"{folder}/alerts")

    def write_alerts(batch_df: DataFrame, tag: str) -> None:
        alerts.append(low_income_lookup.join(materialize(batch_df), "inner"), tag)

    apply_batches(filter_alert_records(pages, measure, threshold), write_alerts, folder)
    return alerts.read()
