"""Audits that identify the rows, keys and counties that cause a data quality check to fail."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countyscope.domain import CRUDE
from countyscope.functions.exact import rounded_percent
from countyscope.functions.keys import (
    pad_or_truncate_key,
    has_valid_state,
    is_wellformed_key,
    state_code,
)
from countyscope.functions.labels import all_matches, first_match
from countyscope.functions.parsing import nan_to_null, outside_percent_range
from countyscope.operators.joins import join_lookup, split_hot_keys
from countyscope.operators.packing import LabelEncoder
from countyscope.plans.staging import (
    RAW_LABELS,
    version_desc_order,
    read_demographics,
    read_estimates,
    get_version_columns,
)
from countyscope.quality.model_tests import accepted_measures
from countyscope.session import run_concurrently
from countyscope.settings import get_key_width
from countyscope.sources.tables import read_catalog, read_raw
from countyscope.storage.tables import StoredTable
from countyscope.storage.workspace import (
    materialize,
    materialize_as_parquet,
    resolve_output_folder,
)

log = logging.getLogger(__name__)

RAW_ESTIMATE_KEY = ("locationid", "measureid", "year")


def _get_dedup_columns(raw: DataFrame) -> list[str]:
    """Return the columns that identify exact duplicates of a raw row, for any delivery format."""
    return [column for column in get_version_columns(raw) if column != "updated_at"]


def find_duplicate_estimate_keys(estimates: DataFrame) -> DataFrame:
    """Return every (county, measure, year) key that has more than one raw row.

    A ``version_count`` of 1 means exact duplicates; ``conflicting`` means that the values differ.
    """
    value = nan_to_null("data_value")
    key_stats = estimates.groupBy(*RAW_ESTIMATE_KEY).agg(
        (F.count("*") - 1).alias("surplus_rows"),
        F.count_distinct(*_get_dedup_columns(estimates)).alias("version_count"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.bool_or(value.isNull()).alias("any_null"),
    )
    min_value = F.col("min_value")
    max_value = F.col("max_value")
    conflicting = min_value.isNotNull() & (F.col("any_null") | (min_value != max_value))
    return (
        key_stats.filter("surplus_rows > 0")
        .withColumn("conflicting", conflicting)
        .drop("any_null")
    )


def key_coverage(estimates: DataFrame, census: DataFrame) -> DataFrame:
    """Return each raw county key, the tables containing it and whether it matches once padded."""
    key = F.col("county_key")
    in_estimates = F.col("estimate_rows") > 0
    in_census = F.col("in_census")
    source_keys = estimates.selectExpr("locationid AS county_key", "false AS census")
    source_keys = source_keys.union(census.select("fips", F.lit(True))).filter(
        key.isNotNull()
    )
    keys = (
        source_keys.groupBy("county_key")
        .agg(
            F.count_if(~F.col("census")).alias("estimate_rows"),
            F.bool_or("census").alias("in_census"),
        )
        .withColumn(
            "padded", pad_or_truncate_key(key, get_key_width(estimates.sparkSession))
        )
    )
    padded_matches = keys.groupBy("padded").agg(
        (F.bool_or(in_estimates) & F.bool_or(in_census)).alias("matches_when_padded")
    )
    found_in = first_match(
        [(~in_census, "estimates_only"), (~in_estimates, "census_only")], "both"
    )
    return keys.join(padded_matches, "padded").select(
        "county_key",
        found_in.alias("found_in"),
        "estimate_rows",
        has_valid_state(key).alias("valid_state"),
        "matches_when_padded",
    )


def coverage_summary(coverage: DataFrame, max_examples: int = 20) -> DataFrame:
    """Summarize :func:`key_coverage` as the estimate key match rate and first unmatched keys."""
    unmatched = (
        coverage.filter("found_in = 'estimates_only'")
        .orderBy("county_key")
        .take(max_examples)
    )
    matched_count = F.count_if(F.col("found_in") == "both")
    key_count = F.count_if(F.col("estimate_rows") > 0)
    return coverage.agg(
        key_count.alias("estimate_keys"),
        F.try_divide(matched_count * 100, key_count).alias("matched_pct"),
        F.lit([row.county_key for row in unmatched])
        .cast("array<string>")
        .alias("first_unmatched"),
    )


def _count_versions_by_county(estimates: DataFrame) -> DataFrame:
    """Deduplicate rows in a single shuffle, adding a ``copies`` count and an ``is_latest`` flag."""
    key_window = Window.partitionBy(*RAW_ESTIMATE_KEY).orderBy(
        *version_desc_order(get_version_columns(estimates))
    )
    peer_window = key_window.rangeBetween(Window.currentRow, Window.currentRow)
    ranked = estimates.repartition("locationid").withColumns(
        {
            "place": F.row_number().over(key_window),
            "rank": F.rank().over(key_window),
            "copies": F.count("*").over(peer_window),
        }
    )
    deduplicated = ranked.filter("place = rank")
    return deduplicated.select(
        *estimates.columns, "copies", F.expr("rank = 1 AS is_latest")
    )


def _count_versions_for_hot_keys(estimates: DataFrame) -> DataFrame:
    """Like :func:`_count_versions_by_county`, but use partial aggregation to avoid task skew."""
    version = F.struct(*get_version_columns(estimates))
    deduplicated = (
        estimates.groupBy(*_get_dedup_columns(estimates))
        .agg(
            F.any_value(F.struct(*estimates.columns)).alias("row"),
            F.count("*").alias("copies"),
        )
        .select("row.*", "copies")
    )
    revised_keys = (
        estimates.groupBy(*RAW_ESTIMATE_KEY)
        .agg(
            F.max(version).alias("latest"),
            (F.min(version) < F.max(version)).alias("revised"),
        )
        .filter("revised")
    )
    is_latest = F.col("latest").isNull() | (version == F.col("latest"))
    joined = join_lookup(deduplicated, revised_keys, RAW_ESTIMATE_KEY)
    return joined.select(*estimates.columns, "copies", is_latest.alias("is_latest"))


def with_rule_violations(estimates: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Deduplicate raw rows, adding a ``copies`` count and the violated rules as ``reasons``.

    ``reasons`` is empty for valid rows.
    """
    encoder = LabelEncoder(estimates, RAW_LABELS)
    regular_rows, hot_key_rows = split_hot_keys(encoder.pack(estimates), "locationid")
    versions = encoder.unpack(
        _count_versions_by_county(regular_rows).union(
            _count_versions_for_hot_keys(hot_key_rows)
        )
    )
    key_width = get_key_width(estimates.sparkSession)
    rules = {
        "key": is_wellformed_key(F.col("locationid"), key_width),
        "state": F.col("stateabbr").isNotNull(),
        "measure": F.col("measureid").isin(*measures),
        "year": F.col("year").isNotNull(),
        "value_type": F.col("datavaluetypeid") == CRUDE,
        "range": ~outside_percent_range("data_value").eqNullSafe(True),
        "superseded": F.col("is_latest"),
    }
    reasons = all_matches(
        [(~condition.eqNullSafe(True), name) for name, condition in rules.items()]
    )
    return versions.select(*estimates.columns, reasons.alias("reasons"), "copies")


def compute_measure_completeness(estimates: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count present, withheld, outdated and missing county values per state and catalog measure."""
    by_state = estimates.withColumn("state_fips", state_code(F.col("county_fips")))
    # The catalog is a fixed list of a few dozen measures, so collect it and explode it per state.
    measure_ids = F.lit([row.measure_id for row in catalog.collect()]).cast(
        "array<string>"
    )
    expected = (
        by_state.groupBy("state_fips")
        .agg(F.count_distinct("county_fips").alias("county_count"))
        .withColumn("measure_id", F.explode(measure_ids))
    )
    yearly_counts = by_state.groupBy("state_fips", "measure_id", "data_year").agg(
        F.count("*").alias("rows"), F.count("prevalence_pct").alias("values")
    )
    is_outdated = F.col("data_year") < F.col("survey_year")
    actual = (
        yearly_counts.join(catalog, "measure_id")
        .groupBy("state_fips", "measure_id")
        .agg(
            F.sum("values").alias("with_value"),
            F.sum(F.col("rows") - F.col("values")).alias("withheld"),
            F.sum(F.when(is_outdated, F.col("rows"))).alias("outdated"),
        )
    )
    absent_count = F.col("county_count") - F.col("with_value") - F.col("withheld")
    return (
        expected.join(actual, ["state_fips", "measure_id"], "left")
        .fillna(0)
        .select(
            "state_fips",
            "measure_id",
            "county_count",
            "with_value",
            "withheld",
            absent_count.alias("absent"),
            "outdated",
        )
    )


def compute_source_agreement(
    estimates: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Compare each county's name and population across the two sources.

    ``namesakes`` counts the other census counties with the same name. Names are not unique, so
    they are never used as join keys.
    """
    estimates_name = F.col("estimates_name")
    census_name = F.col("census_name")
    counties = estimates.groupBy("county_fips").agg(
        F.max("county_name").alias("estimates_name"),
        F.max("total_population").alias("estimates_population"),
    )
    census = demographics.select(
        "county_fips",
        F.col("county_name").alias("census_name"),
        F.col("total_population").alias("census_population"),
    )
    duplicate_names = (
        census.filter(census_name.isNotNull())
        .groupBy(census_name)
        .count()
        .filter("count > 1")
    )
    population_diff = F.col("estimates_population").cast("long") - F.col(
        "census_population"
    )
    return join_lookup(
        counties.join(census, "county_fips"), duplicate_names, ["census_name"]
    ).select(
        "county_fips",
        estimates_name,
        census_name,
        (
            (census_name == estimates_name)
            | census_name.startswith(F.concat(estimates_name, F.lit(" ")))
        ).alias("names_agree"),
        F.coalesce(F.col("count") - 1, F.lit(0)).alias("namesakes"),
        "estimates_population",
        "census_population",
        rounded_percent(population_diff, F.col("census_population"), 18).alias(
            "population_gap_pct"
        ),
    )


def run_duplicate_estimate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate (county, measure, year) keys and flag those with conflicting versions."""
    return find_duplicate_estimate_keys(read_raw(spark, data_dir, "places_county"))


def run_key_coverage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the sources of each county key, and write the match rate and first unmatched keys."""
    folder = resolve_output_folder(spark, output_dir, "key_coverage")
    tables = (
        read_raw(spark, data_dir, name) for name in ("places_county", "acs_county")
    )
    coverage = materialize(key_coverage(*tables))
    summary = StoredTable(spark, f"{folder}/coverage_summary").replace(
        coverage_summary(coverage)
    )
    log.info("Key coverage: %s", summary.first().asDict())
    return coverage


def run_quarantine_estimates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    catalog_dir: str | None = None,
) -> DataFrame:
    """Split the raw estimates into valid and quarantine tables, and return the quarantined rows."""
    folder = resolve_output_folder(spark, output_dir, "quarantine")
    estimates = read_raw(spark, data_dir, "places_county")
    measures = accepted_measures(spark, data_dir, catalog_dir)
    checked = materialize_as_parquet(with_rule_violations(estimates, measures))
    valid_rows = checked.filter("reasons = ''").select(*estimates.columns)
    quarantine, _ = run_concurrently(
        spark,
        lambda: StoredTable(spark, f"{folder}/quarantine").replace(
            checked.filter("reasons <> ''")
        ),
        lambda: StoredTable(spark, f"{folder}/sound_estimates").replace(valid_rows),
    )
    return quarantine.select(
        *_get_dedup_columns(estimates), *RAW_ESTIMATE_KEY, "reasons", "copies"
    )


def run_measure_completeness(
    spark: SparkSession, data_dir: str, catalog_dir: str | None = None
) -> DataFrame:
    """Count the counties with and without a current value, per state and accepted measure."""
    columns = ("county_fips", "measure_id", "data_year", "prevalence_pct")
    estimates = materialize(read_estimates(spark, data_dir).select(*columns))
    return compute_measure_completeness(
        estimates, read_catalog(spark, data_dir, catalog_dir)
    )


def run_source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each county's name and population between the estimates and the census."""
    return compute_source_agreement(
        read_estimates(spark, data_dir), read_demographics(spark, data_dir)
    )
