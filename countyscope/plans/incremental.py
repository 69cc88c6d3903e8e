"""Incremental updates of stored tables from newer source data.

Each update is idempotent and ends in a single atomic commit.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countyscope.functions.exact import to_wide_decimal
from countyscope.functions.labels import first_match
from countyscope.operators.joins import join_nulls_equal, materialize_and_check_size
from countyscope.operators.packing import LabelEncoder
from countyscope.plans.marts import (
    ESTIMATE_FACT_COLUMNS,
    FACT_COLUMNS,
    RANK_SCOPES,
    Marts,
    assemble_fact,
    county_dimension,
    health_fact,
    rank_estimates,
)
from countyscope.plans.publish import DIMENSION, FACT
from countyscope.plans.staging import (
    ESTIMATE_COLUMNS,
    ESTIMATE_KEY,
    LOADED_VERSION_COLUMNS,
    STAGED_LABELS,
    convert_estimates,
    current_estimates,
    year_version_desc_order,
    read_demographics,
    read_estimates,
    stage_demographics,
    stage_stored_estimates,
)
from countyscope.session import run_concurrently
from countyscope.sources.census import census_counties, census_rows
from countyscope.sources.pages import estimate_records
from countyscope.sources.tables import (
    fingerprint_inputs,
    read_documents,
    read_raw,
    timestamp_ntz_literal,
)
from countyscope.storage.catalog import publish_table
from countyscope.storage.tables import StoredTable
from countyscope.storage.workspace import (
    materialize,
    materialize_as_parquet,
    resolve_output_folder,
)

_MERGED_VALUES = ("data_year", "prevalence_pct", "ci_low", "ci_high")

# Tier columns tracked for changes, mapped to their names in the change log.
_LOGGED_TIERS = {
    "income_quartile": "income_quartile",
    "uninsured_quartile": "uninsured_quartile",
    "poverty_quartile": "poverty_quartile",
    "population_size_category": "size_category",
}


def _join_old_and_new(
    old: DataFrame, new: DataFrame, keys: tuple[str, ...], how: str
) -> DataFrame:
    """Pair rows by key, with non-key columns in ``old`` and ``new`` structs (null if absent).

    Each input must be unique on ``keys``. With ``how="left"``, only keys in ``new`` are kept. A
    group-by, unlike a join, can be partitioned by the first key alone, which improves compression.
    """

    def nest_values(df: DataFrame, alias: str) -> DataFrame:
        return df.select(*keys, F.struct(*df.drop(*keys).columns).alias(alias))

    pairs = (
        nest_values(new, "new")
        .unionByName(nest_values(old, "old"), allowMissingColumns=True)
        .repartition(keys[0])
        .groupBy(*keys)
        .agg(*(F.first(side, ignorenulls=True).alias(side) for side in ("new", "old")))
    )
    return pairs.filter("new IS NOT NULL") if how == "left" else pairs


def _has_changed(*columns: str) -> Column:
    old, new = (
        F.struct(*(f"{side}.{name}" for name in columns)) for side in ("old", "new")
    )
    return old != new


def _recency_key(side: str) -> Column:
    """Return a sort key that orders years as staging does, with nulls highest."""
    year = F.col(f"{side}.data_year")
    return F.struct(year.isNull().alias("undated"), year)


def merge_release(current: DataFrame, release: DataFrame) -> DataFrame:
    """Upsert a staged release into the current estimates, recording each row's ``merge_action``.

    An incoming row replaces the current one unless it is for an earlier year. No rows are deleted.
    """
    encoder = LabelEncoder(current, STAGED_LABELS)
    old, new = (encoder.pack(df.select(*ESTIMATE_COLUMNS)) for df in (current, release))
    pairs = _join_old_and_new(old, new, ESTIMATE_KEY, "full")
    action_rules = [
        (F.col("old").isNull(), "inserted"),
        (F.col("new").isNull(), "untouched"),
        (_recency_key("new") < _recency_key("old"), "stale"),
        (_has_changed(*_MERGED_VALUES), "updated"),
    ]
    keeps_old = F.col("merge_action").isin("untouched", "stale")
    merged = (
        pairs.withColumn("merge_action", first_match(action_rules, "unchanged"))
        .withColumn("survivor", F.when(keeps_old, F.col("old")).otherwise(F.col("new")))
        .select(*ESTIMATE_KEY, "survivor.*", "merge_action")
    )
    return encoder.unpack(merged).select(*ESTIMATE_COLUMNS, "merge_action")


def apply_raw_rows(
    fact: DataFrame,
    raw: DataFrame,
    dimension: DataFrame,
    dimension_unchanged: bool = False,
) -> DataFrame:
    """Upsert raw rows into a stored fact table, giving the same result as a full rebuild.

    If ``dimension_unchanged`` is set and the affected counties are few enough to broadcast, rows
    for the other counties skip the deduplication shuffle and are only re-ranked.
    """
    incoming = convert_estimates(
        raw, keep=LOADED_VERSION_COLUMNS, columns=ESTIMATE_FACT_COLUMNS
    )
    affected, unaffected = fact, fact.limit(0)
    if dimension_unchanged:
        affected_keys, can_broadcast = materialize_and_check_size(
            incoming.select("county_fips").distinct()
        )
        if can_broadcast:
            affected, unaffected = (
                join_nulls_equal(fact, F.broadcast(affected_keys), ["county_fips"], how)
                for how in ("left_semi", "left_anti")
            )
    existing = affected.select(*incoming.columns, F.lit(False).alias("arrives"))
    versions = existing.union(incoming.withColumn("arrives", F.lit(True)))
    latest = current_estimates(
        versions, [*year_version_desc_order(LOADED_VERSION_COLUMNS), F.asc("arrives")]
    )
    merged = materialize_as_parquet(
        assemble_fact(latest, dimension, keep=LOADED_VERSION_COLUMNS)
    )
    ranked = rank_estimates(unaffected.select(*merged.columns).union(merged))
    return ranked.select(*FACT_COLUMNS, *LOADED_VERSION_COLUMNS)


def _content_fingerprint(df: DataFrame) -> str:
    """Return an order-independent checksum of all rows."""
    return str(
        df.agg(F.sum(to_wide_decimal(F.xxhash64(F.to_json(F.struct("*")))))).first()[0]
    )


def _is_timestamped(df: DataFrame) -> bool:
    return "updated_at" in df.columns and df.filter("updated_at IS NULL").isEmpty()


def classify_fact_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Classify each row of ``after`` as ``inserted``, ``revised``, ``reranked`` or ``same``."""
    columns = (*ESTIMATE_KEY, "data_year", "prevalence_pct", *RANK_SCOPES)
    pairs = _join_old_and_new(
        before.select(*columns), after.select(*columns), ESTIMATE_KEY, "left"
    )
    change_rules = [
        (F.col("old").isNull(), "inserted"),
        (_has_changed("data_year", "prevalence_pct"), "revised"),
        (_has_changed(*RANK_SCOPES), "reranked"),
    ]
    return pairs.select(
        *ESTIMATE_KEY, "new.*", first_match(change_rules, "same").alias("change_type")
    )


def dimension_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Classify each county as ``added``, ``removed``, ``moved`` (tier changed) or ``same``."""
    columns = ("county_fips", *_LOGGED_TIERS)
    pairs = _join_old_and_new(
        old.select(*columns), new.select(*columns), ("county_fips",), "full"
    )
    change_rules = [
        (F.col("old").isNull(), "added"),
        (F.col("new").isNull(), "removed"),
        (_has_changed(*_LOGGED_TIERS), "moved"),
    ]
    tiers = [
        F.col(f"{side}.{column}").alias(f"{side}_{name}")
        for column, name in _LOGGED_TIERS.items()
        for side in ("old", "new")
    ]
    return pairs.select(
        "county_fips", first_match(change_rules, "same").alias("change_type"), *tiers
    )


def run_upsert_new_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the newly fetched release into the stored current estimates.

    If the target table does not exist, it is initialized from the loaded release.
    """
    target = StoredTable(
        spark, f"{resolve_output_folder(spark, output_dir, 'upsert')}/current_estimates"
    )
    current = target.read_or_create(lambda: read_estimates(spark, data_dir))
    incoming = estimate_records(read_documents(spark, data_dir, "places_pages"))
    merged = target.replace_once(
        lambda: merge_release(
            current, stage_stored_estimates(materialize_as_parquet(incoming))
        ),
        fingerprint_inputs(spark, data_dir, "places_pages"),
    )
    return merged.select(*ESTIMATE_KEY, *_MERGED_VALUES, "merge_action")


def run_refresh_fact_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: datetime | str = "2025-11-15 00:00",
) -> DataFrame:
    """Upsert raw rows published at or after ``since`` into the fact table and report the changes.

    If the fact table does not exist, it is first built from the earlier rows. The dimension is
    also refreshed. If any raw or stored row lacks a publication timestamp, new rows cannot be
    identified, so the fact table is fully rebuilt in one commit.
    """
    marts = Marts(spark, resolve_output_folder(spark, output_dir, "fact_refresh"))
    table = marts.fact_table
    raw = read_raw(spark, data_dir, "places_county")
    dimension = materialize(county_dimension(read_demographics(spark, data_dir)))
    tag = f"dimension {_content_fingerprint(dimension)}"
    has_timestamps = _is_timestamped(raw)
    is_new = (
        F.col("updated_at") >= timestamp_ntz_literal(since)
        if has_timestamps
        else F.lit(False)
    )
    if not table.exists():
        table.replace(health_fact(raw.filter(~is_new), dimension), tag)
    before = table.read()
    if has_timestamps and _is_timestamped(before):
        refreshed = apply_raw_rows(
            before, raw.filter(is_new), dimension, table.tag == tag
        )
    else:
        refreshed = health_fact(raw, dimension)
    after = table.replace(refreshed, tag)
    marts.dimension_table.replace_once(lambda: dimension, tag)
    publish_table(DIMENSION.catalog_name, marts.dimension_table)
    publish_table(FACT.catalog_name, table, after.select(*FACT_COLUMNS).schema)
    return classify_fact_changes(before, after)


def run_refresh_dimension_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the stored county dimension from newly fetched census data and log the changes.

    If the dimension does not exist, it is first built from the loaded census table. The change log
    is written before the dimension is replaced, so a failure between the writes cannot lose it.
    """
    folder = resolve_output_folder(spark, output_dir, "dimension_refresh")
    table = DIMENSION.storage(spark, folder)

    def build_new_dimension() -> DataFrame:
        counties = census_counties(
            census_rows(read_documents(spark, data_dir, "acs_responses"))
        )
        return county_dimension(materialize(stage_demographics(counties)))

    old, new = run_concurrently(
        spark,
        lambda: table.read_or_create(
            lambda: county_dimension(read_demographics(spark, data_dir))
        ),
        build_new_dimension,
    )
    change_log = StoredTable(spark, f"{folder}/reports/dimension_changes")
    tag = fingerprint_inputs(spark, data_dir, "acs_responses")
    changes = change_log.replace_once(lambda: dimension_changes(old, new), tag)
    table.replace_once(lambda: new, tag)
    publish_table(DIMENSION.catalog_name, table)
    return changes
