"""Tables maintained incrementally from the stream of raw estimate rows."""

import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from countyscope.analyses.slices import STATE_MEASURE_KEYS, filter_state_rows
from countyscope.functions.exact import from_hundredths, hundredths, mean_from_total
from countyscope.operators.joins import broadcast_if_small
from countyscope.operators.latest import first_per_key
from countyscope.plans.staging import (
    ESTIMATE_KEY,
    LOADED_VERSION_COLUMNS,
    convert_estimates,
    year_version_desc_order,
    read_demographics,
    stage_estimates,
)
from countyscope.storage.tables import StoredTable
from countyscope.storage.workspace import materialize, resolve_output_folder
from countyscope.streaming.feeds import FILES_PER_BATCH, apply_batches, stream_table

# Raw columns to read per stream, since column pruning does not apply through foreachBatch.
_RAW_COUNT_COLUMNS = (
    *LOADED_VERSION_COLUMNS,
    "locationid",
    "measureid",
    "year",
    "stateabbr",
    "data_value",
)
_RAW_CURRENT_COLUMNS = (
    *_RAW_COUNT_COLUMNS,
    "low_confidence_limit",
    "high_confidence_limit",
)

_CURRENT_VALUE_COLUMNS = (
    "state_abbr",
    "data_year",
    "prevalence_pct",
    "ci_low",
    "ci_high",
)
_RECENCY_COLUMNS = ["year", *LOADED_VERSION_COLUMNS]
_VALUE_COUNT_KEY = (*STATE_MEASURE_KEYS, "prevalence_pct")


def _get_latest_estimates(versions: DataFrame) -> DataFrame:
    return first_per_key(
        versions, ESTIMATE_KEY, year_version_desc_order(LOADED_VERSION_COLUMNS)
    )


class CurrentEstimates:
    """A merge-on-read table of the latest estimate per county and measure.

    An upsert writes only the batch's latest row per key, so its cost does not grow with the table.
    Superseded versions are filtered out on read and dropped during compaction.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._versions = StoredTable(spark, f"{folder}/current_estimates")

    def upsert(self, raw_df: DataFrame, tag: str) -> None:
        latest_df = stage_estimates(
            raw_df,
            keep=LOADED_VERSION_COLUMNS,
            columns=[*ESTIMATE_KEY, *_CURRENT_VALUE_COLUMNS],
        )
        self._versions.append(latest_df, tag, _get_latest_estimates)

    def read(self) -> DataFrame:
        return _get_latest_estimates(self._versions.read()).select(
            *ESTIMATE_KEY, "row_id", *_CURRENT_VALUE_COLUMNS
        )


def _get_latest_estimates_pandas(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.sort_values(_RECENCY_COLUMNS).drop_duplicates(
        list(ESTIMATE_KEY), keep="last"
    )


def _update_group_state(
    _: tuple, arriving: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Upsert incoming rows into the group state and emit the resulting value count deltas."""
    previous = [pd.read_feather(io.BytesIO(state.get[0]))] if state.exists else []
    current = previous
    for rows in arriving:
        current = [_get_latest_estimates_pandas(pd.concat([*current, rows]))]
    current[0].reset_index(drop=True).to_feather(buffer := io.BytesIO())
    state.update((buffer.getvalue(),))
    signed_rows = [
        current[0].assign(counties=1),
        *(rows.assign(counties=-1) for rows in previous),
    ]
    deltas = pd.concat(signed_rows).drop_duplicates(
        [*ESTIMATE_KEY, *_RECENCY_COLUMNS], keep=False
    )
    if len(deltas):
        yield deltas[[*STATE_MEASURE_KEYS, "units", "counties"]]


def stream_value_count_deltas(raw_df: DataFrame, counties: DataFrame) -> DataFrame:
    """Convert a raw stream to deltas: +1 for each new current value, -1 for each superseded one.

    Current rows are kept in Spark's state store, up to 100 counties per key, so a batch touches
    only its own keys. Versions are deduplicated map-side first to reduce skew from hot keys.
    """
    year = F.coalesce(F.col("data_year").cast("long"), F.lit(2**32))
    staged_columns = [*ESTIMATE_KEY, "state_abbr", "data_year", "prevalence_pct"]
    estimates = convert_estimates(
        raw_df.where("measureid IS NOT NULL"), LOADED_VERSION_COLUMNS, staged_columns
    ).select(
        F.expr("left(county_fips, length(county_fips) - 2) AS neighbourhood"),
        *ESTIMATE_KEY,
        "state_abbr",
        hundredths("prevalence_pct").cast("double").alias("units"),
        year.alias("year"),
        F.expr(
            "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', updated_at) AS updated_at"
        ),
        "row_id",
    )
    return (
        estimates.mapInPandas(
            lambda batches: map(_get_latest_estimates_pandas, batches), estimates.schema
        )
        .join(
            broadcast_if_small(counties.select("county_fips")),
            "county_fips",
            "left_semi",
        )
        .groupBy("neighbourhood")
        .applyInPandasWithState(
            _update_group_state,
            "measure_id string, state_abbr string, units double, counties long",
            "current_rows binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )


class StateMeans:
    """The state comparison table, maintained incrementally by adding and retracting values.

    It is derived from county counts per state, measure and value, so the mean and maximum stay
    exact after any retraction.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._levels = StoredTable(spark, f"{folder}/state_levels")
        self._means = StoredTable(spark, f"{folder}/state_means")

    def apply(self, deltas: DataFrame, tag: str) -> None:
        """Apply a batch from :func:`stream_value_count_deltas`.

        The batch is materialized even on replay so that the state store is updated.
        """
        value = from_hundredths(F.col("units").cast("long")).alias("prevalence_pct")
        counts = materialize(
            filter_state_rows(deltas).select(*STATE_MEASURE_KEYS, value, "counties")
        )
        if self._levels.exists():
            counts = self._levels.read().union(counts)
        merged_counts = counts.groupBy(*_VALUE_COUNT_KEY).agg(
            F.sum("counties").alias("counties")
        )
        value_counts = self._levels.replace_once(
            lambda: merged_counts.where("counties > 0"), tag
        )
        self._means.replace(self._summarize(value_counts), tag)

    @staticmethod
    def _summarize(value_counts: DataFrame) -> DataFrame:
        value = F.col("prevalence_pct")
        county_count = F.col("counties")
        non_null_count = F.sum(F.when(value.isNotNull(), county_count).otherwise(0))
        mean = mean_from_total(F.sum(hundredths(value) * county_count), non_null_count)
        return value_counts.groupBy(*STATE_MEASURE_KEYS).agg(
            F.sum(county_count).alias("county_count"),
            non_null_count.alias("value_count"),
            mean.alias("avg_prevalence_pct"),
            F.max(value).alias("max_prevalence_pct"),
        )

    def read(self) -> DataFrame:
        return self._means.read()


def run_stream_current_estimates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the latest estimate per county and measure from new, corrected and late rows."""
    folder = f"{resolve_output_folder(spark, output_dir, 'streams')}/current_estimates"
    table = CurrentEstimates(spark, folder)
    raw_df = stream_table(
        spark, data_dir, "places_county", folder, files_per_batch, _RAW_CURRENT_COLUMNS
    )
    apply_batches(raw_df, table.upsert, folder)
    return table.read()


def run_stream_state_means(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the state comparison table, retracting superseded values."""
    folder = f"{resolve_output_folder(spark, output_dir, 'streams')}/state_means"
    table = StateMeans(spark, folder)
    raw_df = stream_table(
        spark, data_dir, "places_county", folder, files_per_batch, _RAW_COUNT_COLUMNS
    )
    apply_batches(
        stream_value_count_deltas(raw_df, read_demographics(spark, data_dir)),
        table.apply,
        folder,
    )
    return table.read()
