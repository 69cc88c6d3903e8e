"""Incremental join of the two census endpoints by county as their responses arrive."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyscope.operators.joins import join_within_tolerance
from countyscope.operators.latest import first_per_key
from countyscope.sources.census import census_rows
from countyscope.sources.tables import timestamp_ntz_literal
from countyscope.storage.tables import StoredTable
from countyscope.storage.workspace import materialize, resolve_output_folder
from countyscope.streaming.feeds import FILES_PER_BATCH, apply_batches, stream_table

_METRICS_BY_ENDPOINT = {
    "detail": ("total_population", "median_household_income"),
    "profile": ("pct_uninsured",),
}
_ALL_METRICS = (*_METRICS_BY_ENDPOINT["detail"], *_METRICS_BY_ENDPOINT["profile"])
_ROW_COLUMNS = ("response_id", "fips", "endpoint", "fetched_at", *_ALL_METRICS)
_PAIR_COLUMNS = ("fips", "detail_response_id", "profile_response_id", *_ALL_METRICS)


def _side(df: DataFrame, endpoint: str) -> DataFrame:
    return df.filter(F.col("endpoint") == endpoint).select(
        "fips",
        F.col("response_id").alias(f"{endpoint}_response_id"),
        F.col("fetched_at").alias(f"{endpoint}_at"),
        *_METRICS_BY_ENDPOINT[endpoint],
    )


class CensusPairing:
    """Joins each county's detail and profile rows fetched within a time tolerance.

    Spark's stream-stream outer join requires a watermark and would drop late responses. Instead,
    previously seen rows are kept in a stored table that each batch is joined against.
    """

    def __init__(self, spark: SparkSession, folder: str, tolerance: timedelta):
        self._tolerance = tolerance
        self._seen = StoredTable(spark, f"{folder}/county_rows")
        self._pairs = StoredTable(spark, f"{folder}/pairs")
        self._unpaired = StoredTable(spark, f"{folder}/unpaired")

    def _pair(self, details: DataFrame, profiles: DataFrame) -> DataFrame:
        join_sides = _side(details, "detail"), _side(profiles, "profile")
        pairs = join_within_tolerance(
            *join_sides, ["fips"], ("detail_at", "profile_at"), self._tolerance
        )
        return pairs.select(*_PAIR_COLUMNS)

    def _seen_near(self, batch_df: DataFrame) -> DataFrame:
        """Scan only the stored rows close enough in time to duplicate or join with ``batch_df``."""
        min_ts, max_ts = batch_df.agg(F.min("fetched_at"), F.max("fetched_at")).first()
        if min_ts is None or not self._seen.exists():
            return batch_df.limit(0)
        bounds = timestamp_ntz_literal(min_ts - self._tolerance), timestamp_ntz_literal(
            max_ts + self._tolerance
        )
        return self._seen.read().filter(F.col("fetched_at").between(*bounds))

    def apply(self, responses: DataFrame, tag: str) -> None:
        """Append a batch's new pairs. Its rows are committed last to mark it as processed."""
        if self._seen.tag == tag:
            return
        valid_df = census_rows(responses, _ALL_METRICS).filter("problem IS NULL")
        batch_df = first_per_key(valid_df, ["response_id", "fips"], [F.desc("row_no")])
        batch_df = materialize(batch_df.select(*_ROW_COLUMNS))
        seen_df = self._seen_near(batch_df)
        processed_ids = seen_df.select("response_id").distinct()
        new_df = materialize(batch_df.join(processed_ids, "response_id", "left_anti"))
        pairs = self._pair(new_df, seen_df.unionByName(new_df)).union(
            self._pair(seen_df, new_df)
        )
        self._pairs.append(pairs, tag)
        self._seen.append(new_df, tag)

    def settle(self) -> DataFrame:
        """Store the currently unmatched detail rows and return them with the matched pairs."""
        pairs = self._pairs.read()
        details = _side(self._seen.read(), "detail").drop("detail_at")
        unmatched_df = details.join(pairs, ["fips", "detail_response_id"], "left_anti")
        return pairs.unionByName(
            self._unpaired.replace(unmatched_df), allowMissingColumns=True
        )


def run_stream_census_pairing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    hours: float = 24,
) -> DataFrame:
    """Join the census endpoints by county, keeping counties with no matching uninsured rate."""
    folder = f"{resolve_output_folder(spark, output_dir, 'streams')}/census_pairing"
    pairing = CensusPairing(spark, folder, timedelta(hours=hours))
    responses = stream_table(spark, data_dir, "acs_responses", folder, files_per_batch)
    apply_batches(responses, pairing.apply, folder)
    return pairing.settle()
