"""Data quality status per publication date, updated from the stream of raw estimate rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyscope.functions.keys import is_wellformed_key
from countyscope.functions.labels import first_match
from countyscope.functions.parsing import nan_to_null, outside_percent_range
from countyscope.quality.raw_checks import NULL_RATE_PCT
from countyscope.quality.report import FAIL, PASS, WARN
from countyscope.settings import get_key_width
from countyscope.storage.tables import StoredTable
from countyscope.storage.workspace import materialize, resolve_output_folder
from countyscope.streaming.feeds import FILES_PER_BATCH, apply_batches, stream_table

_RAW_COLUMNS = ("row_id", "updated_at", "locationid", "data_value")
_VIOLATION_COLUMNS = ("null_values", "out_of_range", "bad_keys")
_COUNT_COLUMNS = ("row_count", "repeats", *_VIOLATION_COLUMNS)


def _deduplicate_batch(raw_df: DataFrame) -> DataFrame:
    """Return one row per ``row_id`` with its date, violation flags and ``deliveries`` count."""
    violations = (
        nan_to_null("data_value").isNull(),
        outside_percent_range("data_value"),
        ~is_wellformed_key(F.col("locationid"), get_key_width(raw_df.sparkSession)),
    )
    return raw_df.groupBy("row_id").agg(
        F.max(F.col("updated_at").cast("date")).alias("published_on"),
        F.count("*").alias("deliveries"),
        *(
            F.bool_or(violation).alias(name)
            for name, violation in zip(_VIOLATION_COLUMNS, violations)
        ),
    )


def _with_quality_status(counts: DataFrame) -> DataFrame:
    daily_counts = counts.groupBy("published_on").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    status_rules = [
        (F.col("out_of_range") + F.col("bad_keys") > 0, FAIL),
        (F.col("null_values") * 100 >= F.col("row_count") * NULL_RATE_PCT, WARN),
    ]
    return daily_counts.withColumn("status", first_match(status_rules, PASS))


class DailyQualityReport:
    """The stored daily quality report. Each row counts once; duplicates only add to ``repeats``.

    Duplicates can arrive at any time, so every row ID must be retained. The IDs are stored in
    Parquet sorted by date, which is far smaller than a state store, and each batch reads only the
    dates it contains.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._report = StoredTable(spark, f"{folder}/report")
        self._seen = StoredTable(spark, f"{folder}/seen_rows")

    def apply(self, raw_df: DataFrame, tag: str) -> None:
        """Add a batch to the report. Its row IDs are committed last to mark it as processed."""
        if self._seen.tag == tag:
            return
        deduped_df = materialize(_deduplicate_batch(raw_df))
        is_new = F.col("is_new")
        grouped_by_date = self._marked(deduped_df).groupBy("published_on")
        counts = grouped_by_date.agg(
            F.count_if(is_new).alias("row_count"),
            (F.sum("deliveries") - F.count_if(is_new)).alias("repeats"),
            *(
                F.count_if(is_new & F.col(name)).alias(name)
                for name in _VIOLATION_COLUMNS
            ),
        )
        if self._report.exists():
            counts = counts.unionByName(self.read().drop("status"))
        self._report.replace_once(lambda: _with_quality_status(counts), tag)
        self._seen.append(self._by_day(deduped_df), tag, self._by_day)

    def _marked(self, df: DataFrame) -> DataFrame:
        """Add an ``is_new`` flag that is true for rows not seen in any earlier batch."""
        if not self._seen.exists():
            return df.withColumn("is_new", F.lit(True))
        batch_dates = [
            date for (date,) in df.select("published_on").distinct().collect()
        ]
        seen_df = self._seen.read().filter(F.col("published_on").isin(batch_dates))
        seen_ids = (
            seen_df.select("row_id").distinct().withColumn("is_new", F.lit(False))
        )
        return df.join(seen_ids, "row_id", "left").fillna({"is_new": True})

    @staticmethod
    def _by_day(df: DataFrame) -> DataFrame:
        return df.select("published_on", "row_id").sortWithinPartitions("published_on")

    def read(self) -> DataFrame:
        return self._report.read()


def run_stream_daily_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a report of null rate, value range and key format checks per publication date."""
    folder = f"{resolve_output_folder(spark, output_dir, 'streams')}/daily_quality"
    report = DailyQualityReport(spark, folder)
    raw_df = stream_table(
        spark, data_dir, "places_county", folder, files_per_batch, _RAW_COLUMNS
    )
    apply_batches(raw_df, report.apply, folder)
    return report.read()
