"""Incremental ingestion of pages into a stored table of estimate records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyscope.operators.joins import broadcast_if_small
from countyscope.sources.pages import (
    SLOT,
    chosen_pages,
    crude_records,
    parse_pages,
    unusable_pages,
)
from countyscope.storage.tables import StoredTable
from countyscope.storage.workspace import materialize


class PageSink:
    """A sink for ingested page records, with a ledger holding one row per processed page.

    Each run appends its records, then commits by appending to the ledger. Only committed runs are
    visible, so a partially written run stays hidden and the next run replaces it. Records from a
    superseded page are filtered out on read immediately and physically deleted at compaction.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._ledger = StoredTable(spark, f"{folder}/page_ledger")
        self._records = StoredTable(spark, f"{folder}/estimate_records")

    def ingest(self, pages: DataFrame) -> None:
        """Ingest new pages. Pages already in the ledger are not parsed again."""
        new_pages = pages.dropDuplicates(["page_id"])
        if self._ledger.exists():
            new_pages = new_pages.join(
                self.ledger().select("page_id"), "page_id", "left_anti"
            )
        run_no = self._ledger.writes + 1
        parsed = materialize(parse_pages(new_pages).withColumn("run_no", F.lit(run_no)))
        tag = f"run-{run_no}"
        self._records.append(crude_records(parsed, keep=["run_no"]), tag, self._current)
        self._ledger.append(parsed.drop("records"), tag)

    def _current(self, records: DataFrame) -> DataFrame:
        """Filter to records from committed runs, excluding superseded pages."""
        is_committed = F.col("run_no") <= self._ledger.writes
        valid_pages = self.ledger().filter(is_committed & F.col("problem").isNull())
        superseded = valid_pages.join(
            chosen_pages(valid_pages), "page_id", "left_anti"
        ).select("page_id")
        return records.filter(is_committed).join(
            broadcast_if_small(superseded), "page_id", "left_anti"
        )

    def ledger(self) -> DataFrame:
        """Return every processed page with its ``run_no`` and, if unusable, its ``problem``."""
        return self._ledger.read()

    def unusable_pages(self) -> DataFrame:
        return unusable_pages(self.ledger())

    def records(self) -> DataFrame:
        """Return the crude prevalence records from the current page for each pull and offset."""
        return self._current(self._records.read()).drop("run_no")

    def progress(self) -> DataFrame:
        """Return the current page, its run number and its record counts per pull and offset."""
        records_by_page = self.records().groupBy("page_id")
        counts = records_by_page.agg(
            F.count("*").alias("stored_records"),
            F.count("data_value").alias("valued_records"),
        )
        return (
            chosen_pages(self.ledger())
            .join(counts, "page_id", "left")
            .select(*SLOT, "page_id", "run_no", "stored_records", "valued_records")
            .fillna(0)
        )
