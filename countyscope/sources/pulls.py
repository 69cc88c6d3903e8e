"""Check paginated downloads (pulls) for completeness and extract records from the complete ones."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyscope.functions.labels import first_match
from countyscope.operators.chains import find_reachable_nodes
from countyscope.operators.joins import join_lookup
from countyscope.sources.pages import (
    SLOT,
    chosen_pages,
    estimate_records,
    is_crude,
    parse_pages,
)
from countyscope.sources.tables import read_documents
from countyscope.storage.workspace import materialize, materialize_with_metric


class IncompletePullsError(RuntimeError):
    """Raised when a download is missing a page or contains no estimates."""


@dataclass(frozen=True)
class PullScan:
    """Landed ``pages`` and their deduplicated metadata (``outline``), with a ``reached`` flag."""

    pages: DataFrame
    outline: DataFrame

    def summary(self) -> DataFrame:
        """Return one row per pull with its status: ``complete``, ``empty`` or ``failed``.

        For a failed pull, ``missing_offset`` is the offset of the first missing page.
        """
        reached = F.col("reached")
        offset = F.col("page_offset")
        all_pulls = self.outline.unionByName(
            self.pages.select("pull_id"), allowMissingColumns=True
        )
        totals = all_pulls.groupBy("pull_id").agg(
            F.count_if(reached).alias("pages_read"),
            F.sum(F.when(reached, F.col("crude_records")).otherwise(0)).alias(
                "crude_records"
            ),
            F.count_if(~reached).alias("pages_ignored"),
            F.max_by("next_offset", F.when(reached, offset)).alias("dangling"),
        )
        missing_offset = F.when(F.col("pages_read") == 0, 0).otherwise(
            F.col("dangling")
        )
        status_rules = [
            (missing_offset.isNotNull(), "failed"),
            (F.col("crude_records") == 0, "empty"),
        ]
        return totals.select(
            "pull_id",
            first_match(status_rules, "complete").alias("status"),
            "pages_read",
            "crude_records",
            "pages_ignored",
            missing_offset.alias("missing_offset"),
        )

    def records(self) -> DataFrame:
        """Return the crude estimate records of complete pulls, excluding unreachable pages."""
        complete_pulls = self.summary().filter("status = 'complete'").select("pull_id")
        reachable_pages = self.outline.filter("reached").join(
            complete_pulls, "pull_id", "left_semi"
        )
        return estimate_records(
            self.pages.join(reachable_pages.select("page_id"), "page_id", "left_semi")
        )

    def require_complete(self) -> None:
        incomplete = (
            self.summary().filter("status <> 'complete'").orderBy("pull_id").take(5)
        )
        if incomplete:
            examples = ", ".join(
                f"pull {row.pull_id} is {row.status}" for row in incomplete
            )
            raise IncompletePullsError(f"Not every download is complete: {examples}")


def scan_pulls(pages: DataFrame) -> PullScan:
    """Traverse each pull from offset 0. A full page links to the next; a partial page is last."""
    limit = F.col("page_limit")
    is_full = (limit >= 1) & (F.size("records") >= limit)
    page_metadata = parse_pages(pages).select(
        "page_id",
        *SLOT,
        "page_limit",
        "problem",
        F.when(is_full, F.try_add("page_offset", limit)).alias("next_offset"),
        F.size(F.filter("records", is_crude)).alias("crude_records"),
    )
    return PullScan(
        pages,
        _mark_reachable_pages(materialize(chosen_pages(page_metadata).drop("problem"))),
    )


def _find_initial_page_runs(page_metadata: DataFrame) -> DataFrame:
    """Find each pull's run of consecutive pages from offset 0 that share the first page's size.

    Their offsets are the multiples of ``stride`` up to ``run_end``. If a page of a different size
    follows, ``resumes_at`` is its offset.
    """
    offset = F.col("page_offset")
    limit = F.col("page_limit")
    next_offset = F.col("next_offset")
    aligned_pages = page_metadata.filter(
        (offset == 0) | ((offset > 0) & (F.try_mod(offset, limit) == 0))
    )
    next_pages = page_metadata.select(
        "pull_id", offset.alias("sought"), limit.alias("found_limit")
    )
    has_next_page = next_offset.isNotNull() & F.col("found_limit").isNotNull()
    break_offset = F.when(~has_next_page | (F.col("found_limit") != limit), offset)
    return (
        # Join a last page to itself, because null join keys would all be shuffled to one task.
        aligned_pages.withColumn("sought", F.coalesce(next_offset, offset))
        .join(next_pages, ["pull_id", "sought"], "left")
        .groupBy("pull_id", limit.alias("stride"))
        .agg(
            F.min(offset).alias("run_start"),
            F.min(break_offset).alias("run_end"),
            F.min_by(F.when(has_next_page, next_offset), break_offset).alias(
                "resumes_at"
            ),
        )
        .filter("run_start = 0")
    )


def _mark_reachable_pages(page_metadata: DataFrame) -> DataFrame:
    """Flag the pages that are reachable from offset 0.

    A single aggregation resolves every pull with a constant page size, regardless of its length.
    Only pulls whose page size changes require link traversal.
    """
    offset = F.col("page_offset")
    is_aligned = (offset == 0) | (F.try_mod(offset, "stride") == 0)
    in_first_run = F.coalesce(
        offset.between(0, F.col("run_end")) & is_aligned, F.lit(False)
    )
    flagged, resume_count = materialize_with_metric(
        join_lookup(
            page_metadata, _find_initial_page_runs(page_metadata), ["pull_id"]
        ).withColumn("reached", in_first_run),
        F.count("resumes_at"),
    )
    if resume_count:
        links = flagged.filter(offset >= F.col("resumes_at")).select(
            *SLOT,
            F.col("next_offset").alias("leads_to"),
            (offset == F.col("resumes_at")).alias("reached"),
        )
        later_pages = find_reachable_nodes(links, *SLOT).withColumn(
            "later", F.lit(True)
        )
        flagged = flagged.join(later_pages, list(SLOT), "left")
        flagged = flagged.withColumn("reached", F.coalesce("later", "reached"))
    return flagged.select(*page_metadata.columns, "reached")


def run_scan_paged_pulls(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Classify each download as complete, empty or failed.

    Records from complete downloads are registered as the temporary view ``complete_pull_records``.
    With ``strict``, any empty or failed download fails the job.
    """
    scan = scan_pulls(read_documents(spark, data_dir, "places_pages"))
    if strict:
        scan.require_complete()
    scan.records().createOrReplaceTempView("complete_pull_records")
    return scan.summary()
