"""Landed estimate pages: parsing, deduplication, pagination and resumable ingestion."""

import csv
import json

import pytest
from countyscope.plans.page_target import PageSink
from countyscope.sources.pulls import (
    IncompletePullsError,
    run_scan_paged_pulls,
    scan_pulls,
)
from countyscope.sources.tables import read_table
from countyscope.storage import tables
from countyscope.storage.tables import StoredTable
from tests import brute_force
from tests.made_up import make_input_df, page, make_api_record
from tests.support import assert_same_rows, to_tuples


def follow_pagination(data_dir: str) -> dict[int, tuple[list[dict], int | None]]:
    """Return each pull's pages reachable from offset 0 and its first missing offset, if any."""
    deduped_pages = brute_force.read_deduplicated_pages(data_dir)
    results = {}
    for pull_id in {
        row["pull_id"]
        for row in brute_force.read_distinct_rows(data_dir, "places_pages")
    }:
        pages, offset = [], 0
        while (pull_id, offset) in deduped_pages:
            pages.append(deduped_pages[pull_id, offset])
            is_full = 1 <= pages[-1]["page_limit"] <= len(pages[-1]["records"])
            offset = offset + pages[-1]["page_limit"] if is_full else None
        results[pull_id] = pages, offset
    return results


def get_unusable_page_ids(data_dir: str) -> list[int]:
    landed_ids = {
        row["page_id"]
        for row in brute_force.read_distinct_rows(data_dir, "places_pages")
    }
    return sorted(
        landed_ids - {row["page_id"] for row in brute_force.read_valid_pages(data_dir)}
    )


def test_pull_summaries_match_sequential_pagination(spark, data_dir):
    deduped_pages = brute_force.read_deduplicated_pages(data_dir)
    expected = []
    for pull_id, (pages, missing_offset) in follow_pagination(data_dir).items():
        crude_count = sum(
            len(brute_force.crude_records(page_row)) for page_row in pages
        )
        status = (
            "failed"
            if missing_offset is not None
            else "complete" if crude_count else "empty"
        )
        ignored_count = sum(key[0] == pull_id for key in deduped_pages) - len(pages)
        expected.append(
            (pull_id, status, len(pages), crude_count, ignored_count, missing_offset)
        )
    assert_same_rows(run_scan_paged_pulls(spark, data_dir), expected)


def test_incomplete_pulls_are_excluded_and_raise_in_strict_mode(spark, odd_dir):
    complete_pulls = [
        pages
        for pages, missing_offset in follow_pagination(odd_dir).values()
        if missing_offset is None
    ]
    expected = [
        row
        for pull in complete_pulls
        for page_row in pull
        for row in brute_force.crude_records(page_row)
    ]
    run_scan_paged_pulls(spark, odd_dir)
    assert expected
    assert_same_rows(spark.table("complete_pull_records"), expected)
    with pytest.raises(IncompletePullsError):
        run_scan_paged_pulls(spark, odd_dir, strict=True)


def test_scans_long_pull_with_varying_page_size(spark):
    # Page sizes alternate between 1 and 2, so offsets 2, 5, 8, ... are never reached.
    limits = {offset: 2 if offset % 3 else 1 for offset in range(60)}
    pages = [
        page(offset, [make_api_record()] * limit, page_offset=offset, page_limit=limit)
        for offset, limit in limits.items()
    ]
    summary = scan_pulls(make_input_df(spark, "places_pages", pages)).summary()
    assert to_tuples(summary) == [(1, "failed", 40, 60, 20, 60)]


def test_interrupted_ingest_is_not_visible_until_retried(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "COMPACTION_FAN_IN", 2)
    sink = PageSink(spark, str(tmp_path))
    original_append = StoredTable.append

    def ingest(page_id: int, offset: int) -> None:
        pages = [page(page_id, [make_api_record()], page_offset=offset)]
        sink.ingest(make_input_df(spark, "places_pages", pages))

    def fail_on_ledger_append(table, *args):
        if table.location.endswith("page_ledger"):
            raise InterruptedError
        original_append(table, *args)

    ingest(1, offset=0)
    ingest(2, offset=0)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "append", fail_on_ledger_append)
        ingest(3, offset=50)
    assert to_tuples(sink.records().select("page_id")) == [(2,)]
    ingest(3, offset=50)
    assert_same_rows(sink.records().select("page_id"), [(2,), (3,)])
