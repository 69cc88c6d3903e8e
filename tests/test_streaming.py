"""Streaming results match batch results regardless of arrival order, batching and restarts."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from countyscope.jobs import find_jobs
from countyscope.schemas import INPUT_TABLE_SCHEMAS
from countyscope.sources.tables import table_path
from countyscope.streaming.estimates import StateMeans
from tests import brute_force
from tests.made_up import make_arrow_table, make_estimate, write_tables
from tests.support import assert_same_rows, to_tuples

JOBS = find_jobs()

# Source table for each streaming job.
STREAM_SOURCE_TABLES = {
    "stream_current_estimates": "places_county",
    "stream_state_means": "places_county",
    "stream_daily_quality": "places_county",
    "stream_page_ingest": "places_pages",
    "stream_priority_alerts": "places_pages",
    "stream_census_pairing": "acs_responses",
}


def expected_pairs(data_dir: str) -> list[dict]:
    profiles, pairs = {}, []
    for row in brute_force.read_census_rows(data_dir, "profile"):
        profiles.setdefault(row["fips"], {})[row["response_id"]] = row
    detail_rows = brute_force.read_census_rows(data_dir, "detail")
    details = {(row["fips"], row["response_id"]): row for row in detail_rows}
    for (fips, response_id), detail in details.items():
        matching_profiles = [
            profile
            for profile in profiles.get(fips, {}).values()
            if abs(profile["fetched_at"] - detail["fetched_at"]) <= timedelta(hours=24)
        ]
        pairs += [
            {
                "fips": fips,
                "detail_response_id": response_id,
                "profile_response_id": profile.get("response_id"),
                "total_population": brute_force.parse_census_value(
                    detail, "B01003_001E"
                ),
                "median_household_income": brute_force.parse_census_value(
                    detail, "B19013_001E"
                ),
                "pct_uninsured": brute_force.parse_census_value(profile, "DP03_0099PE"),
            }
            for profile in matching_profiles or [{}]
        ]
    return pairs


class LandingZone:
    """Mirror of a data directory that delivers one table's shuffled rows in four batches."""

    def __init__(self, source_dir: str, stream_table: str, target_dir: Path):
        self.data_dir = str(target_dir)
        self._arrivals = Path(table_path(target_dir, stream_table))
        self._arrivals.mkdir(parents=True)
        for name in INPUT_TABLE_SCHEMAS.keys() - {stream_table}:
            Path(table_path(target_dir, name)).symlink_to(table_path(source_dir, name))
        self._rows = pq.read_table(table_path(source_dir, stream_table))
        self._order = random.Random(1).sample(range(len(self._rows)), len(self._rows))

    def land(self, *batch_indices: int) -> None:
        for batch_index in batch_indices:
            batch = self._rows.take(self._order[batch_index::4])
            pq.write_table(batch, self._arrivals / f"{batch_index}.parquet")


def test_incremental_batch_retracts_and_adds_only_changed_values(
    spark, tmp_path, monkeypatch
):
    keys = [f"48{county:09d}" for county in range(300)]
    source_dir = write_tables(
        tmp_path / "counties", acs_county=[{"fips": key} for key in keys]
    )
    data_dir = LandingZone(source_dir, "places_county", tmp_path / "in").data_dir
    change_batches = []
    original_apply = StateMeans.apply

    def spy_apply(table, changes, tag):
        change_batches.append(to_tuples(changes := changes.checkpoint()))
        original_apply(table, changes, tag)

    def ingest_batch(*rows: dict):
        file_path = (
            f"{table_path(data_dir, 'places_county')}/{len(change_batches)}.parquet"
        )
        pq.write_table(make_arrow_table("places_county", list(rows)), file_path)
        return JOBS["stream_state_means"](spark, data_dir, tmp_path / "out")

    monkeypatch.setattr(StateMeans, "apply", spy_apply)
    ingest_batch(*(make_estimate(index, key, 10.0) for index, key in enumerate(keys)))
    stale_row = make_estimate(901, keys[8], 1.0, year=2020)
    means = ingest_batch(
        make_estimate(900, keys[7], 40.0, stateabbr="MS"), stale_row
    ).drop("measure_id")
    assert sorted(change_batches[-1]) == [
        ("DIABETES", "MS", 4000, 1),
        ("DIABETES", "TX", 1000, -1),
    ]
    assert_same_rows(means, [("MS", 1, 1, 40, 40), ("TX", 299, 299, 10, 10)])
