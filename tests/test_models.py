"""Model publishing and data quality checks."""

from dataclasses import replace
from decimal import Decimal

import pytest
from countyscope.plans.staging import (
    stage_estimates,
)
from countyscope.quality.audits import run_key_coverage
from countyscope.settings import KEY_WIDTH_CONF
from countyscope.storage.tables import StoredTable
from tests import brute_force
from tests.made_up import make_estimate, make_input_df
from tests.support import (
    assert_same_rows,
    session_settings,
    run_spec_as_pandas,
    to_tuples,
)


def get_check_statuses(report) -> dict:
    return {f"{table} {check}": status for table, check, _, status in to_tuples(report)}


def test_staging_handles_five_digit_keys_and_rounding_ties(spark):
    raw_rows = [
        make_estimate(1, "1001", 1.005, totalpopulation=2.5),
        make_estimate(2, "00059", 9.0),
        make_estimate(3, "01003", 10.0, year=2022),
        make_estimate(4, "01003", None, totalpopulation=3.5),
    ]
    with session_settings(spark, {KEY_WIDTH_CONF: 5}):
        staged_df = stage_estimates(make_input_df(spark, "places_county", raw_rows))
    assert_same_rows(
        staged_df.select("county_fips", "prevalence_pct", "total_population"),
        [("01001", Decimal("1.01"), 2), ("01003", None, 4)],
    )


def test_coverage_summary_lists_first_unmatched_keys(spark, sample_dir, tmp_path):
    run_key_coverage(spark, sample_dir, tmp_path)
    summary = StoredTable(spark, f"{tmp_path}/coverage_summary").read().first()
    keys = run_spec_as_pandas("key_coverage", sample_dir).query("estimate_rows > 0")
    assert summary.matched_pct == pytest.approx(
        100 * (keys["found_in"] == "both").mean()
    )
    assert (
        summary.first_unmatched
        == sorted(keys.query("found_in != 'both'")["county_key"])[:20]
    )
