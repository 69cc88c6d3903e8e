"""Tests for analysis ordering, options and query plans. SQL parity is tested elsewhere."""

import re
from decimal import Decimal

import pytest
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from countyscope.analyses import burden, county_lists, gradients, states
from countyscope.analyses.associations import fit_trend_lines
from tests.support import (
    assert_same_rows,
    make_fact_df,
    get_physical_plan,
    session_settings,
    to_tuples,
)


def values(*prevalences, **overrides) -> list[dict]:
    return [dict(prevalence_pct=value) | overrides for value in prevalences]


def test_burden_index_averages_non_null_measures(spark):
    rows = values(10, county_fips="a") + values(
        20.25, county_fips="a", measure_id="CHD"
    )
    fact = make_fact_df(
        spark, rows + values(7, county_fips="b") + values(None, county_fips="c")
    )
    assert_same_rows(
        burden.burden_index(fact), [("a", 2, Decimal("15.13")), ("b", 1, 7)]
    )
    assert_same_rows(
        burden.burden_index(fact, min_present=2).select("county_fips"), [("a",)]
    )


def test_outlier_z_score_threshold_is_inclusive(spark):
    zero_variance_rows = values(5, 5, state_abbr="DE") + values(9, state_abbr="DC")
    rows = values(10.1, 10.1, 10.1, 10.4) + zero_variance_rows
    outliers = states.state_outliers(make_fact_df(spark, rows)).select(
        "prevalence_pct", "z_score"
    )
    assert to_tuples(outliers) == [(Decimal("10.40"), Decimal("1.50"))]


def test_worst_county_breaks_ties_by_name_descending(spark):
    rows = [row for name in ("A", "B", None) for row in values(9, county_name=name)]
    fact = make_fact_df(spark, rows + values(1, None, county_name="Z"))
    assert states.state_disparity(fact).first().worst_county_name == "B"
    assert states.state_disparity(fact, min_counties=6).isEmpty()


def test_trend_lines_handle_constant_x_or_y(spark):
    constant_y = [
        dict(measure_id="CHD", pct_uninsured=x, prevalence_pct=0.1) for x in range(10)
    ]
    constant_x = [
        dict(measure_id="COPD", pct_uninsured=0.1, prevalence_pct=y) for y in range(10)
    ]
    assert_same_rows(
        fit_trend_lines(make_fact_df(spark, constant_y + constant_x)),
        [("CHD", 10, 0.0, 0.1, None), ("COPD", 10, None, None, None)],
    )


@pytest.mark.parametrize(
    "job", [county_lists.run_top_counties, states.run_state_rankings]
)
def test_measure_filter_is_pushed_down_to_single_pruned_scan(
    spark, small_dir, monkeypatch, job
):
    plans = []
    original_checkpoint = ClassicDataFrame.checkpoint

    def checkpoint_spy(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(ClassicDataFrame, "checkpoint", checkpoint_spy)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 2_000}):
        plan = "\n".join([get_physical_plan(job(spark, small_dir)), *plans])
    (scan,) = re.findall(r"FileScan .*places_county.*", plan)
    assert "EqualTo(measureid,DIABETES)" in scan
    assert "footnote" not in scan and "statedesc" not in scan
    assert not re.search("SinglePartition|Python|Cartesian|NestedLoop", plan)


def test_wide_rows_are_filtered_to_top_counties_before_shuffle(spark, small_dir):
    plan = get_physical_plan(burden.run_burden_index_top(spark, small_dir))
    assert re.search(r"Filter .*locationid.* INSET .*\n.*FileScan .*locationid", plan)
