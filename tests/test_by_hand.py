"""Tests on small synthetic inputs with hand-calculated expected results."""

from decimal import Decimal

from countyscope.analyses import comparisons, equity, gradients
from countyscope.analyses.associations import age_controlled_ranking
from countyscope.analyses.distributions import weighted_geography_rollup
from countyscope.plans.history import compute_state_trends, year_over_year_change
from countyscope.quality import audits
from countyscope.quality.consistency import check_fact_consistency
from countyscope.sources.tables import create_small_dataframe
from countyscope.storage.tables import StoredTable
from tests.made_up import make_estimate, make_input_df, write_tables
from tests.support import assert_same_rows, make_fact_df, to_tuples

A, B, C = (f"4800000000{number}" for number in (1, 2, 3))


def make_facts(spark, columns: str, *rows: tuple):
    return make_fact_df(
        spark, [dict(zip(columns.split(), row, strict=True)) for row in rows]
    )


def test_income_concentration_and_excess_cases(spark):
    # Prevalence is 30% at fractional income rank 0.25 and 10% at 0.75: a slope of -40 points.
    # With covariance -2.5 and mean 20, the concentration index is 2 * -2.5 / 20 = -0.25.
    fact = make_facts(
        spark,
        "median_household_income income_quartile population_18_plus prevalence_pct",
        (20_000, 1, 250, 60),
        (20_000, 1, 750, 20),
        (90_000, 4, 1_000, 10),
        (None, 4, 5_000, 99),
    )
    assert_same_rows(
        equity.income_concentration(fact), [("DIABETES", 3, 20, -0.25, -40.0)]
    )
    assert_same_rows(
        equity.excess_cases_by_income(fact),
        [("DIABETES", 1, 2, 1_000, 30, 200), ("DIABETES", 4, 1, 1_000, 10, 0)],
    )


def test_variance_between_states(spark):
    # The total sum of squares around the mean of 4 is 20; the within-state sum of squares is 4.
    fact = make_facts(
        spark, "state_abbr prevalence_pct", ("TX", 1), ("TX", 3), ("MS", 5), ("MS", 7)
    )
    assert_same_rows(equity.variance_between_states(fact), [("DIABETES", 2, 4, 0.8)])


def test_confidence_bound_equal_to_state_mean_is_not_significant(spark):
    rows = [(14, 10.01, 18), (12, 10, 14), (4, 2, 9.99), (10, None, 12), (10, 12, 8)]
    fact = make_facts(spark, "prevalence_pct ci_low ci_high", *rows)
    assert to_tuples(equity.state_interval_verdicts(fact)) == [
        ("DIABETES", "TX", 10, 1, 1, 1, 2)
    ]


def test_state_trends_compare_only_counties_with_both_years(spark):
    rows = [(A, 2022, 10, 9, 11), (A, 2023, 13, 12, 14)]
    rows += [(B, 2022, 10, 9, 11), (B, 2023, 9.25, 8, 10)]
    rows += [(C, 2021, 50, 49, 51), (C, 2023, 1, 0, 2)]
    yearly = make_facts(
        spark, "county_fips data_year prevalence_pct ci_low ci_high", *rows
    )
    trends = compute_state_trends(year_over_year_change(yearly))
    assert to_tuples(trends) == [("48", "DIABETES", 2023, 2, Decimal("1.13"), 1, 0)]


def test_each_consistency_check_detects_violations(spark):
    valid_row = dict(
        county_name="Ash", population_size_category="Rural (<25k)", total_population=9
    )
    violations = [
        dict(county_fips=A),
        dict(county_fips=A),
        dict(county_fips=A, measure_id="CHD", county_name="Elm", state_abbr="MS"),
        dict(has_acs_data=False),
        dict(ci_low=5, ci_high=4),
        dict(ci_low=4, ci_high=5, prevalence_pct=6),
        dict(population_18_plus=10),
    ]
    report = to_tuples(
        check_fact_consistency(
            make_fact_df(spark, [valid_row | row for row in violations])
        )
    )
    assert report[:2] == [
        ("one_row_per_key", 1, "FAIL"),
        ("census_flag_matches_tier", 1, "FAIL"),
    ]
    assert [row[1:] for row in report[2:]] == [(1, "WARN")] * 5
    report = to_tuples(check_fact_consistency(make_fact_df(spark, [valid_row])))
    assert {row[1:] for row in report} == {(0, "PASS")}


def test_tier_gaps_require_top_and_bottom_quartiles(spark):
    rows = [(1, 1, 12), (1, 2, 13), (4, 3, 10), (2, 3, 99), (4, 4, None)]
    fact = make_facts(spark, "income_quartile poverty_quartile prevalence_pct", *rows)
    assert to_tuples(gradients.tier_gaps(fact)) == [
        ("DIABETES", "income", 2, 1, 12.5, 10, 2.5, 25)
    ]


def test_cohort_summary(spark):
    fact = make_facts(
        spark,
        "state_abbr income_quartile uninsured_quartile prevalence_pct pct_uninsured "
        "median_household_income",
        ("TX", 1, 4, 20, 30, 30_000),
        ("TX", 1, 4, None, 25, 30_001),
        ("TX", 1, 3, 11, 9, 31_000),
        ("MS", 2, 4, 5, 40, 50_000),
    )
    assert_same_rows(
        gradients.cohort_summary(fact),
        [
            ("state", "TX", 3, 2, 15.5, 20, 27.5, 30_001),
            ("state", "MS", 1, 0, 5, None, None, None),
            ("nation", None, 4, 2, 12, 20, 27.5, 30_001),
        ],
    )


def test_controlling_for_age_changes_county_ranking(spark):
    # The regression slope is 0.25 and the mean pct_65_plus is 20.
    rows = [(A, 10, 10), (B, 20, 14), (C, 30, 15)]
    ranked = age_controlled_ranking(
        make_facts(spark, "county_fips pct_65_plus prevalence_pct", *rows)
    )
    assert_same_rows(
        ranked.select("county_fips", "adjusted_pct", "crude_rank", "adjusted_rank"),
        [(A, 12.5, 3, 2), (B, 14, 2, 1), (C, 12.5, 1, 2)],
    )


def test_rollup_weights_by_adult_population_and_rounds_cases_after_aggregation(spark):
    rows = [
        ("TX", 10, 305),
        ("TX", 30, 100),
        ("MS", 10, 95),
        ("US", 99, 9),
        ("MS", 50, 0),
    ]
    fact = make_facts(spark, "state_abbr prevalence_pct population_18_plus", *rows)
    assert_same_rows(
        weighted_geography_rollup(fact).drop("measure_id"),
        [
            ("state", "TX", 2, 405, 61, Decimal("14.94"), 20),
            ("state", "MS", 1, 95, 10, 10, 10),
            ("nation", None, 3, 500, 70, 14, Decimal("16.67")),
        ],
    )


def test_custom_measure_pair_is_joined_and_sorted_by_first_measure(spark):
    rates = [(B, 70.0), (A, 49.9), (B, 50.0), (A, 50.0), (A, 49.9), (C, 1.0)]
    raw = [
        make_estimate(n, key, rate, measureid="CHECKUP")
        for n, (key, rate) in enumerate(rates)
    ]
    fact = make_facts(
        spark, "county_fips measure_id prevalence_pct", (A, "CHD", 5), (B, "CHD", 6)
    )
    raw = make_input_df(spark, "places_county", raw)
    points = gradients.dental_access_vs_diabetes(raw, fact, "CHECKUP", "CHD")
    actual = [
        (*row[:1], *row[3:5], row.dental_access_tier[:4]) for row in points.collect()
    ]
    assert actual[:2] == [(A, 49.9, 5, "Very")] * 2
    assert actual[2:] == [(A, 50, 5, "Low "), (B, 50, 6, "Low "), (B, 70, 6, "High")]


def test_splits_estimates_into_quarantined_and_valid_rows(spark, tmp_path):
    rows = [
        make_estimate(1, A, 5.0),
        make_estimate(2, A, 6.0),
        make_estimate(2, A, 6.0),
        make_estimate(3, B, None),
    ]
    rows += [make_estimate(4, "4801", 100.5, measureid="chd")] * 2
    data_dir = write_tables(tmp_path / "in", places_county=rows)
    assert_same_rows(
        audits.run_quarantine_estimates(spark, data_dir, tmp_path),
        [
            (1, A, "DIABETES", 2023, "superseded", 1),
            (4, "4801", "chd", 2023, "key,measure,range", 2),
        ],
    )
    valid_df = StoredTable(spark, f"{tmp_path}/sound_estimates").read()
    assert_same_rows(valid_df.select("row_id", "data_value"), [(2, 6.0), (3, None)])


def test_source_agreement(spark):
    columns = "county_fips county_name total_population"
    places = make_facts(spark, columns, (A, "Ash", 1_050), (B, "As", 10))
    census = make_facts(
        spark, columns, (A, "Ash County", 1_000), (B, "Ash County", 0), (C, "Elm", 5)
    )
    assert_same_rows(
        audits.compute_source_agreement(places, census),
        [
            (A, "Ash", "Ash County", True, 1, 1_050, 1_000, 5),
            (B, "As", "Ash County", False, 1, 10, 0, None),
        ],
    )


def test_measure_completeness(spark):
    rows = [(A, "CHD", 2022, 5), (B, "CHD", 2023, None), (C, "UNKNOWN", 2023, 1)]
    estimates = make_facts(
        spark, "county_fips measure_id data_year prevalence_pct", *rows
    )
    years = [("CHD", 2023), ("SLEEP", 2022)]
    catalog = create_small_dataframe(spark, years, "measure_id string, survey_year int")
    assert_same_rows(
        audits.compute_measure_completeness(estimates, catalog),
        [("48", "CHD", 3, 1, 1, 1, 1), ("48", "SLEEP", 3, 0, 0, 3, 0)],
    )


def test_age_adjusted_comparison_uses_latest_year_with_current_values_in_both_sources(
    spark,
):
    crude = [
        make_estimate(1, A, 10.0),
        make_estimate(2, B, 20.0, year=2022),
        make_estimate(3, B, 5.0),
    ]
    adjusted = [
        make_estimate(1, A, 18.5),
        make_estimate(2, B, 15.0, year=2022),
        make_estimate(3, B, 1.0),
    ]
    adjusted = [
        row | {"datavaluetypeid": "AgeAdjPrv"}
        for row in [*adjusted, make_estimate(4, B, None)]
    ]
    tables = (make_input_df(spark, "places_county", rows) for rows in (crude, adjusted))
    result = comparisons.age_adjusted_comparison(*tables)
    assert_same_rows(
        result.drop("measure_id", "county_name", "state_abbr"),
        [(A, 2023, 10, 18.5, 8.5, 0, 100, 100), (B, 2022, 20, 15, -5, 100, 0, -100)],
    )


def test_care_measures_are_compared_with_next_year_outcomes(spark):
    visits = {A: 49, B: 60, C: 65}
    rows = [
        make_estimate(1, key, rate, measureid="DENTAL", year=2022)
        for key, rate in visits.items()
    ]
    rows += [make_estimate(2, A, 16), make_estimate(2, B, 9), make_estimate(2, C, 11)]
    rows.append(make_estimate(2, C, 99, year=2022))
    counties = make_facts(spark, "county_fips", (A,), (B,), (C,))
    assert_same_rows(
        comparisons.care_vs_later_outcomes(
            make_input_df(spark, "places_county", rows), counties
        ),
        [
            ("DENTAL", "DIABETES", 1, 1, 49, 16, 4),
            ("DENTAL", "DIABETES", 3, 2, 62.5, 10, -2),
        ],
    )
