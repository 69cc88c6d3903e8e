"""Test model fits against NumPy on the full dataset, and predictions against held-out counties."""

import numpy as np
import pandas as pd
import pytest

from countyscope.domain import DEMOGRAPHIC_FIGURES
from countyscope.jobs import find_jobs
from countyscope.learning import clusters, explanatory, indices, prediction, robust
from countyscope.operators.kmeans import ConvergenceError
from tests.support import assert_same_rows, make_fact_df, run_spec_as_pandas

DEMOGRAPHIC_COLUMNS = list(DEMOGRAPHIC_FIGURES)


def build_county_matrix(data_dir: str, measures) -> pd.DataFrame:
    facts = run_spec_as_pandas("valued_facts", data_dir)
    wide = facts.pivot(
        index="county_fips", columns="measure_id", values="prevalence_pct"
    )
    return wide[list(measures)].dropna(how="all").sort_index()


def add_intercept(x) -> np.ndarray:
    return np.column_stack([np.ones(len(x)), x])


def fit_least_squares(x, y) -> tuple[np.ndarray, np.ndarray]:
    """Return the least squares coefficients (intercept first) and the residuals."""
    coefficients = np.linalg.lstsq(add_intercept(x), y)[0]
    return coefficients, np.asarray(y) - add_intercept(x) @ coefficients


def roc_area(scores: pd.Series, is_positive: pd.Series) -> float:
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def test_huber_regression_with_perfect_fit_and_constant_predictor(spark):
    perfect = [
        dict(measure_id="CHD", pct_uninsured=x, prevalence_pct=2 * x + 1)
        for x in range(10)
    ]
    constant_x = [
        dict(measure_id="COPD", pct_uninsured=5, prevalence_pct=y) for y in range(10)
    ]
    actual = robust.robust_trend_lines(make_fact_df(spark, perfect + constant_x))
    assert_same_rows(actual, [("CHD", 10, 0.0, 2.0, 1.0, 0)])


def test_measure_offsets_sum_to_zero_within_each_connected_component(spark):
    data = [("a", "CHD", 2), ("a", "COPD", 6), ("b", "CHD", 3), ("c", "STROKE", 9)]
    rows = [
        dict(county_fips=key, measure_id=m, prevalence_pct=value)
        for key, m, value in data
    ]
    actual = indices.balanced_burden_index(make_fact_df(spark, rows))
    assert_same_rows(
        actual, [("a", 2, 4.0, 4.0), ("b", 1, 3.0, 5.0), ("c", 1, 9.0, 9.0)]
    )


def test_regression_with_collinear_features_or_constant_target(spark):
    def make_county(n: int, **overrides) -> dict:
        features = (1_000 * n, n * n % 17, n % 7, n % 5)
        return dict(zip(DEMOGRAPHIC_COLUMNS, features), prevalence_pct=4) | overrides

    collinear = [
        make_county(n, measure_id="CHD", pct_65_plus=2 * (n % 7) + 1) for n in range(30)
    ]
    constant = [make_county(n, measure_id="COPD") for n in range(30)]
    assert_same_rows(
        explanatory.fit_demographic_models(make_fact_df(spark, collinear + constant)),
        [("CHD", 30, *[None] * 6), ("COPD", 30, 4.0, 0.0, 0.0, 0.0, 0.0, None)],
    )


def test_outlier_counties_form_singleton_clusters(spark):
    feature_exprs = [
        f"cast(if(id = {axis} AND id < 3, 2000000000, pmod(hash(id, {axis}), 100)) AS int) {name}"
        for axis, name in enumerate(DEMOGRAPHIC_COLUMNS)
    ]
    _, model = clusters.segment_counties(
        spark.range(3_000).selectExpr("id county_fips", *feature_exprs)
    )
    assert sorted(model.sizes.values())[:3] == [1, 1, 1]


@pytest.mark.parametrize(
    "name",
    [name for name, job in find_jobs().items() if ".learning." in job.__module__],
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert find_jobs()[name](spark, empty_dir).count() == 0


@pytest.mark.parametrize(
    "job, options",
    [
        (clusters.run_segment_counties, {"tolerance": 0, "max_passes": 1}),
        (robust.run_robust_trend_lines, {"max_passes": 1}),
        (prediction.run_classify_high_burden, {"limits": {"max_passes": 1}}),
    ],
)
def test_fit_raises_convergence_error_at_iteration_limit(
    spark, sample_dir, job, options
):
    with pytest.raises(ConvergenceError):
        job(spark, sample_dir, **options)
