"""Burden indices with fitted rather than equal weights.

Both aggregate the counties into a small matrix over the eight core conditions, solve it on the
driver, and apply the solution as a column expression.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyscope.analyses.slices import (
    filter_census_matched,
    value_for_measures,
    filter_published_values,
)
from countyscope.domain import CORE_MEASURES
from countyscope.functions.exact import exact_sum, hundredths
from countyscope.functions.pairs import scatter
from countyscope.functions.rowwise import sum_columns, sum_zero_filled
from countyscope.plans.marts import load_fact
from countyscope.sources.tables import create_small_dataframe
from countyscope.storage.tables import StoredTable
from countyscope.storage.workspace import materialize, resolve_output_folder


def county_profiles(
    fact_df: DataFrame, measures: tuple[str, ...] = CORE_MEASURES
) -> DataFrame:
    """Pivot the measures into columns of hundredths, one row per county that has any of them."""
    pivot_columns = [
        F.max(hundredths(value_for_measures(measure))).alias(measure)
        for measure in measures
    ]
    return (
        filter_published_values(filter_census_matched(fact_df, *measures))
        .groupBy("county_fips")
        .agg(*pivot_columns)
    )


def _fit_measure_offsets(profiles_df: DataFrame) -> list[float]:
    """Fit ``value = county effect + measure offset`` by least squares and return the offsets.

    With the county effects eliminated, counties can be aggregated by missingness pattern, of which
    there are at most 255. The minimum-norm solution sums to zero over each connected component
    of co-occurring measures.
    """
    pattern = F.array(*(F.col(measure).isNotNull() for measure in CORE_MEASURES))
    totals = F.array(
        *(F.coalesce(F.sum(measure), F.lit(0)) for measure in CORE_MEASURES)
    )
    size = len(CORE_MEASURES)
    laplacian = np.zeros((size, size))
    centred_sums = np.zeros(size)
    pattern_stats = profiles_df.groupBy(pattern).agg(F.count("*"), totals).collect()
    for mask, county_count, sums in sorted(pattern_stats):
        indicator = np.array(mask, dtype=float)
        laplacian += county_count * (
            np.diag(indicator) - np.outer(indicator, indicator) / sum(mask)
        )
        centred_sums += np.array(sums) - indicator * (sum(sums) / sum(mask))
    # An all-ones block per component makes the system non-singular without a numerical rank test.
    reachability = np.linalg.matrix_power(
        (laplacian != 0) | np.eye(size, dtype=bool), size
    )
    return np.linalg.solve(
        laplacian + reachability * max(laplacian.max(), 1.0), centred_sums
    ).tolist()


def balanced_burden_index(fact_df: DataFrame) -> DataFrame:
    """Compute a burden index adjusted for each county's missing core conditions.

    A simple mean is biased upwards when a rare condition is missing. This index subtracts each
    measure's fitted offset first, and equals the simple mean for a county with all eight.
    """
    profiles_df = materialize(county_profiles(fact_df))
    offsets = zip(CORE_MEASURES, _fit_measure_offsets(profiles_df))
    measure_count = sum_columns(
        F.col(measure).isNotNull().cast("int") for measure in CORE_MEASURES
    )
    adjusted_sum = sum_zero_filled(
        F.col(measure) - offset for measure, offset in offsets
    )
    return profiles_df.select(
        "county_fips",
        measure_count.alias("measures_present"),
        (sum_zero_filled(CORE_MEASURES) / (measure_count * 100)).alias("plain_index"),
        (adjusted_sum / (measure_count * 100)).alias("balanced_index"),
    )


def principal_weights(complete_df: DataFrame) -> DataFrame:
    """Fit the first principal component of complete :func:`county_profiles`.

    Returns one row per measure with its ``weight``, the ``mean`` and ``deviation`` that standardise
    it, and the component's ``variance``. The result is empty if any measure has zero variance.
    """
    count = F.count("*")
    columns = [F.col(measure) for measure in CORE_MEASURES]
    scatter_exprs = [
        scatter(count, F.sum(a), F.sum(b), exact_sum(a * b)).cast("double")
        for a, b in combinations_with_replacement(columns, 2)
    ]
    county_count, means, upper_triangle = complete_df.agg(
        count, F.array(*map(F.avg, columns)), F.array(*scatter_exprs)
    ).first()
    covariance = np.zeros((len(columns),) * 2)
    rows = []
    if county_count > 1:
        covariance[np.triu_indices(len(columns))] = (
            np.array(upper_triangle) / county_count / (county_count - 1)
        )
    stddevs = np.sqrt(covariance.diagonal())
    if stddevs.all():
        eigenvalues, eigenvectors = np.linalg.eigh(
            covariance / np.outer(stddevs, stddevs), "U"
        )
        weights = eigenvectors[:, -1] * np.copysign(
            1, eigenvectors[CORE_MEASURES.index("DIABETES"), -1]
        )
        measure_params = zip(
            CORE_MEASURES, weights, np.array(means) / 100, stddevs / 100
        )
        rows = [(*params, eigenvalues[-1]) for params in measure_params]
    schema = "measure_id string, weight double, mean double, deviation double, variance double"
    return create_small_dataframe(complete_df.sparkSession, rows, schema)


def principal_burden_score(complete_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Score counties with :func:`principal_weights`, scaled to a mean of 50 and a stddev of 10."""
    weight_rows = weights_df.collect()
    variance = weight_rows[0].variance if weight_rows else 1.0
    terms = [
        (F.col(row.measure_id) / 100 - row.mean) * (row.weight / row.deviation)
        for row in weight_rows
    ]
    return complete_df.filter(F.lit(bool(weight_rows))).select(
        "county_fips",
        (50 + 10 * sum_columns([F.lit(0.0), *terms]) / variance**0.5).alias(
            "burden_score"
        ),
        F.lit(variance / len(CORE_MEASURES)).alias("explained_share"),
    )


def run_balanced_burden_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a county burden index adjusted for missing core measures."""
    return balanced_burden_index(load_fact(spark, data_dir, CORE_MEASURES))


def run_principal_burden_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score counties on the core conditions' first principal component and store its weights."""
    table = StoredTable(
        spark, f"{resolve_output_folder(spark, output_dir, 'score')}/principal_weights"
    )
    complete_df = materialize(
        county_profiles(load_fact(spark, data_dir, CORE_MEASURES)).dropna()
    )
    return principal_burden_score(
        complete_df, table.replace(principal_weights(complete_df))
    )
