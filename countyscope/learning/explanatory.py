"""Per-measure multiple regression of prevalence on income, coverage, poverty and age."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations_with_replacement

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyscope.analyses.slices import filter_census_matched, filter_published_values
from countyscope.functions.exact import exact_sum
from countyscope.functions.pairs import to_integer_units
from countyscope.plans.marts import load_fact
from countyscope.storage.tables import StoredTable
from countyscope.storage.workspace import resolve_output_folder

MIN_COUNTIES = 30

# Maps each coefficient to (source column, integer units per reported unit).
PREDICTORS = {
    "coef_income_10k": ("median_household_income", 10_000),
    "coef_uninsured": ("pct_uninsured", 100),
    "coef_poverty": ("pct_below_poverty", 100),
    "coef_65_plus": ("pct_65_plus", 100),
}


def solve_least_squares_exact(
    cross_products: Sequence, size: int
) -> tuple[list[Fraction], Fraction | None] | None:
    """Return the least-squares coefficients and R-squared, or ``None`` if they are not unique.

    ``cross_products`` is the upper triangle of the Gram matrix for ``size`` columns: the intercept,
    the predictors and the outcome. Rational arithmetic detects singularity without a tolerance.
    """
    matrix = [[Fraction(0)] * size for _ in range(size)]
    for (i, j), total in zip(
        combinations_with_replacement(range(size), 2), cross_products
    ):
        matrix[i][j] = matrix[j][i] = Fraction(total)
    ss_total = matrix[-1][-1] - matrix[0][-1] ** 2 / matrix[0][0]
    for column in range(size - 1):
        if not matrix[column][column]:
            return None
        pivot_row = [entry / matrix[column][column] for entry in matrix[column]]
        matrix = [
            [a - row[column] * b for a, b in zip(row, pivot_row)] for row in matrix
        ]
        matrix[column] = pivot_row
    *coefficients, ss_residual = (row[-1] for row in matrix)
    return coefficients, 1 - ss_residual / ss_total if ss_total else None


def fit_demographic_models(fact_df: DataFrame) -> DataFrame:
    """Fit one ordinary least-squares model per measure, using a single aggregation."""
    input_names = [*(name for name, _ in PREDICTORS.values()), "prevalence_pct"]
    output_names = ["intercept", *PREDICTORS, "r_squared"]
    scales = [1, *(scale for _, scale in PREDICTORS.values())]

    def fit_model(cross_products: Sequence) -> list:
        solution = solve_least_squares_exact(cross_products, len(input_names) + 1)
        if solution is None:
            return [None] * len(output_names)
        coefficients, r_squared = solution
        return [
            *(value * scale / 100 for value, scale in zip(coefficients, scales)),
            r_squared,
        ]

    @F.pandas_udf(", ".join(f"{name} double" for name in output_names))
    def fit_models_udf(batch: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(fit_model, batch), columns=output_names, dtype=float)

    training_df = filter_published_values(filter_census_matched(fact_df)).dropna(
        subset=input_names
    )
    columns = [F.lit(1).cast("long"), *map(F.col, input_names)]
    cross_products = [
        exact_sum(a * b) for a, b in combinations_with_replacement(columns, 2)
    ]
    return (
        training_df.select(
            "measure_id",
            *(to_integer_units(training_df, name).alias(name) for name in input_names),
        )
        .groupBy("measure_id")
        .agg(
            F.count("*").alias("county_count"),
            F.array(*cross_products).alias("products"),
        )
        .where(F.col("county_count") >= MIN_COUNTIES)
        .withColumn("model", fit_models_udf("products"))
        .select("measure_id", "county_count", "model.*")
    )


def run_fit_demographic_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and store every measure's regression on income, coverage, poverty and age."""
    table = StoredTable(
        spark, f"{resolve_output_folder(spark, output_dir, 'fit')}/demographic_models"
    )
    return table.replace(fit_demographic_models(load_fact(spark, data_dir)))
