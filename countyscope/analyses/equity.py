"""Health inequality metrics for each measure, across the income distribution and between states."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countyscope.analyses.slices import (
    STATE_MEASURE_KEYS,
    filter_state_rows,
    filter_census_matched,
    filter_published_values,
)
from countyscope.functions.exact import (
    exact_sum,
    hundredths,
    mean_from_total,
    moments,
    rounded_quotient,
    to_wide_decimal,
)
from countyscope.functions.labels import first_match
from countyscope.operators.joins import join_lookup
from countyscope.operators.ordering import with_position
from countyscope.plans.marts import load_fact
from countyscope.storage.workspace import materialize

_VERDICTS = ("clearly_above", "clearly_below", "overlapping", "without_interval")


def _aggregate_cases_by_income(fact: DataFrame, income_column: str) -> DataFrame:
    """Total counties, adults and cases (scaled by 10,000) per measure and known income level."""
    adults = F.col("population_18_plus")
    return (
        filter_published_values(filter_census_matched(fact))
        .filter((adults > 0) & F.col("median_household_income").isNotNull())
        .groupBy("measure_id", income_column)
        .agg(
            F.count("*").alias("county_count"),
            F.sum(adults).alias("adults"),
            exact_sum(hundredths("prevalence_pct") * adults).alias("cases"),
        )
    )


def income_concentration(fact: DataFrame) -> DataFrame:
    """Compute each measure's concentration index and slope index of inequality by income.

    Adults get a fractional rank by county income, from 0 (poorest) to 1 (richest). The
    ``concentration_index`` is twice the covariance of that rank with prevalence, divided by the
    mean; it is negative when cases are concentrated in poorer counties. The ``slope_index`` is the
    fitted percentage-point difference between the richest and the poorest adult. Unlike quartile
    gaps, both use every county.
    """
    income_levels = _aggregate_cases_by_income(fact, "median_household_income")
    ranked = with_position(
        income_levels, [F.asc("median_household_income")], ["measure_id"], "adults"
    )
    adults = F.col("adults")
    cases = F.col("cases").cast("double")
    centred_rank = (F.col("running_weight") - adults / 2) / F.col("group_weight") - 0.5
    sum_products = F.sum(cases * centred_rank)
    sum_squares = F.sum(adults * centred_rank * centred_rank)
    return ranked.groupBy("measure_id").agg(
        F.sum("county_count").alias("county_count"),
        mean_from_total(F.sum("cases"), F.sum(adults)).alias("weighted_pct"),
        F.try_divide(2 * sum_products, F.sum(cases)).alias("concentration_index"),
        F.try_divide(sum_products, 100 * sum_squares).alias("slope_index"),
    )


def excess_cases_by_income(fact: DataFrame) -> DataFrame:
    """Estimate excess cases per measure and income quartile, relative to the top quartile's rate.

    This converts a percentage-point gap into a case count. The result is null when the top
    quartile has no value.
    """

    def top_quartile_value(column: str) -> Column:
        value = F.when(F.col("income_quartile") == 4, F.col(column))
        return to_wide_decimal(F.max(value).over(Window.partitionBy("measure_id")))

    cases, adults = F.col("cases"), F.col("adults")
    excess = cases * top_quartile_value("adults") - top_quartile_value("cases") * adults
    return _aggregate_cases_by_income(fact, "income_quartile").select(
        "measure_id",
        "income_quartile",
        "county_count",
        adults,
        mean_from_total(cases, adults).alias("weighted_pct"),
        rounded_quotient(excess, top_quartile_value("adults") * 10_000).alias(
            "excess_cases"
        ),
    )


def variance_between_states(fact: DataFrame) -> DataFrame:
    """Compute the between-state share of county-level variance for each measure.

    A share near 1 supports state-level intervention. Near 0, most variance is within states.
    """
    count = F.col("count")
    total = F.col("total")
    window = Window.partitionBy("measure_id")
    state_stats = (
        filter_state_rows(filter_published_values(filter_census_matched(fact)))
        .groupBy(*STATE_MEASURE_KEYS)
        .agg(moments("prevalence_pct").alias("state"))
        .select("measure_id", "state.*")
        .withColumn(
            "gap", total / count - F.sum(total).over(window) / F.sum(count).over(window)
        )
    )
    ss_between = F.sum(count * F.pow("gap", 2))
    ss_within = F.sum(F.col("scatter").cast("double") / count)
    return state_stats.groupBy("measure_id").agg(
        F.count("*").alias("state_count"),
        F.sum(count).alias("county_count"),
        F.try_divide(ss_between, ss_between + ss_within).alias("between_share"),
    )


def state_interval_verdicts(fact: DataFrame) -> DataFrame:
    """Count counties per state and measure by whether their interval excludes the state mean.

    A high value with a wide confidence interval is weak evidence, which a z-score cannot show.
    Counties with missing or inverted bounds are counted separately.
    """
    value_columns = ("prevalence_pct", "ci_low", "ci_high")
    scaled_columns = (hundredths(column).alias(column) for column in value_columns)
    df = materialize(
        filter_state_rows(filter_published_values(filter_census_matched(fact))).select(
            *STATE_MEASURE_KEYS, *scaled_columns
        )
    )
    value, ci_low, ci_high = map(F.col, value_columns)
    state_totals = df.groupBy(*STATE_MEASURE_KEYS).agg(
        F.count("*").alias("n"), F.sum(value).alias("total")
    )
    rules = [
        (~(ci_low <= ci_high).eqNullSafe(True), "without_interval"),
        (ci_low * F.col("n") > F.col("total"), "clearly_above"),
        (ci_high * F.col("n") < F.col("total"), "clearly_below"),
    ]
    return (
        join_lookup(df, state_totals, STATE_MEASURE_KEYS)
        .withColumn("verdict", first_match(rules, "overlapping"))
        .groupBy(*STATE_MEASURE_KEYS)
        .agg(
            mean_from_total(F.sum(value), F.count("*")).alias("state_avg_pct"),
            *(
                F.count_if(F.col("verdict") == verdict).alias(verdict)
                for verdict in _VERDICTS
            ),
        )
    )


def run_income_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's concentration index and slope index of inequality by income."""
    return income_concentration(load_fact(spark, data_dir))


def run_excess_cases_by_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate excess cases in each income quartile, relative to the top quartile's rate."""
    return excess_cases_by_income(load_fact(spark, data_dir, needs=["income_quartile"]))


def run_variance_between_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each measure's variance into between-state and within-state components."""
    return variance_between_states(load_fact(spark, data_dir))


def run_state_interval_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count counties whose confidence interval is entirely above or below their state's mean."""
    return state_interval_verdicts(load_fact(spark, data_dir))
