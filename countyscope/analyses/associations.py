"""Association analyses: trend lines, correlations and age-adjusted rankings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countyscope.analyses.slices import filter_census_matched, filter_published_values
from countyscope.domain import DEMOGRAPHIC_FIGURES
from countyscope.functions.exact import from_hundredths, hundredths, round_to_long
from countyscope.functions.pairs import (
    co_moments,
    correlation,
    intercept,
    slope,
    to_integer_units,
)
from countyscope.operators.joins import join_lookup
from countyscope.operators.levels import with_descending_rank
from countyscope.operators.matrices import pairwise_correlations
from countyscope.plans.marts import load_fact
from countyscope.storage.workspace import materialize

# Minimum sample size. Associations based on fewer counties are too unreliable to report.
MIN_COUNTIES = 10


def fit_trend_lines(
    fact_df: DataFrame, predictor_col: str = "pct_uninsured"
) -> DataFrame:
    """Fit a least-squares line of prevalence against a county percentage column, per measure."""
    moments = F.col("pair")
    return (
        filter_published_values(filter_census_matched(fact_df))
        .groupBy("measure_id")
        .agg(
            co_moments(hundredths(predictor_col), hundredths("prevalence_pct")).alias(
                "pair"
            )
        )
        .filter(moments["count"] >= MIN_COUNTIES)
        .select(
            "measure_id",
            moments["count"].alias("point_count"),
            slope(moments).alias("slope"),
            (intercept(moments) / 100).alias("intercept"),
            F.pow(correlation(moments), 2).alias("r_squared"),
        )
    )


def demographic_predictors(fact_df: DataFrame) -> DataFrame:
    """Rank census variables by absolute correlation with each measure (1 is strongest)."""
    points_df = filter_published_values(filter_census_matched(fact_df)).select(
        "measure_id",
        hundredths("prevalence_pct").alias("value"),
        *(to_integer_units(fact_df, name).alias(name) for name in DEMOGRAPHIC_FIGURES),
    )
    moment_aggs = [
        co_moments(F.col(name), F.col("value")).alias(name)
        for name in DEMOGRAPHIC_FIGURES
    ]
    abs_correlation = F.round(F.abs("correlation"), 6)
    rank_window = Window.partitionBy("measure_id").orderBy(
        abs_correlation.desc(), "predictor"
    )
    return (
        points_df.groupBy("measure_id")
        .agg(*moment_aggs)
        .unpivot("measure_id", list(DEMOGRAPHIC_FIGURES), "predictor", "pair")
        .select(
            "measure_id",
            "predictor",
            F.col("pair.count").alias("county_count"),
            correlation(F.col("pair")).alias("correlation"),
        )
        .filter(
            (F.col("county_count") >= MIN_COUNTIES) & F.col("correlation").isNotNull()
        )
        .withColumn("strength_rank", F.row_number().over(rank_window))
    )


def measure_correlations(fact_df: DataFrame) -> DataFrame:
    """Correlate each pair of measures by value and national rank, over counties that have both."""
    points_df = filter_published_values(filter_census_matched(fact_df)).withColumns(
        {
            "value_corr": hundredths("prevalence_pct"),
            "rank_corr": hundredths("national_pct_rank"),
        }
    )
    correlations_df = pairwise_correlations(
        points_df,
        "county_fips",
        "measure_id",
        ["value_corr", "rank_corr"],
        MIN_COUNTIES,
    )
    return correlations_df.withColumnsRenamed(
        {"a": "measure_a", "b": "measure_b", "count": "county_count"}
    )


def age_controlled_ranking(fact_df: DataFrame, measure: str = "DIABETES") -> DataFrame:
    """Rank counties by crude prevalence and by prevalence adjusted to the mean ``pct_65_plus``.

    Crude prevalence partly reflects age, so the adjustment removes the linear age trend.
    """
    output_cols = ("county_fips", "state_abbr", "prevalence_pct", "pct_65_plus")
    valid_df = filter_published_values(filter_census_matched(fact_df, measure)).filter(
        "pct_65_plus IS NOT NULL"
    )
    valid_df = materialize(valid_df.select("measure_id", *output_cols))
    share_65_plus = hundredths("pct_65_plus")
    prevalence = hundredths("prevalence_pct")
    moments = F.col("pair")
    trend_df = (
        valid_df.groupBy("measure_id")
        .agg(co_moments(share_65_plus, prevalence).alias("pair"))
        .select(
            "measure_id",
            F.coalesce(slope(moments), F.lit(0.0)).alias("slope"),
            (moments["x"] / moments["count"]).alias("mean_older"),
        )
    )
    adjusted_prevalence = round_to_long(
        prevalence - F.col("slope") * (share_65_plus - F.col("mean_older")), 9
    )
    ranked_df = join_lookup(valid_df, trend_df, ["measure_id"])
    ranked_df = ranked_df.withColumn(
        "adjusted_pct", from_hundredths(adjusted_prevalence, 12)
    )
    rank_cols = {"crude_rank": "prevalence_pct", "adjusted_rank": "adjusted_pct"}
    for rank_col, value_col in rank_cols.items():
        ranked_df = with_descending_rank(ranked_df, value_col, rank_col, ["measure_id"])
    return ranked_df.select(*output_cols, "adjusted_pct", *rank_cols)


def run_trend_lines(
    spark: SparkSession, data_dir: str, against: str = "pct_uninsured"
) -> DataFrame:
    """Fit a prevalence trend line for each measure, against the uninsured rate by default."""
    return fit_trend_lines(load_fact(spark, data_dir), against)


def run_demographic_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank census variables by the strength of their correlation with each measure."""
    return demographic_predictors(load_fact(spark, data_dir))


def run_measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate every pair of measures across counties."""
    return measure_correlations(load_fact(spark, data_dir, needs=["national_pct_rank"]))


def run_age_controlled_ranking(
    spark: SparkSession, data_dir: str, measure: str = "DIABETES"
) -> DataFrame:
    """Re-rank counties after controlling for the share of residents aged 65 and over."""
    return age_controlled_ranking(load_fact(spark, data_dir, [measure]), measure)
