"""Composite scores that combine several measures per county."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countyscope.analyses.slices import (
    COUNTY_COLUMNS,
    max_aggregates,
    descending_sort_keys,
    filter_census_matched,
    pivot_aggregates,
    filter_published_values,
)
from countyscope.domain import CORE_MEASURES, SOCIAL_RISK_MEASURES
from countyscope.functions.exact import rounded_mean
from countyscope.functions.rowwise import mean_zero_filled
from countyscope.operators.levels import with_descending_rank
from countyscope.operators.ordering import tile, with_position
from countyscope.plans.marts import load_fact
from countyscope.sources.tables import create_small_dataframe

_ATTRIBUTES = (
    *COUNTY_COLUMNS[1:],
    "total_population",
    "median_household_income",
    "income_quartile",
)

# Detail measures reported with each score, keyed by output column name.
_BURDEN_DETAILS = {
    "diabetes_pct": "DIABETES",
    "obesity_pct": "OBESITY",
    "hypertension_pct": "BPHIGH",
}
_SOCIAL_RISK_DETAILS = {
    "food_insecurity_pct": "FOODINSECU",
    "housing_insecurity_pct": "HOUSINSECU",
    "lack_transport_pct": "LACKTRPT",
    "loneliness_pct": "LONELINESS",
    "diabetes_pct": "DIABETES",
    "depression_pct": "DEPRESSION",
}


def burden_index(
    fact_df: DataFrame, measures: Sequence[str] = CORE_MEASURES, min_present: int = 1
) -> DataFrame:
    """Average each county's available measures, requiring at least ``min_present`` of them."""
    scores_df = (
        filter_published_values(filter_census_matched(fact_df, *measures))
        .groupBy("county_fips")
        .agg(
            F.count("*").cast("int").alias("measures_present"),
            rounded_mean("prevalence_pct").alias("burden_index"),
        )
    )
    return scores_df.filter(F.col("measures_present") >= min_present)


def _get_top_counties(
    scores_df: DataFrame,
    score_col: str,
    limit: int,
    fact_df: DataFrame,
    detail_aggs: list[Column],
) -> DataFrame:
    """Return the top counties by score, with attributes and ``detail_aggs`` over all their rows.

    Scoring reads only a few measures and columns. The top keys are collected and applied as a
    filter before any shuffle, so only those counties' wide rows are shuffled. For a stored fact
    table, the filter is also pushed down to the Parquet reader.
    """
    top_rows = (
        scores_df.select("county_fips", score_col)
        .orderBy(*descending_sort_keys(score_col))
        .take(limit)
    )
    schema = f"county_fips string, {score_col} decimal(6,2)"
    top_scores_df = create_small_dataframe(fact_df.sparkSession, top_rows, schema)
    return (
        filter_census_matched(fact_df)
        .filter(F.col("county_fips").isin([row.county_fips for row in top_rows]))
        .groupBy("county_fips")
        .agg(*max_aggregates(_ATTRIBUTES), *detail_aggs)
        .join(top_scores_df, "county_fips")
        .orderBy(*descending_sort_keys(score_col))
        .limit(limit)
    )


def burden_index_top(
    fact_df: DataFrame,
    limit: int = 50,
    measures: Sequence[str] = CORE_MEASURES,
    min_present: int = 1,
) -> DataFrame:
    """Return the counties with the highest burden index, with their national ranks."""
    scores_df = burden_index(fact_df, measures, min_present)
    top_counties_df = _get_top_counties(
        scores_df, "burden_index", limit, fact_df, pivot_aggregates(_BURDEN_DETAILS)
    )
    # No excluded county outranks one in the top N, so ranks within the top N are national ranks.
    rank = F.rank().over(Window.orderBy(F.desc("burden_index"))).cast("long")
    return top_counties_df.select(
        *COUNTY_COLUMNS,
        "burden_index",
        rank.alias("national_burden_rank"),
        "total_population",
        "median_household_income",
        "income_quartile",
        *_BURDEN_DETAILS,
    ).orderBy(*descending_sort_keys("burden_index"))


def burden_ranking_full(
    fact_df: DataFrame, measures: Sequence[str] = CORE_MEASURES
) -> DataFrame:
    """Return each county's burden index, national rank (1 is worst) and decile (10 is worst)."""
    sort_keys = [F.asc("burden_index"), F.asc("county_fips")]
    numbered_df = with_position(burden_index(fact_df, measures), sort_keys)
    return (
        with_descending_rank(numbered_df, "burden_index", "national_burden_rank")
        .withColumn("burden_decile", tile(F.col("position"), F.col("group_rows"), 10))
        .drop("position", "group_rows")
    )


def social_risk_top(fact_df: DataFrame, limit: int = 50) -> DataFrame:
    """Return the counties with the highest mean of food, housing and transport insecurity.

    Food and housing values are required. A missing transport value is treated as zero, which
    lowers the county's score.
    """
    food_col, housing_col, _ = SOCIAL_RISK_MEASURES
    scores_df = (
        filter_census_matched(fact_df, *SOCIAL_RISK_MEASURES)
        .groupBy("county_fips")
        .agg(*pivot_aggregates({measure: measure for measure in SOCIAL_RISK_MEASURES}))
        .dropna(subset=[food_col, housing_col])
        .withColumn("avg_sdoh_burden", mean_zero_filled(SOCIAL_RISK_MEASURES))
    )
    return _get_top_counties(
        scores_df,
        "avg_sdoh_burden",
        limit,
        fact_df,
        pivot_aggregates(_SOCIAL_RISK_DETAILS),
    ).select(
        *COUNTY_COLUMNS,
        "total_population",
        "income_quartile",
        "median_household_income",
        *_SOCIAL_RISK_DETAILS,
        "avg_sdoh_burden",
    )


def run_burden_index_top(
    spark: SparkSession, data_dir: str, limit: int = 50, min_present: int = 1
) -> DataFrame:
    """List the counties with the highest mean prevalence of the core chronic conditions."""
    fact_df = load_fact(spark, data_dir, needs=["income_quartile"])
    return burden_index_top(fact_df, limit, min_present=min_present)


def run_burden_ranking_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all counties by burden index and assign deciles."""
    return burden_ranking_full(load_fact(spark, data_dir, CORE_MEASURES))


def run_social_risk_top(
    spark: SparkSession, data_dir: str, limit: int = 50
) -> DataFrame:
    """List the counties with the highest combined food, housing and transport insecurity."""
    return social_risk_top(load_fact(spark, data_dir, needs=["income_quartile"]), limit)
