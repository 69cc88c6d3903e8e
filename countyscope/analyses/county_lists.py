"""County lists for a single measure, filtered by precomputed ranks and quartiles.

Suppressed (null) values rank above all other values and sort first. To exclude those counties, pass
``filter_published_values(fact_df)``; the remaining counties keep their precomputed ranks.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countyscope.analyses.slices import (
    COUNTY_COLUMNS,
    descending_sort_keys,
    filter_census_matched,
)
from countyscope.plans.marts import load_fact

# Fact table columns selected for each list.
_TOP_COLUMNS = (
    *COUNTY_COLUMNS,
    "prevalence_pct",
    "national_pct_rank",
    "ci_low",
    "ci_high",
    "total_population",
    "median_household_income",
    "income_quartile",
)
_IN_STATE_COLUMNS = (
    "county_fips",
    "county_name",
    "prevalence_pct",
    "state_pct_rank",
    "national_pct_rank",
    "median_household_income",
    "pct_uninsured",
    "income_quartile",
)
_LOW_INCOME_COLUMNS = (
    *COUNTY_COLUMNS,
    "prevalence_pct",
    "national_pct_rank",
    "median_household_income",
    "pct_uninsured",
    "pct_below_poverty",
    "income_quartile",
    "uninsured_quartile",
    "total_population",
    "population_size_category",
)
_WEALTHY_COLUMNS = (
    *COUNTY_COLUMNS,
    "prevalence_pct",
    "national_pct_rank",
    "median_household_income",
    "income_quartile",
    "pct_uninsured",
    "pct_65_plus",
    "population_size_category",
)
_SCATTER_COLUMNS = (
    *COUNTY_COLUMNS,
    "prevalence_pct",
    "pct_uninsured",
    "median_household_income",
    "total_population",
    "population_size_category",
    "income_quartile",
    "uninsured_quartile",
)
_DOUBLE_BURDEN_COLUMNS = (
    *COUNTY_COLUMNS,
    "prevalence_pct",
    "pct_uninsured",
    "pct_below_poverty",
    "median_household_income",
    "total_population",
    "population_size_category",
    "national_pct_rank",
)

# The lowest income quartile and the highest uninsured quartile.
DOUBLE_BURDEN = {"income_quartile": 1, "uninsured_quartile": 4}


def is_double_burden() -> Column:
    is_lowest_income, is_highest_uninsured = (
        F.col(name) == quartile for name, quartile in DOUBLE_BURDEN.items()
    )
    return is_lowest_income & is_highest_uninsured


def rename_prevalence_column(df: DataFrame, measure: str) -> DataFrame:
    """Prefix ``prevalence_pct`` with the measure name to distinguish it from other plotted rates."""
    return df.withColumnRenamed("prevalence_pct", f"{measure.lower()}_prevalence_pct")


def top_counties(
    fact_df: DataFrame, measure: str = "DIABETES", limit: int = 25
) -> DataFrame:
    """Return the counties with the highest prevalence, including confidence intervals."""
    return (
        filter_census_matched(fact_df, measure)
        .select(*_TOP_COLUMNS)
        .orderBy(*descending_sort_keys())
        .limit(limit)
    )


def counties_in_state(
    fact_df: DataFrame, measure: str = "DIABETES", state: str = "MS"
) -> DataFrame:
    """Return a state's counties by descending prevalence, including those without census data."""
    state_df = fact_df.filter(
        (F.col("measure_id") == measure) & (F.col("state_abbr") == state)
    )
    return state_df.select(*_IN_STATE_COLUMNS).orderBy(*descending_sort_keys())


def _filter_high_burden(
    fact_df: DataFrame, measure: str, min_rank: float, income_quartile: int
) -> DataFrame:
    is_high_burden = F.col("national_pct_rank") >= min_rank
    return filter_census_matched(fact_df, measure).filter(
        is_high_burden & (F.col("income_quartile") == income_quartile)
    )


def high_burden_low_income(
    fact_df: DataFrame, measure: str = "DIABETES", min_rank: float = 75
) -> DataFrame:
    """Return counties in the lowest income quartile at or above national percentile ``min_rank``."""
    high_burden_df = _filter_high_burden(fact_df, measure, min_rank, income_quartile=1)
    return high_burden_df.select(*_LOW_INCOME_COLUMNS).orderBy(*descending_sort_keys())


def wealthy_high_burden(
    fact_df: DataFrame, measure: str = "DIABETES", min_rank: float = 75
) -> DataFrame:
    """Return counties in the highest income quartile at or above national percentile ``min_rank``."""
    high_burden_df = _filter_high_burden(fact_df, measure, min_rank, income_quartile=4)
    return high_burden_df.select(*_WEALTHY_COLUMNS).orderBy(*descending_sort_keys())


def uninsured_scatter(fact_df: DataFrame, measure: str = "DIABETES") -> DataFrame:
    """Return one point per county for a scatter plot of prevalence against the uninsured rate."""
    points_df = filter_census_matched(fact_df, measure).select(*_SCATTER_COLUMNS)
    return rename_prevalence_column(
        points_df.orderBy(*descending_sort_keys("pct_uninsured")), measure
    )


def double_burden_counties(fact_df: DataFrame, measure: str = "DIABETES") -> DataFrame:
    """Return counties in both ``DOUBLE_BURDEN`` quartiles, sorted by descending prevalence."""
    double_burden_df = (
        filter_census_matched(fact_df, measure)
        .filter(is_double_burden())
        .select(*_DOUBLE_BURDEN_COLUMNS)
    )
    return rename_prevalence_column(
        double_burden_df.orderBy(*descending_sort_keys()), measure
    )


def run_top_counties(
    spark: SparkSession, data_dir: str, measure: str = "DIABETES", limit: int = 25
) -> DataFrame:
    """List the counties with the highest prevalence of one measure."""
    return top_counties(
        load_fact(spark, data_dir, [measure], _TOP_COLUMNS), measure, limit
    )


def run_counties_in_state(
    spark: SparkSession, data_dir: str, measure: str = "DIABETES", state: str = "MS"
) -> DataFrame:
    """List one state's counties for one measure, with their state and national ranks."""
    fact_df = load_fact(spark, data_dir, [measure], [*_IN_STATE_COLUMNS, "state_abbr"])
    return counties_in_state(fact_df, measure, state)


def run_high_burden_low_income(
    spark: SparkSession, data_dir: str, measure: str = "DIABETES", min_rank: float = 75
) -> DataFrame:
    """List the low-income counties in the worst national quartile for a measure."""
    fact_df = load_fact(spark, data_dir, [measure], _LOW_INCOME_COLUMNS)
    return high_burden_low_income(fact_df, measure, min_rank)


def run_wealthy_high_burden(
    spark: SparkSession, data_dir: str, measure: str = "DIABETES", min_rank: float = 75
) -> DataFrame:
    """List the high-income counties in the worst national quartile for a measure."""
    fact_df = load_fact(spark, data_dir, [measure], _WEALTHY_COLUMNS)
    return wealthy_high_burden(fact_df, measure, min_rank)


def run_uninsured_scatter(
    spark: SparkSession, data_dir: str, measure: str = "DIABETES"
) -> DataFrame:
    """Return each county's uninsured rate and prevalence, with columns for point size and colour."""
    return uninsured_scatter(
        load_fact(spark, data_dir, [measure], _SCATTER_COLUMNS), measure
    )


def run_double_burden_counties(
    spark: SparkSession, data_dir: str, measure: str = "DIABETES"
) -> DataFrame:
    """List the counties in both the lowest income and the highest uninsured quartile."""
    fact_df = load_fact(
        spark, data_dir, [measure], [*_DOUBLE_BURDEN_COLUMNS, *DOUBLE_BURDEN]
    )
    return double_burden_counties(fact_df, measure)
