"""County comparisons: crude vs. age-adjusted prevalence, and preventive care vs. later outcomes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countyscope.analyses.slices import filter_published_values
from countyscope.domain import AGE_ADJUSTED, CORE_MEASURES, CRUDE
from countyscope.functions.exact import (
    hundredths,
    mean_from_total,
    rounded_mean,
    to_wide_decimal,
)
from countyscope.functions.rowwise import sum_columns
from countyscope.operators.latest import first_per_key
from countyscope.operators.levels import with_percent_ranks
from countyscope.plans.history import YEARLY_KEY, stage_yearly_estimates
from countyscope.plans.staging import ESTIMATE_KEY, read_demographics
from countyscope.sources.tables import read_raw
from countyscope.storage.workspace import materialize

CARE_MEASURES = ("DENTAL", "COLON_SCREEN", "MAMMOUSE")
CARE_BOUNDS = (50, 60, 70)


def _get_latest_yearly_values(raw_df: DataFrame, value_type: str) -> DataFrame:
    """Return the latest record per county, measure and year, unless its value was withdrawn."""
    return filter_published_values(
        stage_yearly_estimates(raw_df.filter(F.col("datavaluetypeid") == value_type))
    )


def age_adjusted_comparison(
    raw_crude_df: DataFrame, raw_adjusted_df: DataFrame
) -> DataFrame:
    """Compare crude and age-adjusted values and ranks per county and measure.

    Uses the latest year that has both values. A positive ``rank_shift`` means that a younger
    population makes the county look healthier in the crude ranking.
    """
    crude_df = _get_latest_yearly_values(raw_crude_df, CRUDE).selectExpr(
        *ESTIMATE_KEY,
        "county_name",
        "state_abbr",
        "data_year",
        "prevalence_pct AS crude_pct",
    )
    adjusted_df = _get_latest_yearly_values(raw_adjusted_df, AGE_ADJUSTED).selectExpr(
        *YEARLY_KEY, "prevalence_pct AS adjusted_pct"
    )
    joined_df = crude_df.join(adjusted_df, list(YEARLY_KEY))
    ranked_df = materialize(
        first_per_key(joined_df, ESTIMATE_KEY, [F.desc("data_year")])
    )
    for value_col in ("crude_pct", "adjusted_pct"):
        ranked_df = with_percent_ranks(
            ranked_df, value_col, {f"{value_col}_rank": ["measure_id"]}
        )
    return ranked_df.selectExpr(
        *crude_df.columns,
        "adjusted_pct",
        "adjusted_pct - crude_pct AS gap_points",
        "crude_pct_rank",
        "adjusted_pct_rank",
        "adjusted_pct_rank - crude_pct_rank AS rank_shift",
    )


def care_vs_later_outcomes(
    raw_df: DataFrame,
    counties_df: DataFrame,
    care_measures: Sequence[str] = CARE_MEASURES,
    outcome_measures: Sequence[str] = CORE_MEASURES,
    care_year: int = 2022,
    bounds: Sequence[float] = CARE_BOUNDS,
) -> DataFrame:
    """Aggregate each outcome in the year after ``care_year`` by care measure and care tier.

    A county's tier is 1 plus the number of ``bounds`` its care rate meets or exceeds.
    ``gap_to_all`` is the tier's mean outcome minus the mean of all counties with both measures.
    """

    def select_estimates(alias: str, measures: Sequence[str], year: int) -> DataFrame:
        filtered_df = raw_df.filter(
            F.col("measureid").isin(*measures) & (F.col("year") == year)
        )
        return _get_latest_yearly_values(filtered_df, CRUDE).selectExpr(
            "county_fips",
            f"measure_id AS {alias}_measure",
            f"prevalence_pct AS {alias}",
        )

    tier = sum_columns(
        [F.lit(1), *((F.col("care") >= bound).cast("int") for bound in bounds)]
    )
    measure_pair_window = Window.partitionBy("care_measure", "outcome_measure")
    count = F.count("*")
    total = F.sum(hundredths("outcome"))
    overall_count, overall_total = (
        to_wide_decimal(F.sum(agg).over(measure_pair_window)) for agg in (count, total)
    )
    gap = mean_from_total(
        total * overall_count - overall_total * count, count * overall_count, 7
    )
    return (
        select_estimates("care", care_measures, care_year)
        .join(counties_df, "county_fips", "semi")
        .join(
            select_estimates("outcome", outcome_measures, care_year + 1), "county_fips"
        )
        .groupBy("care_measure", "outcome_measure", tier.alias("care_tier"))
        .agg(
            count.alias("county_count"),
            rounded_mean("care").alias("avg_care_pct"),
            rounded_mean("outcome").alias("avg_outcome_pct"),
            gap.alias("gap_to_all"),
        )
    )


def run_age_adjusted_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare crude and age-adjusted prevalence, and report the change in each county's rank."""
    raw_dfs = (
        read_raw(spark, data_dir, name)
        for name in ("places_county", "places_age_adjusted")
    )
    return age_adjusted_comparison(*raw_dfs)


def run_care_vs_later_outcomes(
    spark: SparkSession,
    data_dir: str,
    care: Sequence[str] = CARE_MEASURES,
    outcomes: Sequence[str] = CORE_MEASURES,
    care_year: int = 2022,
    bounds: Sequence[float] = CARE_BOUNDS,
) -> DataFrame:
    """Check whether counties with less preventive care have higher prevalence a year later."""
    raw_df = read_raw(spark, data_dir, "places_county")
    counties_df = read_demographics(spark, data_dir)
    return care_vs_later_outcomes(
        raw_df, counties_df, care, outcomes, care_year, bounds
    )
