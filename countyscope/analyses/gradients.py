"""Health comparisons across county tiers: income, insurance coverage, size and composition.

Means are unweighted, exclude suppressed values, and are rounded once.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countyscope.analyses.county_lists import DOUBLE_BURDEN, is_double_burden
from countyscope.analyses.slices import (
    COUNTY_COLUMNS,
    filter_census_matched,
    value_for_measures,
    filter_published_values,
)
from countyscope.domain import (
    COMPOSITION_GROUPS,
    CORE_MEASURES,
    CRUDE,
    DENTAL_TIERS,
    MIXED_COMPOSITION,
    SIZE_LABELS,
)
from countyscope.functions.exact import (
    hundredths,
    mean_from_total,
    moments,
    moments_stddev,
    rounded_mean,
    rounded_percent,
    rounded_quotient,
    rounded_integer_mean,
    to_wide_decimal,
)
from countyscope.functions.labels import first_match, label_order, tier_label
from countyscope.functions.parsing import nan_to_null
from countyscope.operators.ordering import sort_and_repeat_rows
from countyscope.plans.marts import load_fact
from countyscope.plans.staging import filter_county_rows
from countyscope.sources.tables import read_raw

# Output column name -> measure to average, for each comparison.
PREVENTIVE_CARE = {
    "avg_annual_checkup_pct": "CHECKUP",
    "avg_dental_visit_pct": "DENTAL",
    "avg_mammography_pct": "MAMMOUSE",
    "avg_colorectal_screen_pct": "COLON_SCREEN",
    "avg_cholesterol_screen_pct": "CHOLSCREEN",
}
COMPOSITION_OUTCOMES = {
    "avg_diabetes_pct": "DIABETES",
    "avg_obesity_pct": "OBESITY",
    "avg_hypertension_pct": "BPHIGH",
    "avg_no_insurance_pct": "ACCESS2",
}
URBAN_RURAL_OUTCOMES = {
    "avg_diabetes_pct": "DIABETES",
    "avg_obesity_pct": "OBESITY",
    "avg_smoking_pct": "CSMOKING",
    "avg_no_exercise_pct": "LPA",
    "avg_depression_pct": "DEPRESSION",
    "avg_annual_checkup_pct": "CHECKUP",
}

# County tiering schemes, as (column, lowest tier, highest tier).
TIERINGS = {
    "income": ("income_quartile", 1, 4),
    "uninsured": ("uninsured_quartile", 1, 4),
    "poverty": ("poverty_quartile", 1, 4),
    "size": ("population_size_category", SIZE_LABELS[0], SIZE_LABELS[-1]),
}


def income_gradient(
    fact: DataFrame, measures: Sequence[str] = CORE_MEASURES
) -> DataFrame:
    """Compute each measure's mean and standard deviation by income quartile, lowest first."""
    return (
        filter_census_matched(fact, *measures)
        .groupBy("income_quartile", "measure_id", "measure_short")
        .agg(
            F.count("*").alias("county_count"),
            rounded_mean("prevalence_pct").alias("avg_prevalence_pct"),
            moments_stddev(moments("prevalence_pct")).alias("stddev_prevalence"),
        )
        .orderBy("measure_id", "income_quartile", F.asc_nulls_last("measure_short"))
    )


def compare_tiers(
    fact: DataFrame, tier: Column, outcomes: Mapping[str, str]
) -> DataFrame:
    """Compute the county count and mean outcomes, income and uninsured rate for each tier.

    Income and uninsured rate are averaged over fact rows, so a county counts once per measure it
    has.
    """
    return (
        filter_census_matched(fact, *outcomes.values())
        .groupBy(tier)
        .agg(
            F.count_distinct("county_fips").alias("county_count"),
            *(
                rounded_mean(value_for_measures(measure)).alias(name)
                for name, measure in outcomes.items()
            ),
            rounded_integer_mean("median_household_income").alias("avg_median_income"),
            rounded_mean("pct_uninsured", 5).alias("avg_pct_uninsured"),
        )
    )


def preventive_care_by_coverage(fact: DataFrame) -> DataFrame:
    """Compute mean use of five preventive services by uninsured-rate quartile, lowest first."""
    tier_stats = compare_tiers(fact, F.col("uninsured_quartile"), PREVENTIVE_CARE)
    result = tier_stats.select("uninsured_quartile", *PREVENTIVE_CARE, "county_count")
    return result.orderBy("uninsured_quartile")


def composition_groups(fact: DataFrame) -> DataFrame:
    """Summarize disease, income and coverage by the racial and ethnic composition of counties."""
    rules = [
        (F.col(column) >= threshold, label)
        for column, threshold, label in COMPOSITION_GROUPS
    ]
    group = first_match(rules, MIXED_COMPOSITION).alias("racial_composition_group")
    tier_stats = compare_tiers(fact, group, COMPOSITION_OUTCOMES)
    return tier_stats.orderBy(
        F.desc_nulls_first("avg_diabetes_pct"), "racial_composition_group"
    )


def urban_rural_outcomes(fact: DataFrame) -> DataFrame:
    """Summarize outcomes, behaviours, income and coverage by county size, rural to metropolitan."""
    size = F.col("population_size_category")
    return compare_tiers(fact, size, URBAN_RURAL_OUTCOMES).orderBy(
        label_order(size, SIZE_LABELS)
    )


def tier_gaps(fact: DataFrame) -> DataFrame:
    """Compute the lowest tier's mean minus the highest tier's, per measure and tiering scheme."""
    units = hundredths("prevalence_pct")

    def aggregate_tiers(
        name: str, column: str, low_tier: int | str, high_tier: int | str
    ) -> Column:
        aggregates = [
            agg_func(F.when(F.col(column) == tier, units)).alias(f"{prefix}_{stat}")
            for prefix, tier in (("low", low_tier), ("high", high_tier))
            for stat, agg_func in (("count", F.count), ("total", F.sum))
        ]
        return F.struct(F.lit(name).alias("tiering"), *aggregates)

    tierings = F.array(
        *(aggregate_tiers(name, *spec) for name, spec in TIERINGS.items())
    )
    tier_totals = (
        filter_published_values(filter_census_matched(fact))
        .groupBy("measure_id")
        .agg(tierings.alias("tierings"))
        .select("measure_id", F.inline("tierings"))
        .filter("low_count > 0 AND high_count > 0")
    )
    # Use the common denominator low_count * high_count to avoid intermediate rounding.
    low_numerator = to_wide_decimal("low_total") * F.col("high_count")
    high_numerator = to_wide_decimal("high_total") * F.col("low_count")
    denominator = to_wide_decimal("low_count") * F.col("high_count")
    return tier_totals.select(
        "measure_id",
        "tiering",
        "low_count",
        "high_count",
        mean_from_total(low_numerator, denominator).alias("low_avg_pct"),
        mean_from_total(high_numerator, denominator).alias("high_avg_pct"),
        mean_from_total(low_numerator - high_numerator, denominator, 7).alias(
            "gap_points"
        ),
        rounded_percent(low_numerator - high_numerator, high_numerator, 18).alias(
            "relative_gap_pct"
        ),
    )


def cohort_summary(
    fact: DataFrame, measure: str = "DIABETES", in_cohort: Column | None = None
) -> DataFrame:
    """Compare a cohort with all counties at the state and national levels.

    The default cohort is the counties with both low income and a high uninsured rate.
    """
    in_cohort = is_double_burden() if in_cohort is None else in_cohort
    metrics = {
        "all": hundredths("prevalence_pct"),
        "value": F.when(in_cohort, hundredths("prevalence_pct")),
        "uninsured": F.when(in_cohort, hundredths("pct_uninsured")),
        "income": F.when(in_cohort, F.col("median_household_income")),
    }
    state_totals = (
        filter_census_matched(fact, measure)
        .groupBy("state_abbr")
        .agg(
            F.count("*").alias("county_count"),
            F.count_if(in_cohort).alias("cohort_count"),
            *(F.sum(value).alias(f"{name}_total") for name, value in metrics.items()),
            *(F.count(value).alias(f"{name}_count") for name, value in metrics.items()),
        )
    )
    national_totals = state_totals.agg(
        *(F.sum(name).alias(name) for name in state_totals.columns[1:])
    ).fillna(0)

    def total_and_count(name: str) -> tuple[Column, Column]:
        return F.col(f"{name}_total"), F.col(f"{name}_count")

    return (
        state_totals.withColumn("geo_level", F.lit("state"))
        .unionByName(
            national_totals.withColumn("geo_level", F.lit("nation")),
            allowMissingColumns=True,
        )
        .select(
            "geo_level",
            "state_abbr",
            "county_count",
            "cohort_count",
            mean_from_total(*total_and_count("all")).alias("all_avg_pct"),
            mean_from_total(*total_and_count("value")).alias("cohort_avg_pct"),
            mean_from_total(*total_and_count("uninsured"), 5).alias(
                "cohort_avg_uninsured"
            ),
            rounded_quotient(*total_and_count("income")).alias("cohort_avg_income"),
        )
    )


def dental_access_vs_diabetes(
    raw: DataFrame, fact: DataFrame, care: str = "DENTAL", outcome: str = "DIABETES"
) -> DataFrame:
    """Join each raw crude dental-visit rate to its county's current diabetes prevalence.

    Dental visits and diabetes are measured in different years, so raw rows are not deduplicated:
    each year, correction and duplicate produces its own row. Other ``care`` and ``outcome``
    measures can be passed in; the column names and tier labels stay the same.
    """
    rate = nan_to_null("data_value")
    is_dental = (F.col("measureid") == care) & (F.col("datavaluetypeid") == CRUDE)
    visits = (
        filter_county_rows(raw.filter(is_dental & rate.isNotNull()))
        .groupBy(
            F.col("locationid").alias("county_fips"), rate.alias("dental_visit_pct")
        )
        .count()
    )
    joined = visits.join(filter_census_matched(fact, outcome), "county_fips").select(
        *COUNTY_COLUMNS,
        "dental_visit_pct",
        F.col("prevalence_pct").alias("diabetes_pct"),
        "median_household_income",
        "pct_uninsured",
        "income_quartile",
        "total_population",
        tier_label(F.col("dental_visit_pct"), DENTAL_TIERS).alias("dental_access_tier"),
        "count",
    )
    return sort_and_repeat_rows(joined, "count", ["dental_visit_pct", "county_fips"])


def run_income_gradient(
    spark: SparkSession, data_dir: str, measures: Sequence[str] = CORE_MEASURES
) -> DataFrame:
    """Compare the prevalence of each core chronic condition across income quartiles."""
    return income_gradient(
        load_fact(spark, data_dir, measures, ["income_quartile"]), measures
    )


def run_preventive_care_by_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the use of preventive services across uninsured-rate quartiles."""
    fact = load_fact(
        spark, data_dir, list(PREVENTIVE_CARE.values()), ["uninsured_quartile"]
    )
    return preventive_care_by_coverage(fact)


def run_composition_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare groups of counties by racial and ethnic composition."""
    return composition_groups(
        load_fact(spark, data_dir, list(COMPOSITION_OUTCOMES.values()))
    )


def run_urban_rural_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare county population size tiers, from rural to metropolitan."""
    return urban_rural_outcomes(
        load_fact(spark, data_dir, list(URBAN_RURAL_OUTCOMES.values()))
    )


def run_tier_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's gap between the lowest and highest tier of each tiering scheme."""
    tier_columns = [column for column, _, _ in TIERINGS.values()]
    return tier_gaps(load_fact(spark, data_dir, needs=tier_columns))


def run_cohort_summary(
    spark: SparkSession, data_dir: str, measure: str = "DIABETES"
) -> DataFrame:
    """Compare low-income, high-uninsured counties with all counties."""
    return cohort_summary(load_fact(spark, data_dir, [measure], DOUBLE_BURDEN), measure)


def run_dental_access_vs_diabetes(
    spark: SparkSession, data_dir: str, care: str = "DENTAL", outcome: str = "DIABETES"
) -> DataFrame:
    """Pair dental-visit rates with diabetes prevalence, and label the level of dental access."""
    fact = load_fact(spark, data_dir, [outcome], ["income_quartile"])
    raw = read_raw(spark, data_dir, "places_county")
    return dental_access_vs_diabetes(raw, fact, care, outcome)
