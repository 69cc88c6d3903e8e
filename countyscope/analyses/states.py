"""Comparisons between states, and of counties with their own state."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countyscope.analyses.slices import (
    COUNTY_COLUMNS,
    STATE_MEASURE_KEYS,
    descending_sort_keys,
    filter_state_rows,
    filter_census_matched,
    filter_published_values,
)
from countyscope.domain import CORE_MEASURES
from countyscope.functions.exact import (
    hundredths,
    mean_from_total,
    moments,
    moments_mean,
    moments_stddev,
    rounded_mean,
    rounded_z_score,
    z_score_at_least,
)
from countyscope.operators.joins import join_lookup
from countyscope.operators.latest import top_n_per_group
from countyscope.operators.levels import summarize
from countyscope.operators.ordering import with_moving_mean, with_position
from countyscope.plans.marts import load_fact
from countyscope.storage.workspace import materialize


def _state_burden_rank() -> Column:
    """Rank states by unrounded mean within each measure. Expects one row per measure and state."""
    window = Window.partitionBy("measure_id").orderBy(
        F.desc_nulls_first("unrounded_mean")
    )
    return F.rank().over(window).cast("long").alias("state_burden_rank")


def state_rankings(fact: DataFrame, measure: str = "DIABETES") -> DataFrame:
    """Rank states by unweighted mean county prevalence, and report the median and range."""
    df = filter_state_rows(filter_census_matched(fact, measure))
    state_stats = summarize(df, STATE_MEASURE_KEYS, "prevalence_pct", {"median": 0.5})
    return state_stats.select(
        "state_abbr",
        F.col("row_count").alias("county_count"),
        F.col("mean").alias("avg_prevalence_pct"),
        F.col("median").alias("median_prevalence_pct"),
        F.col("minimum").alias("min_prevalence_pct"),
        F.col("maximum").alias("max_prevalence_pct"),
        F.col("spread").alias("within_state_range"),
        _state_burden_rank(),
    ).orderBy("state_burden_rank", "state_abbr")


def state_disparity(
    fact: DataFrame, measure: str = "DIABETES", min_counties: int = 5
) -> DataFrame:
    """Compute each state's prevalence range and identify its highest-prevalence county."""
    value = F.col("prevalence_pct")
    worst_county = F.max(F.when(value.isNotNull(), F.struct(value, "county_name")))
    state_stats = (
        filter_state_rows(filter_census_matched(fact, measure))
        .groupBy("state_abbr", "measure_id", "measure_short")
        .agg(
            F.count("*").alias("county_count"),
            F.min(value).alias("best_county_pct"),
            F.max(value).alias("worst_county_pct"),
            (F.max(value) - F.min(value)).alias("disparity_gap"),
            rounded_mean(value).alias("state_avg_pct"),
            moments_stddev(moments(value)).alias("stddev_pct"),
            worst_county["county_name"].alias("worst_county_name"),
        )
    )
    return state_stats.filter(F.col("county_count") >= min_counties).orderBy(
        F.desc_nulls_first("disparity_gap"), "state_abbr"
    )


def state_leaderboards(fact: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top counties by prevalence per state and measure, with the state mean and rank."""
    output_columns = ("county_fips", "county_name", "prevalence_pct")
    df = materialize(
        filter_state_rows(filter_published_values(filter_census_matched(fact))).select(
            *STATE_MEASURE_KEYS, *output_columns
        )
    )
    state_means = df.groupBy(*STATE_MEASURE_KEYS).agg(
        rounded_mean("prevalence_pct").alias("state_avg_pct"),
        (F.sum(hundredths("prevalence_pct")) / F.count("*")).alias("unrounded_mean"),
    )
    return (
        top_n_per_group(df, STATE_MEASURE_KEYS, descending_sort_keys(), limit)
        .join(state_means.select("*", _state_burden_rank()), list(STATE_MEASURE_KEYS))
        .select(
            *STATE_MEASURE_KEYS,
            F.col("position").alias("county_rank_in_state"),
            *output_columns,
            "state_avg_pct",
            "state_burden_rank",
        )
    )


def state_moving_average(
    fact: DataFrame, measure: str = "DIABETES", state: str = "TX"
) -> DataFrame:
    """Rank one state's counties by descending prevalence and add a three-row moving average."""
    df = filter_census_matched(fact, measure).filter(F.col("state_abbr") == state)
    ranked = with_position(
        df.select(*COUNTY_COLUMNS, "prevalence_pct"), descending_sort_keys()
    )
    return (
        with_moving_mean(ranked, "prevalence_pct", "moving_avg_3_county")
        .select(
            "state_abbr",
            "county_name",
            F.col("position").alias("county_rank_in_state"),
            "prevalence_pct",
            "moving_avg_3_county",
        )
        .orderBy("county_rank_in_state")
    )


def _with_state_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep published rows with a state and add the moments per state and measure as ``state``."""
    unique_columns = dict.fromkeys([*STATE_MEASURE_KEYS, "prevalence_pct", *columns])
    df = materialize(
        filter_state_rows(filter_published_values(df)).select(*unique_columns)
    )
    state_moments = df.groupBy(*STATE_MEASURE_KEYS).agg(
        moments("prevalence_pct").alias("state")
    )
    return join_lookup(df, state_moments, STATE_MEASURE_KEYS)


def state_outliers(
    fact: DataFrame, measure: str = "DIABETES", min_z: float = 1.5
) -> DataFrame:
    """Return counties at least ``min_z`` sample standard deviations above their state's mean."""
    context_columns = ("median_household_income", "pct_uninsured", "total_population")
    value = F.col("prevalence_pct")
    state_moments = F.col("state")
    return (
        _with_state_moments(
            filter_census_matched(fact, measure), [*COUNTY_COLUMNS, *context_columns]
        )
        .filter(z_score_at_least(value, state_moments, min_z))
        .select(
            *COUNTY_COLUMNS,
            value,
            moments_mean(state_moments).alias("state_avg_pct"),
            moments_stddev(state_moments).alias("state_stddev"),
            rounded_z_score(value, state_moments).alias("z_score"),
            *context_columns,
        )
        .orderBy(*descending_sort_keys("z_score"))
    )


def multi_measure_outliers(
    fact: DataFrame,
    min_z: float = 1.5,
    min_measures: int = 2,
    measures: Sequence[str] = CORE_MEASURES,
) -> DataFrame:
    """Return counties that are high within-state outliers on at least ``min_measures`` measures."""
    value = F.col("prevalence_pct")
    state_moments = F.col("state")
    is_high = F.col("is_high")
    high_measures = F.array_sort(F.collect_list(F.when(is_high, F.col("measure_id"))))
    county_scores = (
        _with_state_moments(filter_census_matched(fact, *measures), ["county_fips"])
        .filter(state_moments["scatter"] > 0)
        .withColumn("is_high", z_score_at_least(value, state_moments, min_z))
        .groupBy("county_fips")
        .agg(
            F.count("*").cast("int").alias("measures_scored"),
            F.count_if(is_high).cast("int").alias("measures_high"),
            F.array_join(high_measures, ",").alias("high_measures"),
            F.max(rounded_z_score(value, state_moments)).alias("max_z_score"),
        )
    )
    return county_scores.filter(F.col("measures_high") >= min_measures)


def county_benchmark(
    fact: DataFrame, counties: Sequence[str] | None = None
) -> DataFrame:
    """Compare each measure with its state and national means, for all or the given counties."""
    df = filter_census_matched(fact).filter("measure_id IS NOT NULL")
    df = materialize(df.select(*COUNTY_COLUMNS, "measure_id", "prevalence_pct"))
    units = hundredths("prevalence_pct")
    window = Window.partitionBy("measure_id")
    has_state = F.col("state_abbr").isNotNull()
    totals = (
        df.groupBy(*STATE_MEASURE_KEYS)
        .agg(F.sum(units).alias("total"), F.count(units).alias("count"))
        .select(
            *STATE_MEASURE_KEYS,
            F.when(has_state, F.col("total")).alias("state_total"),
            F.col("count").alias("state_count"),
            F.sum("total").over(window).alias("national_total"),
            F.sum("count").over(window).alias("national_count"),
        )
    )

    def mean(scope: str) -> Column:
        return mean_from_total(F.col(f"{scope}_total"), F.col(f"{scope}_count"))

    def gap_to_mean(scope: str) -> Column:
        count = F.col(f"{scope}_count")
        return mean_from_total(units * count - F.col(f"{scope}_total"), count, 7)

    means = {"state_avg_pct": mean("state"), "national_avg_pct": mean("national")}
    selected = (
        df if counties is None else df.filter(F.col("county_fips").isin(*counties))
    )
    return join_lookup(selected, totals.withColumns(means), STATE_MEASURE_KEYS).select(
        *df.columns,
        *means,
        gap_to_mean("state").alias("gap_to_state"),
        gap_to_mean("national").alias("gap_to_nation"),
    )


def run_state_rankings(
    spark: SparkSession, data_dir: str, measure: str = "DIABETES"
) -> DataFrame:
    """Rank the states by the mean county prevalence of one measure."""
    return state_rankings(load_fact(spark, data_dir, [measure]), measure)


def run_state_disparity(
    spark: SparkSession, data_dir: str, measure: str = "DIABETES", min_counties: int = 5
) -> DataFrame:
    """Compute the gap between each state's highest- and lowest-prevalence counties."""
    return state_disparity(load_fact(spark, data_dir, [measure]), measure, min_counties)


def run_state_leaderboards(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """List each state's highest-prevalence counties for every measure."""
    return state_leaderboards(load_fact(spark, data_dir), limit)


def run_state_moving_average(
    spark: SparkSession, data_dir: str, measure: str = "DIABETES", state: str = "TX"
) -> DataFrame:
    """Rank one state's counties by prevalence and compute a moving average."""
    return state_moving_average(load_fact(spark, data_dir, [measure]), measure, state)


def run_state_outliers(
    spark: SparkSession, data_dir: str, measure: str = "DIABETES", min_z: float = 1.5
) -> DataFrame:
    """Flag counties with a high within-state z-score for one measure."""
    return state_outliers(load_fact(spark, data_dir, [measure]), measure, min_z)


def run_multi_measure_outliers(
    spark: SparkSession, data_dir: str, min_z: float = 1.5, min_measures: int = 2
) -> DataFrame:
    """Flag counties with high within-state z-scores on several core conditions."""
    return multi_measure_outliers(
        load_fact(spark, data_dir, CORE_MEASURES), min_z, min_measures
    )


def run_county_benchmark(
    spark: SparkSession, data_dir: str, counties: Sequence[str] | None = None
) -> DataFrame:
    """Compare each county's measures with the state and national means."""
    return county_benchmark(load_fact(spark, data_dir), counties)
