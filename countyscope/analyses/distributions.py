"""Distribution statistics for each measure, by county and by population."""

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from countyscope.analyses.slices import (
    COUNTY_COLUMNS,
    STATE_MEASURE_KEYS,
    descending_sort_keys,
    filter_state_rows,
    filter_census_matched,
    filter_published_values,
)
from countyscope.functions.exact import (
    exact_sum,
    hundredths,
    mean_from_total,
    rounded_percent,
    rounded_quotient,
)
from countyscope.operators.joins import join_lookup
from countyscope.operators.levels import summarize, summarize_tiles, with_group_tiles
from countyscope.operators.ordering import with_position
from countyscope.plans.marts import load_fact, load_ranked_estimates
from countyscope.plans.staging import read_estimates
from countyscope.storage.workspace import materialize

_MAP_LAYER_COLUMNS = (
    "county_fips",
    "measure_id",
    *COUNTY_COLUMNS[1:],
    "prevalence_pct",
    "national_pct_rank",
)


def geo_level() -> Column:
    """Label each row of a :func:`group_by_state_and_nation` aggregation as state or nation."""
    return (
        F.when(F.grouping("state_abbr") == 1, "nation")
        .otherwise("state")
        .alias("geo_level")
    )


def group_by_state_and_nation(df: DataFrame) -> GroupedData:
    """Group by measure and state, and by measure alone."""
    return df.groupingSets(
        [list(STATE_MEASURE_KEYS), ["measure_id"]], *STATE_MEASURE_KEYS
    )


def measure_summary(fact_df: DataFrame) -> DataFrame:
    """Compute the national mean, median, p10, p90 and range of each measure."""
    group_cols = ("measure_id", "measure_short", "measure_category")
    quantiles = {"national_median_pct": 0.5, "p10_pct": 0.1, "p90_pct": 0.9}
    return (
        summarize(
            filter_census_matched(fact_df), group_cols, "prevalence_pct", quantiles
        )
        .select(
            *group_cols,
            F.col("row_count").alias("counties_with_data"),
            F.col("mean").alias("national_avg_pct"),
            *quantiles,
            F.col("spread").alias("national_range"),
        )
        .orderBy(F.desc_nulls_first("national_avg_pct"), *group_cols)
    )


def decile_distribution(
    fact_df: DataFrame, measure: str = "OBESITY", buckets: int = 10
) -> DataFrame:
    """Summarise a measure over equal-count county buckets; suppressed values go in the last ones."""
    return (
        summarize_tiles(
            filter_census_matched(fact_df, measure),
            ["measure_id"],
            "prevalence_pct",
            buckets,
        )
        .select(
            F.col("tile").alias("decile"),
            F.col("row_count").alias("county_count"),
            F.col("minimum").alias("min_pct"),
            F.col("maximum").alias("max_pct"),
            F.col("mean").alias("avg_pct"),
        )
        .orderBy("decile")
    )


def cumulative_population_top(
    fact_df: DataFrame, measure: str = "DIABETES", limit: int = 100
) -> DataFrame:
    """Compute cumulative population and its share of the total for the top counties by prevalence."""
    counties_df = materialize(
        filter_census_matched(fact_df, measure).select(
            *COUNTY_COLUMNS, "prevalence_pct", "total_population"
        )
    )
    national_population = counties_df.agg(F.sum("total_population")).scalar()
    # A running total does not depend on later rows, so the limit can be applied before the window.
    cumulative_window = Window.orderBy(*descending_sort_keys()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    population_share = rounded_percent(
        F.col("cumulative_population"), F.col("everyone"), 9
    )
    return (
        counties_df.orderBy(*descending_sort_keys())
        .limit(limit)
        .withColumn(
            "cumulative_population", F.sum("total_population").over(cumulative_window)
        )
        .withColumn("everyone", national_population)
        .select(
            *counties_df.columns,
            "cumulative_population",
            population_share.alias("cumulative_pop_pct_of_us"),
        )
    )


def population_coverage_curve(fact_df: DataFrame) -> DataFrame:
    """Compute cumulative county and population shares per measure, by descending prevalence."""
    point_cols = ("measure_id", "county_fips", "prevalence_pct")
    points_df = filter_published_values(filter_census_matched(fact_df)).select(
        *point_cols, "total_population"
    )
    position = F.col("position")
    cumulative_population = F.col("running_weight")
    return with_position(
        points_df, descending_sort_keys(), ["measure_id"], weight="total_population"
    ).select(
        *point_cols,
        position.alias("curve_position"),
        cumulative_population.alias("cumulative_population"),
        rounded_percent(position, F.col("group_rows"), 5).alias("county_share_pct"),
        rounded_percent(cumulative_population, F.col("group_weight"), 9).alias(
            "population_share_pct"
        ),
    )


def county_map_layer(fact_df: DataFrame, classes: int = 10) -> DataFrame:
    """Compute the national colour class and gap to the state maximum, per county and measure."""
    prevalence = F.col("prevalence_pct")
    counties_df = fact_df.filter("measure_id IS NOT NULL").select(*_MAP_LAYER_COLUMNS)
    state_max_df = counties_df.groupBy(*STATE_MEASURE_KEYS).agg(
        F.max(prevalence).alias("state_max_pct")
    )
    binned_df = with_group_tiles(
        counties_df,
        ["measure_id"],
        "prevalence_pct",
        "county_fips",
        classes,
        "map_class",
    )
    return join_lookup(binned_df, state_max_df, STATE_MEASURE_KEYS).select(
        *counties_df.columns,
        "map_class",
        "state_max_pct",
        (F.col("state_max_pct") - prevalence).alias("below_state_max"),
    )


def weighted_geography_rollup(estimates_df: DataFrame) -> DataFrame:
    """Compute state and national prevalence weighted by adult population, with estimated cases."""
    prevalence_hundredths = hundredths("prevalence_pct")
    adult_population = F.col("population_18_plus")
    state_totals_df = (
        filter_state_rows(filter_published_values(estimates_df))
        .filter(adult_population > 0)
        .groupBy(*STATE_MEASURE_KEYS)
        .agg(
            F.count("*").alias("counties"),
            F.sum(adult_population).alias("adults"),
            F.sum(prevalence_hundredths).alias("total"),
            exact_sum(prevalence_hundredths * adult_population).alias("weighted_total"),
        )
    )
    county_count = F.sum("counties")
    weighted_total = F.sum("weighted_total")
    metrics = {
        "county_count": county_count,
        "adults": F.sum("adults"),
        "estimated_cases": rounded_quotient(weighted_total, 100 * 100),
        "weighted_pct": mean_from_total(weighted_total, F.sum("adults")),
        "unweighted_pct": mean_from_total(F.sum("total"), county_count),
    }
    return (
        group_by_state_and_nation(state_totals_df)
        .agg(geo_level(), *(metric.alias(name) for name, metric in metrics.items()))
        .select("geo_level", *STATE_MEASURE_KEYS, *metrics)
    )


def run_measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the national distribution of every measure."""
    return measure_summary(load_fact(spark, data_dir))


def run_decile_distribution(
    spark: SparkSession, data_dir: str, measure: str = "OBESITY", buckets: int = 10
) -> DataFrame:
    """Split counties into equal-count buckets for one measure and summarise each bucket."""
    return decile_distribution(load_fact(spark, data_dir, [measure]), measure, buckets)


def run_cumulative_population_top(
    spark: SparkSession, data_dir: str, measure: str = "DIABETES", limit: int = 100
) -> DataFrame:
    """Compute the cumulative population of the counties with the highest prevalence."""
    return cumulative_population_top(
        load_fact(spark, data_dir, [measure]), measure, limit
    )


def run_population_coverage_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full cumulative population coverage curve for each measure."""
    return population_coverage_curve(load_fact(spark, data_dir))


def run_county_map_layer(
    spark: SparkSession, data_dir: str, classes: int = 10
) -> DataFrame:
    """Build the county map layer for every measure."""
    return county_map_layer(
        load_ranked_estimates(spark, data_dir, None, _MAP_LAYER_COLUMNS), classes
    )


def run_weighted_geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up county estimates to state and national level, weighted by adult population."""
    return weighted_geography_rollup(read_estimates(spark, data_dir))
