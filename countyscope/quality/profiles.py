"""Single-row profiles of the raw tables, for the initial inspection of a delivery."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countyscope.functions.parsing import nan_to_null
from countyscope.operators.ordering import exact_median
from countyscope.sources.tables import read_raw


def _concat_sorted_distinct(column: str) -> Column:
    return F.array_join(F.array_sort(F.collect_set(column)).cast("array<string>"), ",")


def profile_estimates(estimates: DataFrame) -> DataFrame:
    """Return row, distinct county and null counts, along with the distinct measures and years."""
    # Two narrow grouping sets keep the set of measures out of the per-county aggregation buffers.
    by_county = [F.col("locationid")]
    by_measure = [F.col("measureid"), F.col("year")]
    counts = estimates.groupingSets(
        [by_county, by_measure], *by_county, *by_measure
    ).agg(
        (F.grouping("locationid") == 1).alias("by_measure"),
        F.count("*").alias("rows"),
        F.count_if(nan_to_null("data_value").isNull()).alias("nulls"),
    )

    def sum_over_measures(column: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("by_measure"), F.col(column))), F.lit(0))

    return counts.agg(
        sum_over_measures("rows").alias("row_count"),
        F.count("locationid").alias("county_count"),
        F.size(F.collect_set("measureid")).cast("long").alias("measure_count"),
        _concat_sorted_distinct("measureid").alias("measure_ids"),
        _concat_sorted_distinct("year").alias("years"),
        sum_over_measures("nulls").alias("null_values"),
    )


def profile_demographics(census: DataFrame) -> DataFrame:
    """Return row, distinct key and null counts, the exact median income and mean uninsured rate."""
    income = nan_to_null("median_household_income")
    uninsured = nan_to_null("pct_uninsured")
    return census.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("fips").alias("key_count"),
        F.count_if(income.isNull()).alias("null_incomes"),
        F.count_if(uninsured.isNull()).alias("null_uninsured"),
        F.lit(exact_median(census, income, "fips"))
        .cast("double")
        .alias("median_income"),
        F.avg(uninsured).alias("mean_uninsured"),
    )


def run_profile_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw estimates as stored."""
    return profile_estimates(read_raw(spark, data_dir, "places_county"))


def run_profile_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw census table as stored."""
    return profile_demographics(read_raw(spark, data_dir, "acs_county"))
