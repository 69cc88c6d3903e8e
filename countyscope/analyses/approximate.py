"""Approximate analyses that trade a small, stated error for speed: sketches, sampling, bootstrap."""

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countyscope.analyses.county_lists import rename_prevalence_column
from countyscope.analyses.distributions import group_by_state_and_nation, geo_level
from countyscope.analyses.slices import (
    STATE_MEASURE_KEYS,
    filter_census_matched,
    filter_published_values,
)
from countyscope.domain import CORE_MEASURES, QUARTILE_FIGURES
from countyscope.functions.exact import hundredths
from countyscope.functions.rowwise import sum_columns
from countyscope.operators.joins import join_lookup
from countyscope.operators.levels import count_by_value
from countyscope.operators.ordering import nulls_as_infinity
from countyscope.operators.sampling import stratified_sample
from countyscope.plans.marts import load_fact
from countyscope.plans.staging import read_demographics, read_estimates
from countyscope.sources.pages import estimate_records
from countyscope.sources.tables import read_documents, read_raw
from countyscope.storage.tables import StoredTable
from countyscope.storage.workspace import materialize, resolve_output_folder

# Quantile sketches have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 500

# HyperLogLog sketches use 2 ** 14 registers, for a standard error of about 0.8%.
_SKETCH_BITS = 14

# Each distribution is summarised by 2 ** 8 - 1 quantiles, so a binary search takes eight steps.
_SUMMARY_BISECTION_STEPS = 8


def approx_measure_percentiles(estimates_df: DataFrame) -> DataFrame:
    """Estimate the p10, median and p90 of each measure, by state and nationally."""
    quantiles = {"p10_pct": 0.1, "median_pct": 0.5, "p90_pct": 0.9}
    approx_values = F.approx_percentile(
        "prevalence_pct", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        group_by_state_and_nation(filter_published_values(estimates_df))
        .agg(
            geo_level(),
            F.count("*").alias("value_count"),
            *(approx_values[index].alias(name) for index, name in enumerate(quantiles)),
        )
        .select("geo_level", *STATE_MEASURE_KEYS, "value_count", *quantiles)
    )


def approx_county_counts(raw_df: DataFrame) -> DataFrame:
    """Estimate distinct county counts in the raw data by state and measure, with subtotals.

    HyperLogLog sketches are built once and merged for the subtotals to avoid rescanning the input.
    """
    group_cols = ("stateabbr", "measureid")
    sketches_df = (
        raw_df.dropna(subset=["locationid", *group_cols])
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(F.xxhash64("locationid"), _SKETCH_BITS).alias("counties"),
        )
    )
    # A placeholder row with a null sketch ensures a grand total even when the input is empty.
    placeholder_df = raw_df.sparkSession.range(1).select(
        F.lit(0).cast("long").alias("rows")
    )
    grain = F.lit(["state_measure", "state", "measure", "all"])[
        F.grouping_id().cast("int")
    ]
    return (
        sketches_df.unionByName(placeholder_df, allowMissingColumns=True)
        .cube(*group_cols)
        .agg(
            grain.alias("grain"),
            F.sum("rows").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("counties", True)).alias(
                "approx_counties"
            ),
        )
        .where("row_count > 0 OR grain = 'all'")
        .select("grain", *group_cols, "row_count", "approx_counties")
    )


def quartile_cut_points(demographics_df: DataFrame) -> DataFrame:
    """Return one row of three approximate cut points per quartile column, with nulls as infinity."""
    return demographics_df.agg(
        *(
            F.approx_percentile(
                nulls_as_infinity(source_col), [0.25, 0.5, 0.75], QUANTILE_ACCURACY
            ).alias(name)
            for name, source_col in QUARTILE_FIGURES.items()
        )
    )


def assign_quartiles(demographics_df: DataFrame, cut_points_df: DataFrame) -> DataFrame:
    """Bucket existing or new counties by :func:`quartile_cut_points`. Ties share a quartile."""
    cut_points = cut_points_df.first()

    def compute_quartile(name: str) -> Column:
        value = nulls_as_infinity(QUARTILE_FIGURES[name])
        return sum_columns(
            [
                F.lit(1),
                *(
                    (value > threshold).cast("int")
                    for threshold in cut_points[name] or ()
                ),
            ]
        )

    quartile_cols = [compute_quartile(name).alias(name) for name in QUARTILE_FIGURES]
    return demographics_df.select(
        "county_fips", *QUARTILE_FIGURES.values(), *quartile_cols
    )


def distribution_summary(estimates_df: DataFrame) -> DataFrame:
    """Compute evenly spaced ``quantiles`` per measure (2 KB each, regardless of row count)."""
    num_buckets = 2**_SUMMARY_BISECTION_STEPS
    probabilities = F.expr(
        f"array({', '.join(f'{i / num_buckets}D' for i in range(1, num_buckets))})"
    )
    value = F.col("prevalence_pct").cast("double")
    quantiles = F.approx_percentile(value, probabilities, QUANTILE_ACCURACY)
    return (
        filter_published_values(estimates_df)
        .groupBy("measure_id")
        .agg(quantiles.alias("quantiles"))
    )


def estimate_percentile_ranks(
    records_df: DataFrame, summary_df: DataFrame
) -> DataFrame:
    """Estimate new values' percentile ranks from a :func:`distribution_summary`, within 0.6 points."""
    quantiles = F.col("quantiles")

    def advance_binary_search(offset: Column, stride: Column) -> Column:
        is_below = quantiles[offset + stride - 1] < F.col("data_value")
        return offset + stride * is_below.cast("int")

    strides = F.lit([2**power for power in reversed(range(_SUMMARY_BISECTION_STEPS))])
    pct_rank = (
        F.aggregate(strides, F.lit(0), advance_binary_search)
        * 100
        / (2**_SUMMARY_BISECTION_STEPS - 1)
    )
    valid_df = records_df.where("measureid IS NOT NULL AND data_value IS NOT NULL")
    return join_lookup(
        valid_df, summary_df.withColumnRenamed("measure_id", "measureid"), ["measureid"]
    ).select(
        "page_id",
        "record_no",
        "locationid",
        "measureid",
        "data_value",
        pct_rank.alias("approx_pct_rank"),
    )


def sample_scatter_points(
    fact_df: DataFrame, measure: str = "DIABETES", per_tier: int = 200, seed: int = 0
) -> DataFrame:
    """Sample scatter points equally from each population tier, weighted to represent all counties."""
    stratum_col = "population_size_category"
    valid_df = filter_published_values(filter_census_matched(fact_df, measure)).where(
        "pct_uninsured IS NOT NULL"
    )
    points_df = materialize(
        valid_df.select("county_fips", stratum_col, "prevalence_pct", "pct_uninsured")
    )
    sample_df = stratified_sample(
        points_df, [stratum_col], "county_fips", per_tier, seed
    )
    return rename_prevalence_column(sample_df, measure)


def bootstrap_income_gap(
    fact_df: DataFrame, resamples: int = 1_000, seed: int = 0
) -> DataFrame:
    """Bootstrap a 95% confidence interval for each core condition's prevalence gap by income.

    The gap is the mean of the lowest income quartile minus the mean of the highest.
    Sampling counties with replacement is equivalent to one multinomial draw over the value counts,
    so resampling uses those counts and its cost does not grow with the number of counties.
    """

    def bootstrap_measure(value_counts_pdf: pd.DataFrame) -> pd.DataFrame:
        measure = value_counts_pdf["measure_id"].iat[0]
        rng = np.random.default_rng([seed, zlib.crc32(measure.encode())])
        quartile_stats = []
        for _, quartile_pdf in value_counts_pdf.sort_values("units").groupby(
            "income_quartile"
        ):
            count, values = (
                quartile_pdf["level_rows"].sum(),
                quartile_pdf["units"].to_numpy() / 100,
            )
            probabilities = quartile_pdf["level_rows"].to_numpy() / count
            means = [
                rng.multinomial(count, probabilities) @ values / count
                for _ in range(resamples)
            ]
            quartile_stats.append((count, probabilities @ values, np.array(means)))
        if len(quartile_stats) < 2:
            return pd.DataFrame()
        (low_count, low_mean, low_means), (high_count, high_mean, high_means) = (
            quartile_stats
        )
        interval = np.percentile(low_means - high_means, [2.5, 97.5])
        return pd.DataFrame(
            [(measure, low_count, high_count, low_mean - high_mean, *interval)]
        )

    outer_quartiles_df = filter_published_values(
        filter_census_matched(fact_df, *CORE_MEASURES)
    ).where("income_quartile IN (1, 4)")
    outer_quartiles_df = outer_quartiles_df.withColumn(
        "units", hundredths("prevalence_pct")
    )
    return (
        count_by_value(outer_quartiles_df, ["measure_id", "income_quartile"], "units")
        .groupBy("measure_id")
        .applyInPandas(
            bootstrap_measure,
            "measure_id string, low_count long, high_count long, "
            "gap_points double, gap_low double, gap_high double",
        )
    )


def run_approx_measure_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p10, median and p90 of each measure, by state and nationally."""
    return approx_measure_percentiles(read_estimates(spark, data_dir))


def run_approx_county_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct county counts in the raw data by state and measure."""
    return approx_county_counts(read_raw(spark, data_dir, "places_county"))


def run_approx_county_quartiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store approximate quartile cut points and use them to assign each county's quartiles."""
    table = StoredTable(
        spark, f"{resolve_output_folder(spark, output_dir, 'quartiles')}/cut_points"
    )
    demographics_df = read_demographics(spark, data_dir)
    return assign_quartiles(
        demographics_df, table.replace(quartile_cut_points(demographics_df))
    )


def run_approx_national_ranks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the loaded release's quantiles and estimate percentile ranks for newly fetched values."""
    table = StoredTable(
        spark,
        f"{resolve_output_folder(spark, output_dir, 'ranks')}/distribution_summary",
    )
    summary_df = table.replace(distribution_summary(read_estimates(spark, data_dir)))
    records_df = estimate_records(read_documents(spark, data_dir, "places_pages"))
    return estimate_percentile_ranks(records_df, summary_df)


def run_sample_scatter_points(
    spark: SparkSession,
    data_dir: str,
    measure: str = "DIABETES",
    per_tier: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Draw a weighted sample of counties for plotting, stratified by population tier."""
    return sample_scatter_points(
        load_fact(spark, data_dir, [measure]), measure, per_tier, seed
    )


def run_bootstrap_income_gap(
    spark: SparkSession, data_dir: str, resamples: int = 1_000, seed: int = 0
) -> DataFrame:
    """Bootstrap a confidence interval for each core condition's low- vs. high-income county gap."""
    fact_df = load_fact(spark, data_dir, CORE_MEASURES, ["income_quartile"])
    return bootstrap_income_gap(fact_df, resamples, seed)
