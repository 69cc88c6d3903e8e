"""Out-of-fold predictions: each county is scored by a model that was not trained on its label.

Every job saves its model and its holdout metrics. To score new counties, load the
model with :meth:`LinearModel.load` and apply ``predict()`` to :func:`with_demographic_features`.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countyscope.analyses.slices import (
    max_aggregates,
    filter_census_matched,
    pivot_aggregates,
)
from countyscope.domain import ALL_MEASURES, DEMOGRAPHIC_FIGURES, SOCIAL_RISK_MEASURES
from countyscope.learning.linear import FitLimits, LinearModel, fit_linear, assign_fold
from countyscope.plans.marts import load_fact
from countyscope.session import run_concurrently
from countyscope.storage.tables import StoredTable
from countyscope.storage.workspace import materialize, resolve_output_folder

DEMOGRAPHIC_FEATURES = (
    *(f"x_{figure}" for figure in DEMOGRAPHIC_FIGURES),
    "x_log_income",
)

# Measures surveyed together with the social risks. They tend to be missing in the same states,
# so using them as features would make the model fail exactly where it is needed.
_SOCIAL_NEEDS = (
    *SOCIAL_RISK_MEASURES,
    "FOODSTAMP",
    "SHUTUTILITY",
    "LONELINESS",
    "EMOTIONSPT",
)
_HEALTH_MEASURES = tuple(name for name in ALL_MEASURES if name not in _SOCIAL_NEEDS)


def _null_if_out_of_range(column: str, low: float = 0, high: float = 100) -> Column:
    return F.when(F.col(column).between(low, high), F.col(column).cast("double"))


def _clip_to_percent(value: Column) -> Column:
    return (
        F.when(value < 0, 0.0).when(value > 100, 100.0).otherwise(value.cast("double"))
    )


def with_demographic_features(
    counties_df: DataFrame, limits: FitLimits = FitLimits()
) -> DataFrame:
    """Add feature columns. Out-of-range values, such as a count in a rate column, become null."""
    income = _null_if_out_of_range("median_household_income", 1, limits.max_income)
    features = {
        f"x_{figure}": _null_if_out_of_range(figure) for figure in DEMOGRAPHIC_FIGURES
    }
    return counties_df.withColumns(
        {**features, "x_median_household_income": income, "x_log_income": F.log(income)}
    )


def _build_training_data(
    counties_df: DataFrame, seed: int, limits: FitLimits, *columns: Column | str
) -> DataFrame:
    fold = assign_fold("county_fips", seed).alias("fold")
    features_df = with_demographic_features(counties_df, limits)
    return materialize(
        features_df.select("county_fips", fold, *DEMOGRAPHIC_FEATURES, *columns)
    )


def predict_county_prevalence(
    fact_df: DataFrame,
    measure: str = "DIABETES",
    seed: int = 0,
    limits: FitLimits = FitLimits(),
) -> tuple[DataFrame, LinearModel]:
    """Predict each county's prevalence from its demographics and compute the residual."""
    prevalence = F.col("prevalence_pct")
    target = _clip_to_percent(prevalence).alias("target")
    training_df = _build_training_data(
        filter_census_matched(fact_df, measure), seed, limits, prevalence, target
    )
    model = fit_linear(training_df, DEMOGRAPHIC_FEATURES, ["target"], limits)
    expected = _clip_to_percent(F.col("predicted.target"))
    scored = training_df.withColumn("predicted", model.predict(F.col("fold"))).select(
        "county_fips",
        prevalence,
        expected.alias("expected_pct"),
        (prevalence - expected).alias("excess_points"),
    )
    return scored, model


def classify_high_burden(
    fact_df: DataFrame,
    measure: str = "DIABETES",
    min_rank: float = 75,
    seed: int = 0,
    limits: FitLimits = FitLimits(),
) -> tuple[DataFrame, LinearModel]:
    """Predict from demographics whether a county's national percentile is at least ``min_rank``."""
    is_high = F.when(
        F.col("prevalence_pct").isNotNull(), F.col("national_pct_rank") >= min_rank
    )
    training_df = _build_training_data(
        filter_census_matched(fact_df, measure), seed, limits, is_high.alias("is_high")
    )
    model = fit_linear(
        training_df, DEMOGRAPHIC_FEATURES, ["is_high"], limits, logistic=True
    )
    probability = model.predict(F.col("fold"))["is_high"].alias("probability")
    scored = training_df.select("county_fips", "is_high", probability)
    return scored.withColumn("predicted_high", F.col("probability") >= 0.5), model


def estimate_missing_measures(
    fact_df: DataFrame, seed: int = 0, limits: FitLimits = FitLimits()
) -> tuple[DataFrame, LinearModel]:
    """Estimate each county's three social risk measures from demographic and health features."""
    measures = {name: name for name in (*SOCIAL_RISK_MEASURES, *_HEALTH_MEASURES)}
    counties = filter_census_matched(fact_df).groupBy("county_fips")
    counties = counties.agg(
        *max_aggregates(DEMOGRAPHIC_FIGURES), *pivot_aggregates(measures)
    )
    training_df = _build_training_data(
        counties,
        seed,
        limits,
        F.struct(*SOCIAL_RISK_MEASURES).alias("observed"),
        *(_null_if_out_of_range(name).alias(name) for name in measures),
    )
    features = [*DEMOGRAPHIC_FEATURES, *_HEALTH_MEASURES]
    model = fit_linear(training_df, features, SOCIAL_RISK_MEASURES, limits)
    estimates = [
        F.struct(
            F.lit(measure).alias("measure_id"),
            F.col("observed")[measure].alias("observed_pct"),
            _clip_to_percent(F.col("predicted")[measure]).alias("estimated_pct"),
        )
        for measure in SOCIAL_RISK_MEASURES
    ]
    scored = training_df.withColumn("predicted", model.predict(F.col("fold")))
    return scored.select("county_fips", F.inline(F.array(*estimates))), model


def holdout_error_metrics(
    scored: DataFrame, error: Column, *group_cols: str
) -> DataFrame:
    """Compute the labelled county count, mean absolute error and root mean squared error."""
    return scored.groupBy(*group_cols).agg(
        F.count(error).alias("counties"),
        F.avg(F.abs(error)).alias("mean_absolute_error"),
        F.sqrt(F.avg(error * error)).alias("root_mean_squared_error"),
    )


def held_out_discrimination(scored: DataFrame, resolution: int = 10_000) -> DataFrame:
    """Compute ROC AUC, accuracy and calibration over labelled counties.

    Probabilities are grouped into ``resolution`` bins, so only the bin counts need sorting.
    """
    bins_df = (
        scored.filter("is_high IS NOT NULL")
        .groupBy(F.floor(F.col("probability") * resolution).alias("step"))
        .agg(
            F.count_if("is_high").cast("double").alias("high"),
            F.count_if(~F.col("is_high")).cast("double").alias("low"),
            F.count_if(F.col("is_high") == F.col("predicted_high")).alias("right"),
            F.sum("probability").alias("expected"),
        )
        .withColumn(
            "outranked", F.sum("low").over(Window.orderBy("step")) - F.col("low") / 2
        )
    )
    positives, negatives = F.sum("high"), F.sum("low")
    return bins_df.agg(
        (positives + negatives).cast("long").alias("counties"),
        F.try_divide(
            F.sum(F.col("high") * F.col("outranked")), positives * negatives
        ).alias("roc_area"),
        (F.sum("right") / (positives + negatives)).alias("accuracy"),
        (positives / (positives + negatives)).alias("share_high"),
        (F.sum("expected") / (positives + negatives)).alias("mean_probability"),
    )


def _save_model_outputs(
    folder: str,
    scored: DataFrame,
    model: LinearModel,
    evaluate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Save the scores, the model, and the holdout metrics computed by ``evaluate``."""
    spark = scored.sparkSession
    stored_df, _ = run_concurrently(
        spark,
        lambda: StoredTable(spark, f"{folder}/scores").replace(scored),
        lambda: model.save(spark, f"{folder}/model"),
    )
    StoredTable(spark, f"{folder}/held_out_quality").replace(evaluate(stored_df))
    return stored_df


def run_predict_county_prevalence(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    measure: str = "DIABETES",
    seed: int = 0,
    limits: Mapping[str, float] | None = None,
) -> DataFrame:
    """Compare each county's observed prevalence with the value predicted from its demographics."""
    folder = (
        f"{resolve_output_folder(spark, output_dir, 'learning')}/expected_prevalence"
    )
    fact_df = load_fact(spark, data_dir, [measure])
    fit_result = predict_county_prevalence(
        fact_df, measure, seed, FitLimits(**limits or {})
    )
    return _save_model_outputs(
        folder,
        *fit_result,
        lambda df: holdout_error_metrics(df, F.col("excess_points")),
    )


def run_classify_high_burden(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    measure: str = "DIABETES",
    seed: int = 0,
    limits: Mapping[str, float] | None = None,
) -> DataFrame:
    """Estimate from demographics each county's probability of being in the worst quartile."""
    folder = f"{resolve_output_folder(spark, output_dir, 'learning')}/high_burden"
    fact_df = load_fact(spark, data_dir, [measure], ["national_pct_rank"])
    fit_result = classify_high_burden(
        fact_df, measure, seed=seed, limits=FitLimits(**limits or {})
    )
    return _save_model_outputs(folder, *fit_result, held_out_discrimination)


def run_estimate_missing_measures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = 0,
    limits: Mapping[str, float] | None = None,
) -> DataFrame:
    """Estimate social risk measures for all counties, stored separately from published values."""
    folder = (
        f"{resolve_output_folder(spark, output_dir, 'learning')}/estimated_social_risks"
    )
    fit_result = estimate_missing_measures(
        load_fact(spark, data_dir), seed, FitLimits(**limits or {})
    )
    error = F.col("observed_pct") - F.col("estimated_pct")
    return _save_model_outputs(
        folder, *fit_result, lambda df: holdout_error_metrics(df, error, "measure_id")
    )
