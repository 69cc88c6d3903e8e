"""Outlier-robust baselines (sigma clipping) and trend lines (Huber regression)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from countyscope.analyses.associations import MIN_COUNTIES
from countyscope.analyses.slices import (
    STATE_MEASURE_KEYS,
    filter_state_rows,
    filter_census_matched,
    filter_published_values,
)
from countyscope.domain import CORE_MEASURES
from countyscope.functions.exact import hundredths
from countyscope.functions.pairs import co_moments
from countyscope.operators.kmeans import ConvergenceError
from countyscope.operators.levels import count_by_value
from countyscope.plans.marts import load_fact
from countyscope.sources.tables import create_small_dataframe
from countyscope.storage.workspace import materialize

# Huber's constant: 95% as efficient as least squares when the residuals are normal.
HUBER_CUTOFF = 1.345
_CONVERGENCE_TOLERANCE = 1e-10


def sigma_clip(value_counts: Sequence[Sequence[int]], sigma: Fraction) -> tuple:
    """Iteratively drop values more than ``sigma`` sample standard deviations from the mean.

    ``value_counts`` holds (value in hundredths, row count) pairs. Comparisons use exact integer
    arithmetic, so a value on the threshold is retained. Returns the retained row count, the number
    of iterations, the mean and the sample standard deviation.
    """
    retained, iterations = [(int(value), int(freq)) for value, freq in value_counts], 0
    while True:
        count = sum(freq for _, freq in retained)
        total = sum(value * freq for value, freq in retained)
        if count < 2:
            return count, iterations, total / 100 if count else None, None
        scaled_variance = (
            count * sum(value * value * freq for value, freq in retained)
            - total * total
        )
        threshold = math.isqrt(
            math.floor(sigma**2 * scaled_variance * count / (count - 1))
        )
        inliers = [
            (value, freq)
            for value, freq in retained
            if abs(value * count - total) <= threshold
        ]
        if len(inliers) == len(retained):
            stddev = math.sqrt(scaled_variance / (count * (count - 1)))
            return count, iterations, total / (100 * count), stddev / 100
        retained, iterations = inliers, iterations + 1


def trimmed_state_baselines(fact_df: DataFrame, deviations: float = 3) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation for each state and measure.

    Counties are aggregated into value counts once; the iterative clipping uses only those counts.
    """
    sigma = Fraction(str(deviations))

    @F.pandas_udf(
        "kept_count long, rounds int, baseline_pct double, baseline_stddev double"
    )
    def sigma_clip_udf(groups: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [sigma_clip(value_counts, sigma) for value_counts in groups]
        )

    values_df = filter_state_rows(
        filter_published_values(filter_census_matched(fact_df))
    ).withColumn("units", hundredths("prevalence_pct"))
    return (
        count_by_value(values_df, STATE_MEASURE_KEYS, "units")
        .groupBy(*STATE_MEASURE_KEYS)
        .agg(
            F.sum("level_rows").alias("value_count"),
            F.collect_list(F.array("units", "level_rows")).alias("levels"),
        )
        .withColumn("trimmed", sigma_clip_udf("levels"))
        .select(*STATE_MEASURE_KEYS, "value_count", "trimmed.*")
    )


@dataclass
class _HuberFit:
    """Huber solver state. ``line`` is the fitted value at mean x, in hundredths, and the slope."""

    points: int
    mean_x: float
    spread_x: float
    cutoff: float
    line: np.ndarray
    settled: bool
    passes: int = 0
    best_loss: float = math.inf
    safe_line: np.ndarray | None = None

    @classmethod
    def from_least_squares(cls, moments: Row) -> "_HuberFit":
        count, xx, yy, xy = (int(moments[name]) for name in ("count", "xx", "yy", "xy"))
        cutoff = HUBER_CUTOFF * math.sqrt(Fraction(xx * yy - xy * xy, xx)) / count
        line = np.array([moments.y / count, xy / xx])
        return cls(
            count,
            moments.x / count,
            math.sqrt(xx) / count,
            cutoff,
            line,
            settled=cutoff == 0,
        )

    def step(self, sums: Row) -> None:
        """Take a Newton step, or redo the last one by reweighted least squares if the loss rose."""
        self.passes += 1
        if sums.loss > self.best_loss * (1 + _CONVERGENCE_TOLERANCE):
            self.line, self.best_loss = self.safe_line, math.inf
            return
        hessian, weighted_gram = (
            np.array([m[:2], m[1:]]) for m in (sums.curvature, sums.weights)
        )
        update = np.linalg.solve(weighted_gram, sums.pull)
        self.best_loss, self.safe_line = sums.loss, self.line + update
        if np.linalg.det(hessian) > _CONVERGENCE_TOLERANCE * np.linalg.det(
            weighted_gram
        ):
            update = np.linalg.solve(hessian, sums.pull)
        self.line = self.line + update
        self.settled = (
            abs(update[0]) + abs(update[1]) * self.spread_x
            <= _CONVERGENCE_TOLERANCE * self.cutoff
        )


def _huber_loss_and_derivatives(
    points_df: DataFrame, fits: dict[str, _HuberFit]
) -> list[Row]:
    """Compute the Huber loss and its derivatives for every measure's current fit in one pass."""
    params_by_measure = F.map_from_arrays(
        F.lit(list(fits)),
        F.lit([[fit.mean_x, fit.cutoff, *fit.line.tolist()] for fit in fits.values()]),
    )
    mean_x, cutoff, y_at_mean_x, slope = (F.col("state")[index] for index in range(4))
    x = F.col("x") - mean_x
    residual = F.col("residual")
    abs_residual = F.abs("residual")
    weight = F.col("weight")

    def sum_by_power(term: Column, num_powers: int) -> Column:
        return F.array(
            *(F.sum(term * factor) for factor in (1.0, x, x * x)[:num_powers])
        )

    return (
        points_df.where(F.col("measure_id").isin(*fits))
        .withColumn("state", params_by_measure[F.col("measure_id")])
        .withColumn("residual", F.col("y") - y_at_mean_x - slope * x)
        .withColumn("weight", cutoff / F.greatest(abs_residual, cutoff))
        .groupBy("measure_id")
        .agg(
            F.sum(weight * residual * residual * (1 - weight / 2)).alias("loss"),
            sum_by_power(weight * residual, 2).alias("pull"),
            sum_by_power(F.floor(weight), 3).alias("curvature"),
            sum_by_power(weight, 3).alias("weights"),
        )
        .collect()
    )


def robust_trend_lines(
    fact_df: DataFrame, measures: Sequence[str] = CORE_MEASURES, max_passes: int = 200
) -> DataFrame:
    """Fit a Huber regression of prevalence on the uninsured rate for each measure.

    The loss is linear rather than quadratic beyond ``cutoff``, which is set by the least-squares
    fit. All measures share each pass, and only a few sums per measure are collected. Raises
    ``ConvergenceError`` if a fit has not converged after ``max_passes``.
    """
    valid_df = filter_published_values(filter_census_matched(fact_df, *measures)).where(
        "pct_uninsured IS NOT NULL"
    )
    x = hundredths("pct_uninsured").alias("x")
    y = hundredths("prevalence_pct").alias("y")
    points_df = materialize(valid_df.select("measure_id", x, y))
    moment_rows = (
        points_df.groupBy("measure_id")
        .agg(co_moments(F.col("x"), F.col("y")))
        .collect()
    )
    fits = {
        measure: _HuberFit.from_least_squares(moments)
        for measure, moments in moment_rows
        if moments["count"] >= MIN_COUNTIES and moments.xx > 0
    }
    while unconverged := {
        measure: fit for measure, fit in fits.items() if not fit.settled
    }:
        if any(fit.passes >= max_passes for fit in unconverged.values()):
            raise ConvergenceError(
                f"The lines of {sorted(unconverged)} still move after {max_passes} passes"
            )
        for sums in _huber_loss_and_derivatives(points_df, unconverged):
            fits[sums.measure_id].step(sums)

    result_rows = []
    for measure, fit in sorted(fits.items()):
        y_at_mean_x, slope = fit.line.tolist()
        intercept = (y_at_mean_x - slope * fit.mean_x) / 100
        result_rows.append(
            (measure, fit.points, fit.cutoff / 100, slope, intercept, fit.passes)
        )
    return create_small_dataframe(
        fact_df.sparkSession,
        result_rows,
        "measure_id string, point_count long, cutoff double, slope double, intercept double, "
        "rounds int",
    )


def run_trimmed_state_baselines(
    spark: SparkSession, data_dir: str, deviations: float = 3
) -> DataFrame:
    """Compute each state's baseline for every measure, excluding outlier counties."""
    return trimmed_state_baselines(load_fact(spark, data_dir), deviations)


def run_robust_trend_lines(
    spark: SparkSession, data_dir: str, max_passes: int = 200
) -> DataFrame:
    """Fit outlier-robust trend lines of prevalence against the uninsured rate."""
    return robust_trend_lines(
        load_fact(spark, data_dir, CORE_MEASURES), max_passes=max_passes
    )
