"""Cross-fitted linear and logistic regression models.

Counties are assigned to folds by hashing their key. One model is fitted per held-out fold, so that
every county gets an out-of-fold prediction, and one is fitted on all folds to score new counties.
All models share each pass over the data: one pass for least squares, a few for logistic regression.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countyscope.operators.kmeans import ConvergenceError
from countyscope.operators.matrices import sum_over_batches
from countyscope.operators.sampling import sampling_hash
from countyscope.sources.tables import create_small_dataframe
from countyscope.storage.tables import StoredTable

FOLDS = 10

# A ridge penalty with the weight of one county keeps collinear or small datasets solvable.
_RIDGE, _INTERCEPT_RIDGE = 1.0, 1e-6
_STEP_TOLERANCE = 0.02

# Round fitted values so that results do not depend on task completion order.
_DECIMAL_PLACES = 7


@dataclass(frozen=True)
class FitLimits:
    """Outlier thresholds and the iteration limit for model fitting."""

    max_income: float = 1_000_000
    """Median incomes above this value are treated as missing."""
    clip_deviations: float = 6.0
    """Features are clipped to this many standard deviations from the mean."""
    max_passes: int = 50
    """A logistic fit raises ``ConvergenceError`` if it does not converge in this many passes."""


def assign_fold(key: str, seed: int) -> Column:
    return F.pmod(sampling_hash([key], seed), F.lit(FOLDS)).cast("int")


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass(frozen=True)
class LinearModel:
    """Weights indexed by target, held-out fold and term. The last fold index uses all the data.

    Features are standardised and clipped, and missing values are imputed with the mean.
    """

    features: list[str]
    targets: list[str]
    means: list[float]
    deviations: list[float]
    weights: list
    logistic: bool
    clip_deviations: float = FitLimits.clip_deviations

    def design(self, features: np.ndarray) -> np.ndarray:
        scaled = np.nan_to_num((features - self.means) / self.deviations)
        clipped = scaled.clip(-self.clip_deviations, self.clip_deviations)
        return np.column_stack([np.ones(len(features)), clipped])

    def predict(self, held_out_fold: Column | None = None) -> Column:
        """Return a struct column with one prediction per target. Requires the feature columns."""
        weights = np.array(self.weights)

        @F.pandas_udf(", ".join(f"{target} double" for target in self.targets))
        def score(batch: pd.DataFrame, folds: pd.Series) -> pd.DataFrame:
            design_matrix = self.design(batch.to_numpy(dtype=float))
            margins = (weights[:, folds.to_numpy()] * design_matrix).sum(axis=2).T
            return pd.DataFrame(_sigmoid(margins) if self.logistic else margins).round(
                _DECIMAL_PLACES
            )

        fold = F.lit(FOLDS) if held_out_fold is None else held_out_fold
        return score(F.struct(*self.features), fold)

    def save(self, spark: SparkSession, location: str) -> None:
        model_df = create_small_dataframe(
            spark, [(json.dumps(asdict(self)),)], "model string"
        )
        StoredTable(spark, location).replace(model_df)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "LinearModel":
        return cls(**json.loads(StoredTable(spark, location).read().first().model))


def _make_hessian_gradient_fn(model: LinearModel) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function from a ``fold, targets, features`` batch to all Hessians and gradients."""
    weights = np.array(model.weights)
    target_count = len(model.targets)

    def compute_hessian_gradient(batch: np.ndarray) -> np.ndarray:
        folds = batch[:, 0]
        design_matrix = model.design(batch[:, 1 + target_count :])
        sums = np.zeros((*weights.shape, weights.shape[-1] + 1))
        for target, fold in np.ndindex(weights.shape[:2]):
            train_mask = (folds != fold) & ~np.isnan(batch[:, 1 + target])
            x = design_matrix[train_mask]
            y = batch[train_mask, 1 + target]
            fitted = x @ weights[target, fold]
            fitted = _sigmoid(fitted) if model.logistic else fitted
            curvature = (fitted * (1 - fitted))[:, None] if model.logistic else 1.0
            sums[target, fold] = x.T @ np.column_stack([x * curvature, y - fitted])
        return sums

    return compute_hessian_gradient


def fit_linear(
    df: DataFrame,
    features: Sequence[str],
    targets: Sequence[str],
    limits: FitLimits = FitLimits(),
    logistic: bool = False,
) -> LinearModel:
    """Fit on a materialized DataFrame with a ``fold`` column, skipping null labels per target."""
    stats_df = df.agg(
        F.array(*map(F.avg, features)), F.array(*map(F.stddev_pop, features))
    )
    means, stddevs = (
        [round(x or 0.0, _DECIMAL_PLACES) for x in values]
        for values in stats_df.first()
    )
    weights = np.zeros((len(targets), FOLDS + 1, len(features) + 1))
    stddevs = [stddev or 1.0 for stddev in stddevs]
    model = LinearModel(
        [*features], [*targets], means, stddevs, weights.tolist(), logistic
    )
    model = replace(model, clip_deviations=limits.clip_deviations)

    training_df = df.select(
        [F.col(name).cast("double") for name in ("fold", *targets, *features)]
    )
    penalty = np.array([_INTERCEPT_RIDGE] + [_RIDGE] * len(features))
    for _ in range(limits.max_passes):
        sums = sum_over_batches(
            training_df,
            _make_hessian_gradient_fn(model),
            (*weights.shape, len(penalty) + 1),
        )
        gradient = sums[..., -1] - penalty * weights
        step = np.linalg.solve(sums[..., :-1] + np.diag(penalty), gradient[..., None])[
            ..., 0
        ]
        weights = (weights + step).round(_DECIMAL_PLACES)
        model = replace(model, weights=weights.tolist())
        if not logistic or np.abs(step).max() < _STEP_TOLERANCE:
            return model
    raise ConvergenceError(f"The weights still move after {limits.max_passes} passes")
