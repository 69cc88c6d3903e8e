"""K-means over integer coordinates, using k-means|| initialization and Lloyd's algorithm.

Each iteration is one aggregation over the same materialized points, with the centroids as literals,
so the lineage does not grow. Sums are exact, which makes the result independent of partitioning.
"""

import itertools
import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countyscope.functions.rowwise import sum_columns
from countyscope.operators.sampling import sampling_hash

_SEED_PASSES = 5
_SAMPLES_PER_CENTRE = 8
_RECLUSTER_TRIES = 10


class ConvergenceError(RuntimeError):
    """An iterative fit did not converge within the maximum number of iterations."""


@dataclass(frozen=True)
class Clusters:
    """Cluster ``centres`` and ``sizes`` keyed by cluster ID. ``scales`` weight the coordinates."""

    coordinates: Sequence[str]
    scales: Sequence[float]
    centres: dict[int, list[float]]
    sizes: dict[int, int]

    def _squared_distance(self, centroid: Column) -> Column:
        axes = enumerate(zip(self.coordinates, self.scales))
        return sum_columns(
            F.pow((F.col(name) - centroid[i]) * scale, 2) for i, (name, scale) in axes
        )

    def _centres_in_order(self) -> Column:
        # A single literal keeps the centroids out of the generated code, so iterations can reuse it.
        centroids_json = json.dumps(
            [self.centres[cluster_id] for cluster_id in sorted(self.centres)]
        )
        return F.from_json(F.lit(centroids_json), "array<array<double>>")

    def _numbers(self) -> Column:
        return F.lit(sorted(self.centres)).cast("array<int>")

    def nearest(self) -> Column:
        """Return the cluster ID of the nearest centroid, breaking ties by lowest ID."""

        def select_nearest(sq_distances: Column) -> Column:
            position = F.array_position(sq_distances, F.array_min(sq_distances))
            return F.get(self._numbers(), position.cast("int") - 1)

        sq_distances = F.transform(self._centres_in_order(), self._squared_distance)
        return F.transform(F.array(sq_distances), select_nearest)[0]

    def smallest_square(self) -> Column:
        """Return the squared distance to the nearest centroid."""
        return F.array_min(
            F.transform(self._centres_in_order(), self._squared_distance)
        )

    def centre(self, cluster_id: Column) -> Column:
        """Return the centroid of the given cluster as an array."""
        return F.map_from_arrays(self._numbers(), self._centres_in_order())[cluster_id]

    def size(self, cluster_id: Column) -> Column:
        sizes = F.lit(
            [self.sizes[cluster_id] for cluster_id in sorted(self.sizes)]
        ).cast("array<long>")
        return F.map_from_arrays(self._numbers(), sizes)[cluster_id]

    def distance(self, cluster_id: Column) -> Column:
        """Return the scaled Euclidean distance to the centroid of the given cluster."""
        return F.sqrt(self._squared_distance(self.centre(cluster_id)))


def _recluster(
    candidates: np.ndarray, weights: np.ndarray, num_clusters: int, seed: int
) -> np.ndarray:
    """Return the best of several greedy, weighted k-means++ runs on the few distinct candidates."""
    if len(candidates) <= num_clusters:
        return candidates
    rng = np.random.default_rng(seed)

    def compute_sq_distances(centroids: np.ndarray) -> np.ndarray:
        return ((candidates[:, None] - centroids) ** 2).sum(axis=2)

    def compute_cost(centroids: np.ndarray) -> float:
        return weights @ compute_sq_distances(centroids).min(axis=1)

    def run_trial() -> np.ndarray:
        centroids, previous_cost = (
            rng.choice(candidates, 1, p=weights / weights.sum()),
            np.inf,
        )
        while len(centroids) < num_clusters:
            costs = weights * compute_sq_distances(centroids).min(axis=1)
            samples = rng.choice(candidates, _SAMPLES_PER_CENTRE, p=costs / costs.sum())
            centroids = min(
                (np.vstack([centroids, sample]) for sample in samples), key=compute_cost
            )
        while compute_cost(centroids) < previous_cost:
            previous_cost = compute_cost(centroids)
            labels = compute_sq_distances(centroids).argmin(axis=1)
            for label in np.unique(labels):
                centroids[label] = np.average(
                    candidates, axis=0, weights=weights * (labels == label)
                )
        return centroids

    return min((run_trial() for _ in range(_RECLUSTER_TRIES)), key=compute_cost)


def seed_centres(
    points: DataFrame, key: str, global_cluster: Clusters, num_clusters: int, seed: int
) -> Clusters:
    """Choose initial centroids from all points using k-means|| (Bahmani et al., 2012).

    Each iteration samples a few points with probability proportional to their squared distance from
    the existing candidates. Each candidate is then weighted by the number of points nearest to it.
    Sampling uses a hash of ``key`` and ``seed``, and ``global_cluster`` supplies the scales.
    """
    axes, candidates = list(global_cluster.coordinates), []

    def build_clusters(centroids: Sequence[Sequence[float]]) -> Clusters:
        return Clusters(
            axes, global_cluster.scales, dict(enumerate(map(list, centroids))), {}
        )

    for iteration in itertools.count():
        sq_distance = (
            build_clusters(candidates).smallest_square() if candidates else F.lit(1.0)
        )
        uniform = (
            F.shiftrightunsigned(sampling_hash([key, F.lit(iteration)], seed), 11) + 1
        ) / 2.0**53
        scored = points.select(
            *axes, F.try_divide(-F.log(uniform), sq_distance).alias("wait")
        )
        samples = scored.orderBy(F.asc_nulls_last("wait")).take(
            num_clusters * _SAMPLES_PER_CENTRE
        )
        new_candidates = sorted({row[:-1] for row in samples if row.wait is not None})
        candidates += new_candidates
        if not new_candidates or (
            iteration + 1 >= _SEED_PASSES and len(candidates) >= num_clusters
        ):
            break
    point_counts = dict(
        points.groupBy(build_clusters(candidates).nearest().alias("nearest"))
        .count()
        .collect()
    )
    weights = np.array(
        [point_counts[cluster_id] for cluster_id in range(len(candidates))]
    )
    scale_factors = np.array([scale or 1.0 for scale in global_cluster.scales])
    scaled = np.array(candidates, float).reshape(-1, len(axes)) * scale_factors
    return build_clusters(
        (_recluster(scaled, weights, num_clusters, seed) / scale_factors).tolist()
    )


def run_lloyd(
    points: DataFrame,
    coordinates: Sequence[str],
    labels: Column,
    max_iterations: int,
    scales: Sequence[float] | None = None,
    tolerance: float = 0.0,
) -> tuple[Column, Clusters, bool]:
    """Refine the initial ``labels`` until the fraction of points reassigned is at most ``tolerance``.

    Returns the final labels as an expression over ``points``, the resulting clusters, and whether
    they converged within ``max_iterations``. Empty clusters are dropped.
    """

    def compute_clusters(
        current_labels: Column, previous_labels: Column
    ) -> tuple[Clusters, int]:
        cluster_stats = (
            points.withColumns({"_label": current_labels, "_previous": previous_labels})
            .groupBy("_label")
            .agg(
                F.count("*"),
                F.count_if(F.col("_label") != F.col("_previous")),
                F.array(*map(F.sum, coordinates)),
            )
            .collect()
        )
        centroids = {
            label: [total / size for total in sums]
            for label, size, _, sums in cluster_stats
        }
        sizes = {label: size for label, size, _, _ in cluster_stats}
        new_clusters = Clusters(
            coordinates, scales or [1.0] * len(coordinates), centroids, sizes
        )
        return new_clusters, sum(
            num_reassigned for _, _, num_reassigned, _ in cluster_stats
        )

    clusters, _ = compute_clusters(labels, labels)
    for _ in range(max_iterations):
        previous_labels, labels = labels, clusters.nearest()
        clusters, num_reassigned = compute_clusters(labels, previous_labels)
        if num_reassigned <= tolerance * sum(clusters.sizes.values()):
            return labels, clusters, True
    return labels, clusters, False
