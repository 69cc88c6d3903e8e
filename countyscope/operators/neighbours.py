"""Exact k-nearest-neighbour search in low dimensions, without comparing all pairs.

Oversized cells are recursively split along one axis into slabs until each fits in a task. A local
search within each cell gives an upper bound on the distance to a point's true neighbours. Each
point is then queried against only the other cells within that radius.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countyscope.operators.joins import Lookup, join_lookup
from countyscope.operators.latest import top_n_per_group
from countyscope.storage.workspace import materialize, materialize_with_metric

CELL_POINTS = 4_000
_SLABS = 4

# Within a task: maximum points per leaf, and leaves compared in one matrix operation.
_LEAF_POINTS = 96
_LEAVES_PER_BATCH = 6


def _split_into_leaves(points: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the point indices of each k-d tree leaf, bisecting along the highest-variance axis."""
    stack = [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        if len(indices) <= _LEAF_POINTS:
            yield indices
        else:
            axis_values = points[indices, points[indices].std(axis=0).argmax()]
            stack += np.array_split(indices[axis_values.argsort(kind="stable")], 2)


def _search(
    queries: np.ndarray, targets: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of and distances to each query's nearest targets, padded with infinity."""
    leaves = list(_split_into_leaves(targets))
    leaf_mins = np.array([targets[leaf].min(axis=0) for leaf in leaves])
    leaf_maxs = np.array([targets[leaf].max(axis=0) for leaf in leaves])
    neighbour_idx = np.zeros((len(queries), count), dtype=np.int64)
    sq_distances = np.full((len(queries), count), np.inf)
    for query_idx in _split_into_leaves(queries):
        query_min = queries[query_idx].min(axis=0)
        query_max = queries[query_idx].max(axis=0)
        lower_bounds = (
            np.maximum(leaf_mins - query_max, query_min - leaf_maxs).clip(min=0) ** 2
        ).sum(axis=1)
        leaf_order = lower_bounds.argsort()
        for start in range(0, len(leaves), _LEAVES_PER_BATCH):
            query_idx = query_idx[
                sq_distances[query_idx].max(axis=1) > lower_bounds[leaf_order[start]]
            ]
            if not len(query_idx):
                break
            candidate_idx = np.concatenate(
                [leaves[n] for n in leaf_order[start:][:_LEAVES_PER_BATCH]]
            )
            axes = zip(queries[query_idx].T, targets[candidate_idx].T)
            merged = np.hstack(
                [
                    sq_distances[query_idx],
                    sum(np.subtract.outer(q, t) ** 2 for q, t in axes),
                ]
            )
            top_k = merged.argpartition(count - 1, axis=1)[:, :count]
            previous_idx = np.take_along_axis(
                neighbour_idx[query_idx], top_k.clip(max=count - 1), axis=1
            )
            neighbour_idx[query_idx] = np.where(
                top_k < count, previous_idx, candidate_idx[(top_k - count).clip(min=0)]
            )
            sq_distances[query_idx] = np.take_along_axis(merged, top_k, axis=1)
    return neighbour_idx, np.sqrt(sq_distances)


def _compute_slab_boundaries(assigned_points: DataFrame, axes: list[str]) -> DataFrame:
    """Return the highest-variance ``axis`` and its split points (``cuts``) per oversized cell."""
    quantiles = [slab / _SLABS for slab in range(1, _SLABS)]

    def build_split(axis_index: int, axis: str) -> Column:
        low, high = F.min(axis), F.max(axis)
        boundaries = F.array_remove(
            F.array_distinct(F.percentile_approx(axis, quantiles, 100)), high
        )
        midpoint = F.coalesce(F.nullif(low / 2 + high / 2, high), low)
        return F.struct(
            F.when(low < high, F.stddev_pop(axis)).alias("width"),
            F.lit(axis_index).alias("axis"),
            F.when(F.size(boundaries) > 0, boundaries)
            .otherwise(F.array(midpoint))
            .alias("cuts"),
        )

    best_split = F.array_max(
        F.array(*(build_split(*indexed_axis) for indexed_axis in enumerate(axes)))
    )
    cells = assigned_points.groupBy("cell").agg(
        F.count("*").alias("size"), best_split.alias("widest")
    )
    return cells.where(F.col("size") > CELL_POINTS).select(
        "cell", "widest.axis", "widest.cuts"
    )


def _assign_to_slabs(df: DataFrame, level: Lookup, axes: list[str]) -> DataFrame:
    """Assign each row of a split cell to every slab within its search radius (``reach``)."""
    axis_value = F.array(*axes)[F.col("axis")]
    radius = F.col("reach")

    def get_slab_index(coordinate: Column) -> Column:
        return F.array_size(F.filter("cuts", lambda boundary: boundary < coordinate))

    slabs = F.explode_outer(
        F.sequence(
            get_slab_index(axis_value - radius), get_slab_index(axis_value + radius)
        )
    )
    assigned = level.join(df).withColumn("slab", slabs)
    return assigned.withColumn("cell", F.concat_ws("", "cell", "slab")).select(
        *df.columns
    )


def _search_by_cell(
    points: DataFrame, row_count: int, axes: list[str], count: int
) -> DataFrame:
    """Return ``key, peer, distance`` rows that include each point's ``count`` nearest neighbours."""
    assigned_points = points.withColumns({"cell": F.lit(""), "reach": F.lit(0.0)})
    levels = []
    while not (
        boundaries := materialize(_compute_slab_boundaries(assigned_points, axes))
    ).isEmpty():
        levels.append(Lookup(boundaries, ["cell"]))
        assigned_points = materialize(
            _assign_to_slabs(assigned_points, levels[-1], axes)
        )

    def search_block(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("key")
        queries = pdf[pdf["asks"]]
        targets = pdf[pdf["resides"]]
        neighbour_idx, distances = _search(
            queries[axes].to_numpy(), targets[axes].to_numpy(), count + 1
        )
        neighbour_keys = targets["key"].to_numpy()[neighbour_idx]
        return queries[["key", "cell", *axes]].assign(
            peer=list(neighbour_keys), distance=list(distances)
        )

    key_type = points.schema["key"].dataType.simpleString()
    columns_ddl = (
        assigned_points.select("key", "cell", *axes).schema.toNullable().toDDL()
    )
    schema = f"{columns_ddl}, peer array<{key_type}>, distance array<double>"

    def search_all_blocks(df: DataFrame) -> DataFrame:
        # Cells are small but compute-heavy, so Spark must not coalesce their partitions by size.
        repartitioned = df.repartition(
            2 * row_count // CELL_POINTS + 1, "cell", "block"
        )
        return repartitioned.groupBy("cell", "block").applyInPandas(
            search_block, schema
        )

    local_blocks = assigned_points.selectExpr(
        "*", "0 AS block", "true AS asks", "true AS resides"
    )
    candidates = materialize(search_all_blocks(local_blocks))
    if levels:
        cross_cell_queries = candidates.selectExpr(
            "key", *axes, "cell AS home", "'' AS cell", "array_max(distance) AS reach"
        )
        for level in levels:
            cross_cell_queries = _assign_to_slabs(cross_cell_queries, level, axes)
        cross_cell_queries = materialize(
            cross_cell_queries.where("cell <> home").drop("home")
        )
        candidates = candidates.union(
            search_all_blocks(_build_search_blocks(cross_cell_queries, assigned_points))
        )
    pairs = candidates.select("key", F.inline(F.arrays_zip("peer", "distance")))
    return pairs.where((F.col("peer") != F.col("key")) & (F.col("distance") < math.inf))


def _build_search_blocks(
    cross_cell_queries: DataFrame, assigned_points: DataFrame
) -> DataFrame:
    """Hash each cell's queries into blocks of bounded size and replicate its points to each block."""
    block_counts = cross_cell_queries.groupBy("cell").agg(
        F.ceil(F.count("*") / CELL_POINTS).alias("blocks")
    )
    block = F.pmod(F.xxhash64("key"), F.col("blocks"))
    query_blocks = (
        join_lookup(cross_cell_queries, block_counts, ["cell"])
        .withColumn("block", block)
        .drop("blocks")
    )
    targets = assigned_points.join(
        query_blocks.select("cell", "block").distinct(), "cell"
    )
    queries = query_blocks.selectExpr("*", "true AS asks", "false AS resides")
    return queries.unionByName(
        targets.selectExpr("*", "false AS asks", "true AS resides")
    )


def nearest_neighbours(
    points: DataFrame, key: str, coordinates: Sequence[str], count: int
) -> DataFrame:
    """Return each point's ``count`` nearest neighbours as ``key, position, peer, distance``.

    ``points`` should be materialized, with a unique ``key`` and non-null double ``coordinates``.
    A point is never its own neighbour. When many points have identical coordinates, only
    ``count + 1`` are searched, since those are also the nearest neighbours of the rest.
    """
    axes = list(coordinates)
    points = points.select(F.col(key).alias("key"), *axes)
    search_points, row_count = materialize_with_metric(
        top_n_per_group(points, axes, [F.col("key")], count + 1).drop("position"),
        F.count("*"),
    )
    keys_by_location = search_points.groupBy(*axes).agg(
        F.collect_list("key").alias("crowd")
    )
    duplicate_pairs = (
        Lookup(keys_by_location.where(F.size("crowd") > count), axes)
        .join(points, "inner")
        .where(~F.array_contains("crowd", F.col("key")))
        .select("key", F.explode("crowd").alias("peer"), F.lit(0.0).alias("distance"))
    )
    candidates = _search_by_cell(search_points, row_count, axes, count).unionByName(
        duplicate_pairs
    )
    ranked = top_n_per_group(
        candidates, ["key"], [F.col("distance"), F.col("peer")], count
    )
    return ranked.select(F.col("key").alias(key), "position", "peer", "distance")
