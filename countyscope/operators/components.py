"""Connected components of a graph with bigint node IDs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyscope.operators.joins import (
    join_lookup,
    broadcast_if_small,
    join_groups,
    salted_join,
)
from countyscope.storage.workspace import materialize

# Number of edges a task contracts at a time (16 MB of node IDs).
EDGES_PER_BLOCK = 1_000_000


def union_sets(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place. ``root`` maps each element to its set's minimum."""
    while (disjoint := root[left] != root[right]).any():
        left = root[left[disjoint]]
        right = root[right[disjoint]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root[:] = grandparent


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Connect each node to the smallest in its component. ``edges`` has one edge per column."""
    nodes, inverse = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    union_sets(root, *inverse.reshape(2, -1))
    is_leaf = nodes != nodes[root]
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[root][is_leaf]})


def _contract_edges(edges: DataFrame, block_links: int) -> DataFrame:
    """Replace each block of edges in a partition with star graphs of the same connectivity."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = np.empty((2, 0), np.int64)
        for batch in batches:
            buffer = np.hstack(
                [buffer, [batch["node"].to_numpy(), batch["root"].to_numpy()]]
            )
            while buffer.shape[1] > block_links:
                block, buffer = np.hsplit(buffer, [block_links])
                yield _build_star_edges(block)
        if buffer.size:
            yield _build_star_edges(buffer)

    return materialize(edges.mapInArrow(contract_partition, "node long, root long"))


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that have multiple roots, and roots that themselves have a root."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    has_conflict = F.count_if("points") + F.bool_or(~F.col("points")).cast("int") > 1
    return (
        endpoints.groupBy("node")
        .agg(has_conflict.alias("clashes"))
        .filter("clashes")
        .select("node")
    )


def _star_step(edges: DataFrame) -> DataFrame:
    """Apply large-star and small-star (Kiveris et al., 2014) to edges where ``node > root``.

    Adjacency lists are never collected: minima use partial aggregation, and joins are salted for
    high-degree nodes.
    """

    def get_min_neighbours(df: DataFrame) -> DataFrame:
        return df.groupBy("node").agg(
            F.min("root").alias("lowest"), F.count("*").alias("links")
        )

    root_minima = get_min_neighbours(edges).withColumnRenamed("node", "root")
    large_star = salted_join(edges, root_minima, ["root"], "left")
    large_star = materialize(
        large_star.select("node", F.coalesce("lowest", "root").alias("root"))
    )
    source = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = join_groups(large_star, get_min_neighbours(large_star), ["node"], "links")
    return joined.select(source.alias("node"), F.col("lowest").alias("root")).distinct()


def _orient_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("node <> root").select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )


def connected_components(
    edges: DataFrame, block_links: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Given (``node``, ``root``) edges, return each node with its component's minimum as ``root``.

    The smallest node of a component has no output row. Each task contracts its edges locally,
    ``block_links`` at a time, and star steps merge components across tasks. The number of
    iterations is logarithmic in the length of the longest path.
    """
    if block_links < 1:
        raise ValueError("block_links must be at least 1")
    edges = _contract_edges(_orient_edges(edges).distinct(), block_links)
    while not _find_unconverged_nodes(edges).isEmpty():
        edges = _contract_edges(_star_step(edges), block_links)
    return edges


def connected_components_colocated(edges: DataFrame) -> DataFrame:
    """Compute :func:`connected_components` when connected edges are mostly colocated.

    Edges are first contracted without a shuffle. Only nodes shared between blocks go through the
    star steps; all other nodes look up their final root in a single join.
    """
    stars = _contract_edges(_orient_edges(edges), EDGES_PER_BLOCK)
    boundary_nodes = broadcast_if_small(_find_unconverged_nodes(stars))
    boundary_components = connected_components(
        stars.join(boundary_nodes, "node", "semi")
    )
    root_lookup = boundary_components.selectExpr("node AS root", "root AS lowest")
    leaves = join_lookup(
        stars.join(boundary_nodes, "node", "anti"), root_lookup, ["root"]
    )
    return leaves.select("node", F.coalesce("lowest", "root").alias("root")).union(
        boundary_components
    )
