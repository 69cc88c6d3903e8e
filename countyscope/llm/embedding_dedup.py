"""Near-duplicate embedding detection with binary quantization (RaBitQ; Gao and Long, 2024).

A vector's code is its sign bits after a random rotation, and its correction factor is the cosine
similarity between code and vector. The dot product of a code with another rotated vector, divided
by the factor, is an unbiased estimate of their similarity with a known error bound. Only pairs
whose upper bound reaches the threshold are verified exactly.

Candidates come from locality-sensitive hashing (LSH) on sign bits. Larger groups use more bits per
band and more bands at the same miss rate, so cost grows almost linearly with row count. Oversized
buckets are split into tiles (pairs of blocks). Pairs are never shuffled: each tile outputs only a
link count and one edge per vector.
"""

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countyscope.llm.arrays import to_list_array, to_matrix, distinct, flatten_to_bytes
from countyscope.llm.classes import (
    deduplicate_by_content,
    with_component_representatives,
)
from countyscope.llm.columns import all_finite, block_pairs, fingerprint, row_key
from countyscope.llm.execution import Batches, map_stream, extend_schema, settle
from countyscope.operators.components import connected_components, union_sets
from countyscope.operators.joins import join_lookup, join_groups

_STRIP_ROWS = 256
_MAX_BAND_BITS = 32


def l2_normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Normalize rows to unit length, first scaling by a power of two to avoid overflow."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass
class SignQuantizer:
    """Binary quantizer for unit vectors. Every task derives the same rotations from the seed."""

    seed: int = 0
    _rotations: dict[int, np.ndarray] = field(default_factory=dict, repr=False)

    def rotate(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Apply a random rotation, rounding the dimension up to a multiple of 64."""
        dimension = unit_vectors.shape[1]
        if dimension not in self._rotations:
            shape = (64 * math.ceil(dimension / 64), dimension)
            q, r = np.linalg.qr(np.random.default_rng(self.seed).normal(size=shape))
            self._rotations[dimension] = (q * np.sign(np.diag(r))).T
        return unit_vectors @ self._rotations[dimension]

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed sign bits and the correction factor for each row."""
        rotated = self.rotate(unit_vectors)
        factors = np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])
        return np.packbits(rotated > 0, axis=1), factors

    def band_keys(self, vectors: np.ndarray, bits: int, bands: int) -> np.ndarray:
        """Return an LSH bucket key per row and band, using ``bits`` independent hyperplanes."""
        planes = np.random.default_rng([self.seed, 1]).normal(
            size=(bands, vectors.shape[1], bits)
        )
        return np.stack(
            [(vectors @ band > 0) @ (1 << np.arange(bits)) for band in planes], axis=1
        )


def cosine_estimators(codes: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Return rows whose dot products with a rotated unit vector are unbiased cosine estimates."""
    signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
    return signs / (factors[:, None] * math.sqrt(signs.shape[1])).astype(np.float32)


def error_bounds(
    factors: np.ndarray, bits: int, cosine: float, miss_rate: float
) -> np.ndarray:
    """Bound the underestimation of a true ``cosine``, with failure probability ``miss_rate``."""
    std_error = (
        np.sqrt((1 - cosine**2) * np.maximum(1 - factors**2, 0) / (bits - 1)) / factors
    )
    return std_error * math.sqrt(-2 * math.log(miss_rate)) + 1e-4


def _choose_lsh_bands(
    n_rows: Column, threshold: float, miss_rate: float, block_rows: int
) -> Column:
    """Choose the cheapest ``bits`` and ``bands`` that meet ``miss_rate`` at the threshold.

    Shuffling a vector to one more bucket costs about as much as comparing it with one block.
    """
    collision_prob = 1 - math.acos(threshold) / math.pi
    options = [(0, 1)] + [
        (bits, math.ceil(math.log(miss_rate) / math.log1p(-(collision_prob**bits))))
        for bits in range(1, _MAX_BAND_BITS + 1)
    ]
    plans = ", ".join(
        f"named_struct('bits', {bits}, 'bands', {bands}L)" for bits, bands in options
    )
    plan_costs = F.transform(
        F.expr(f"array({plans})"),
        lambda plan: F.struct(
            plan.bands * (block_rows + n_rows / F.pow(2.0, plan.bits)),
            plan.alias("plan"),
        ),
    )
    return F.array_min(plan_costs)["plan"]


def _quantize_vectors(df: DataFrame, quantizer: SignQuantizer) -> DataFrame:
    """Add ``code``, ``factor`` and ``buckets`` for each vector and checkpoint the result."""

    def encode_batches(batches: Batches) -> Batches:
        for batch in batches:
            params = [batch[name].to_numpy() for name in ("dimension", "bits", "bands")]
            unique_indices, group_ids = distinct(*params)
            for group_id, row_idx in enumerate(unique_indices):
                group = batch.filter(group_ids == group_id)
                unit_vectors = l2_normalize_rows(to_matrix(group["vector"], np.float64))
                codes, factors = quantizer.encode(unit_vectors)
                keys = quantizer.band_keys(
                    unit_vectors, params[1][row_idx], params[2][row_idx]
                )
                yield (
                    group.append_column(
                        "code", pa.array(map(bytes, codes), pa.binary())
                    )
                    .append_column("factor", pa.array(factors))
                    .append_column("buckets", to_list_array(keys))
                )

    schema = extend_schema(df, "code binary, factor double, buckets array<long>")
    return settle(map_stream(df, encode_batches, schema))


def _link_tile(
    tile: pa.Table, quantizer: SignQuantizer, threshold: float, miss_rate: float
) -> pa.Table:
    """Return the matching row count and local union-find root of each linked vector in a tile."""
    band, low, high = (tile[name][0].as_py() for name in ("band", "low", "high"))
    nodes, copies, factors, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "factor", "block")
    )
    vectors = l2_normalize_rows(to_matrix(tile["vector"], np.float64))
    prior_band_buckets = to_matrix(tile["buckets"], np.int64).T[:band]
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    estimators = cosine_estimators(
        flatten_to_bytes(tile["code"])[0].reshape(len(tile), -1)[right], factors[right]
    )
    cutoffs = threshold - error_bounds(
        factors[right], estimators.shape[1], threshold, miss_rate
    )

    n_links = np.zeros(len(tile), np.int64)
    root = np.arange(len(tile))
    for start in range(0, len(left), _STRIP_ROWS):
        chunk = left[start : start + _STRIP_ROWS]
        candidates = (
            quantizer.rotate(vectors[chunk]).astype(np.float32) @ estimators.T
            >= cutoffs
        )
        if low == high:
            candidates &= chunk[:, None] < right
        row_mask = candidates.any(axis=1)
        col_mask = candidates.any(axis=0)
        src, dst = chunk[row_mask], right[col_mask]
        matches = candidates[row_mask][:, col_mask] & (
            vectors[src] @ vectors[dst].T >= threshold
        )
        for buckets in prior_band_buckets:
            matches &= buckets[src, None] != buckets[dst]
        n_links[src] += matches @ copies[dst]
        n_links[dst] += copies[src] @ matches
        row_idx, col_idx = np.nonzero(matches)
        union_sets(root, src[row_idx], dst[col_idx])
    return pa.table({"node": nodes, "root": nodes[root], "links": n_links}).filter(
        n_links > 0
    )


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.93,
    miss_rate: float = 1e-4,
    block_rows: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Link rows with the same ``label`` and an ``embedding`` cosine similarity >= ``threshold``.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the connected component)
    and ``kept`` (whether the row has that id) for every row. There are no false positives. LSH
    bucketing and the error-bound filter can each miss a pair exactly at the threshold with
    probability at most ``miss_rate``; more similar pairs are missed far less often. Each task
    holds about two blocks of ``block_rows`` vectors in memory.

    Rows with a null label or a null, empty, zero or non-finite vector are never linked, nor are
    vectors of different dimensions. Duplicate rows link to each other. Null ids sort last. Other
    columns are ignored, and empty input produces empty output.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1):
        raise ValueError("threshold and miss_rate must lie strictly between 0 and 1")
    vector = F.col("embedding")
    quantizer = SignQuantizer(seed)
    is_valid = (
        F.col("label").isNotNull()
        & all_finite(vector)
        & F.exists(vector, lambda x: x != 0)
    )
    keyed = vectors.select(
        row_key("vec_id", vector).alias("key"),
        fingerprint("label", vector).alias("content"),
        is_valid.alias("usable"),
        "label",
        F.size(vector).alias("dimension"),
        vector.alias("vector"),
    )
    group_cols = ["label", "dimension"]
    deduped = deduplicate_by_content(keyed.filter("usable"), [*group_cols, "vector"])
    plan = _choose_lsh_bands(F.col("count"), threshold, miss_rate, block_rows)
    plans = deduped.groupBy(*group_cols).count().select(*group_cols, plan.alias("plan"))
    with_plans = join_lookup(
        deduped.drop("key", "content"), plans.select(*group_cols, "plan.*"), group_cols
    )

    bucket_cols = [*group_cols, "band", "bucket"]
    entries = _quantize_vectors(with_plans, quantizer).select(
        "*", F.posexplode("buckets").alias(*bucket_cols[2:])
    )
    sizes = entries.groupBy(*bucket_cols).agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    edges = settle(
        join_lookup(entries, sizes.filter("blocks > 1"), bucket_cols)
        .withColumn("block", F.pmod(F.xxhash64("node"), num_blocks))
        .select("*", block_pairs(F.col("block"), num_blocks))
        .groupBy(*bucket_cols, "low", "high")
        .applyInArrow(
            lambda tile: _link_tile(tile, quantizer, threshold, miss_rate),
            "node long, root long, links long",
        )
    )

    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = deduped.select("content", "key", "node", "copies").join(
        link_counts, "node", "left"
    )
    content_groups = with_component_representatives(
        nodes, connected_components(edges)
    ).drop("key")
    linked = join_groups(keyed.filter("usable"), content_groups, ["content"], "copies")
    component_id = F.when(F.col("usable"), F.col("leader.id")).otherwise(
        F.col("key.id")
    )
    return linked.unionByName(
        keyed.filter("NOT usable"), allowMissingColumns=True
    ).select(
        F.col("key.id").alias("vec_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("key.id")).alias("kept"),
    )
