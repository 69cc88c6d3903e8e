"""Exact top-k search by inner product.

Queries are hash-partitioned into blocks and candidates into shards, and each block-shard pair is
scored in one task. Neither side is broadcast, so both can be large. Each task multiplies tile by
tile and keeps the top ``k`` scores per query; a tree reduction then merges the per-shard results.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from countyscope.llm.arrays import to_matrix, enumerate_runs, counts_to_offsets
from countyscope.llm.columns import all_finite

_TILE_SCORES = 1 << 20
_TASKS_PER_CORE = 64


def _choose_product_dtype(vectors: np.ndarray) -> type:
    """Return the fastest dtype that computes these vectors' inner products at full precision."""
    if vectors.dtype.kind == "f":
        return np.float64
    max_squared_norm = np.square(vectors, dtype=np.float64).sum(axis=1).max()
    exact_limits = {
        np.float32: 2**24,
        np.float64: 2**52,
        np.int64: 2**62,
        object: math.inf,
    }
    return next(
        dtype for dtype, limit in exact_limits.items() if max_squared_norm < limit
    )


def _select_top_k(
    scores: np.ndarray, allowed: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``k`` allowed scores. Ties go to the lower column."""
    effective_k = min(k, scores.shape[1])
    cutoff = np.partition(
        np.where(allowed, scores, scores.min()), -effective_k, axis=1
    )[:, [-effective_k]]
    row, column = np.nonzero((scores >= cutoff) & allowed)
    order = np.lexsort((-column, scores[row, column], -row))[::-1]
    top_k = order[enumerate_runs(np.bincount(row))[1] < k]
    return row[top_k], column[top_k]


def _search_shard(table: pa.Table, k: int, skip_own: bool, dtype: type) -> pa.Table:
    """Return the top ``k`` hits in one candidate shard for each query in one block."""
    table = table.sort_by([("asks", "descending"), ("id", "ascending")])
    n_queries = int(table["asks"].to_numpy().sum())
    ids = table["id"].to_numpy()
    vectors = to_matrix(table["vector"], dtype)
    queries, candidates = np.split(
        vectors.astype(_choose_product_dtype(vectors)), [n_queries]
    )
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, dtype))]
    batch_size = max(_TILE_SCORES // max(len(candidates), 1), 1)
    for start in range(0, n_queries if len(candidates) else 0, batch_size):
        scores = queries[start : start + batch_size] @ candidates.T
        if scores.dtype == object:
            scores = scores.clip(1 - 2**63, 2**63 - 1).astype(np.int64)
        is_self_match = ids[start : start + len(scores), None] == ids[n_queries:]
        row, column = _select_top_k(scores, ~(is_self_match & skip_own), k)
        results.append(
            (start + row, ids[n_queries + column], -scores[row, column].astype(dtype))
        )
    query_idx, hit_ids, costs = map(np.concatenate, zip(*results))
    hits = pa.StructArray.from_arrays([costs, hit_ids], ["cost", "id"])
    hit_lists = pa.ListArray.from_arrays(
        counts_to_offsets(np.bincount(query_idx, minlength=n_queries)), hits
    )
    return (
        table.slice(0, n_queries)
        .select(["id", "mark", "shard"])
        .append_column("hits", hit_lists)
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    skip_own: bool = True,
    block_values: int = 1 << 21,
    fan_in: int = 64,
) -> DataFrame:
    """Return each query's top ``k`` hits: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an ``embedding``; other columns are ignored. Integer
    vectors produce exact long scores that saturate on overflow; others produce doubles. Ties go to
    the smaller id, and ``skip_own`` excludes candidates with the query's id. Each task holds about
    ``block_values`` vector components per side, and each merge combines at most ``fan_in`` lists.

    Rows with a null id, a null vector or any non-finite component are dropped. Shorter vectors are
    zero-padded. Queries are deduplicated, but candidates are not. A query with no candidates
    produces no rows.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1, and fan_in at least 2")
    inputs = (queries, candidates)
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in inputs
    )
    score_type, dtype = ("long", np.int64) if is_integral else ("double", np.float64)

    def select_valid(df: DataFrame, is_query: bool) -> DataFrame:
        return df.filter(
            F.col("vec_id").isNotNull() & all_finite(F.col("embedding"))
        ).select(
            F.col("vec_id").cast("long").alias("id"),
            F.xxhash64("embedding").alias("mark"),
            F.col("embedding").alias("vector"),
            F.lit(is_query).alias("asks"),
        )

    def assign_tiles(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        return df.withColumn(
            bucket_col, F.pmod(F.xxhash64("id", "mark"), n_buckets)
        ).withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )

    def estimate_partitions(df: DataFrame) -> int:
        (n_values,) = df.agg(F.sum(F.array_size("embedding") + 1)).first()
        return math.ceil((n_values or 1) / block_values)

    n_blocks = estimate_partitions(queries)
    n_cores = queries.sparkSession.sparkContext.defaultParallelism
    n_shards = max(estimate_partitions(candidates), math.ceil(n_cores / n_blocks))
    hit_lists = (
        assign_tiles(
            select_valid(queries, True).distinct(), "block", n_blocks, "shard", n_shards
        )
        .unionByName(
            assign_tiles(
                select_valid(candidates, False), "shard", n_shards, "block", n_blocks
            )
        )
        # Tiles are small but compute-heavy, so prevent Spark from coalescing them by size.
        .repartition(
            min(n_shards * n_blocks, _TASKS_PER_CORE * n_cores), "shard", "block"
        )
        .groupBy("shard", "block")
        .applyInArrow(
            lambda table: _search_shard(table, k, skip_own, dtype),
            f"id long, mark long, shard long, hits array<struct<cost: {score_type}, id: long>>",
        )
    )
    while n_shards > 1:
        merged = F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, k)
        parent_shard = F.expr(f"shard div {fan_in}").alias("shard")
        hit_lists = hit_lists.groupBy("id", "mark", parent_shard).agg(
            merged.alias("hits")
        )
        n_shards = math.ceil(n_shards / fan_in)
    return hit_lists.select("id", F.posexplode("hits").alias("place", "hit")).select(
        F.col("id").alias("query_id"),
        (F.col("place") + 1).alias("rank"),
        F.col("hit.id").alias("vec_id"),
        (-F.col("hit.cost")).alias("score"),
    )
