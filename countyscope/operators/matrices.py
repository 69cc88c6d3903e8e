"""Sums of matrix products too wide for Spark expressions, computed with NumPy on the executors."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countyscope.functions.exact import exact_sum
from countyscope.functions.pairs import correlation, scatter
from countyscope.operators.joins import broadcast_if_small
from countyscope.storage.workspace import materialize_with_metric

# Rows per block of entities: small enough for a dense matrix and for exact 64-bit sums of squares.
BLOCK_ROWS = 250_000


def as_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Stack numeric columns into a matrix of doubles, with NaN for null."""
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    )


def sum_over_batches(
    df: DataFrame, batch_fn: Callable[[np.ndarray], np.ndarray], shape: Sequence[int]
) -> np.ndarray:
    """Sum ``batch_fn(matrix)`` over all Arrow batches of ``df``, whose columns must be doubles.

    Each task computes a partial sum and a shuffle combines them, so only one array of the given
    ``shape`` is collected to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((batch_fn(as_matrix(batch)) for batch in batches), np.zeros(shape))
        yield pa.record_batch({"cell": np.arange(total.size), "part": total.ravel()})

    partial_sums = df.mapInArrow(sum_partition, "cell long, part double")
    cell_totals = (
        partial_sums.groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
    )
    total = np.zeros(shape)
    total.flat[cell_totals["cell"].to_numpy()] = cell_totals["total"].to_numpy()
    return total


def _compute_pair_sums(
    block: pa.Table, entity_col: str, series_col: str, values: Sequence[str]
) -> pa.Table:
    """Compute sufficient statistics for correlating each pair of series over shared entities."""
    entities = block[entity_col].combine_chunks().dictionary_encode()
    series = block[series_col].combine_chunks().dictionary_encode()
    cell_indices = entities.indices.to_numpy(), series.indices.to_numpy()

    def to_dense_matrix(data: np.ndarray | int) -> np.ndarray:
        matrix = np.zeros(
            (len(entities.dictionary), len(series.dictionary)), np.int64, order="F"
        )
        matrix[cell_indices] = data
        return matrix

    indicator = to_dense_matrix(1)
    labels = series.dictionary.to_numpy(zero_copy_only=False)
    pair_counts = indicator.T @ indicator
    a, b = np.nonzero((pair_counts > 0) & np.less.outer(labels, labels))
    sums = {
        "a": series.dictionary.take(a),
        "b": series.dictionary.take(b),
        "count": pair_counts[a, b],
    }
    for value in values:
        x = to_dense_matrix(block[value].to_numpy())
        sum_x = x.T @ indicator
        sum_xx = (x * x).T @ indicator
        value_sums = (
            sum_x[a, b],
            sum_x[b, a],
            sum_xx[a, b],
            sum_xx[b, a],
            (x.T @ x)[a, b],
        )
        sums.update(zip(_sum_column_names(value), value_sums))
    return pa.table(sums)


def _sum_column_names(value: str) -> list[str]:
    return [f"{value}_{suffix}" for suffix in ("x", "y", "xx", "yy", "xy")]


def pairwise_correlations(
    df: DataFrame,
    entity_col: str,
    series_col: str,
    values: Sequence[str],
    min_count: int,
) -> DataFrame:
    """Correlate each pair of series over their shared entities, requiring at least ``min_count``.

    ``df`` has one row per entity and series, and its ``values`` are non-null integers of at most
    one million. The result has the series ``a`` < ``b``, their ``count``, and one coefficient per
    value. Pairs come from matrix products per block of entities and are never expanded per entity.
    """
    df, row_count = materialize_with_metric(
        df.select(entity_col, series_col, *values), F.count("*")
    )
    eligible_series = (
        df.groupBy(series_col)
        .count()
        .filter(F.col("count") >= min_count)
        .select(series_col)
    )
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(math.ceil(row_count / BLOCK_ROWS), 2 * parallelism)
    sum_fields = ", ".join(
        f"{name} long" for value in values for name in _sum_column_names(value)
    )
    block_sums = (
        df.join(broadcast_if_small(eligible_series), series_col, "left_semi")
        .groupBy(F.pmod(F.xxhash64(entity_col), F.lit(num_blocks)))
        .applyInArrow(
            lambda block: _compute_pair_sums(block, entity_col, series_col, values),
            f"a string, b string, count long, {sum_fields}",
        )
    )
    count = F.sum("count")

    def compute_correlation(value: str) -> Column:
        x, y, xx, yy, xy = (exact_sum(F.col(name)) for name in _sum_column_names(value))
        scatters = F.struct(
            scatter(count, x, x, xx).alias("xx"),
            scatter(count, y, y, yy).alias("yy"),
            scatter(count, x, y, xy).alias("xy"),
        )
        return correlation(scatters).alias(value)

    pairs = block_sums.groupBy("a", "b").agg(
        count.alias("count"), *map(compute_correlation, values)
    )
    return pairs.filter(F.col("count") >= min_count)
