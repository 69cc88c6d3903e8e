"""Scalable row numbers, running sums, equal-frequency tiles and moving averages.

A window function sends each whole group through one task. These operators use Spark's
range-partitioned sort instead, which splits even a run of equal values by its tie-breaker, and then
add small per-block offsets. Every ``order`` must end in a unique tie-breaker.
"""

import math
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from countyscope.functions.exact import hundredths, mean_from_total, integer_divide
from countyscope.functions.rowwise import sum_columns
from countyscope.operators.joins import join_lookup
from countyscope.storage.workspace import materialize

# Window partitions in this module are limited to about 2 ** BLOCK_BITS rows.
BLOCK_BITS = 18


def _sort_with_monotonic_id(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort and add ``_serial``, an increasing ID that is consecutive only within a partition.

    Range boundaries are sampled, so the result is materialized to keep IDs stable across actions.
    """
    return materialize(
        df.orderBy(*order).withColumn("_serial", F.monotonically_increasing_id())
    )


def with_position(
    df: DataFrame,
    order: Sequence[Column],
    group_cols: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group, and the group's size as ``group_rows``.

    Given an integer ``weight`` column, also add its inclusive running sum as ``running_weight``
    and its group total as ``group_weight``. Null weights count as zero.
    """
    block_keys = [*group_cols, "_block"]
    sorted_df = _sort_with_monotonic_id(df, [*group_cols, *order])
    sorted_df = sorted_df.withColumn("_block", F.shiftright("_serial", BLOCK_BITS))
    row_weight = F.coalesce(F.col(weight), F.lit(0)) if weight else F.lit(0)

    group_window = Window.partitionBy(*group_cols).orderBy("_block")
    running_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_stats = sorted_df.groupBy(*block_keys).agg(
        F.count("*").alias("size"),
        F.max("_serial").alias("last_serial"),
        F.sum(row_weight).alias("weight"),
    )
    offsets = block_stats.select(
        *block_keys,
        (F.sum("size").over(running_window) - F.col("last_serial")).alias("_shift"),
        F.sum("size").over(full_window).alias("group_rows"),
        (F.sum("weight").over(running_window) - F.col("weight")).alias(
            "_weight_before"
        ),
        F.sum("weight").over(full_window).alias("group_weight"),
    )

    new_cols = [(F.col("_serial") + F.col("_shift")).alias("position"), "group_rows"]
    if weight:
        block_running_sum = F.sum(row_weight).over(
            Window.partitionBy(*block_keys).orderBy("_serial")
        )
        new_cols += [
            (F.col("_weight_before") + block_running_sum).alias("running_weight"),
            "group_weight",
        ]
    return join_lookup(sorted_df, offsets, block_keys).select(*df.columns, *new_cols)


def sort_and_repeat_rows(
    counts_df: DataFrame, count: str, order: Sequence[Column | str]
) -> DataFrame:
    """Sort distinct rows and repeat each one the number of times given in its ``count`` column.

    Range partitioning cannot split identical rows, so a row's copies are first assigned to blocks.
    """
    block_size = 1 << BLOCK_BITS
    block = F.col("_block")
    block_ids = F.sequence(F.lit(0), integer_divide(F.col(count) - 1, block_size))
    num_copies = F.least(F.col(count) - block * block_size, F.lit(block_size)).cast(
        "int"
    )
    return (
        counts_df.withColumn("_block", F.explode(block_ids))
        .orderBy(*order, block)
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(True), num_copies)))
        .drop(count, "_block", "_copy")
    )


def tile(position: Column, row_count: Column, tiles: int) -> Column:
    """Compute ``ntile`` from a position. The first ``row_count % tiles`` tiles get an extra row."""
    size = integer_divide(row_count, tiles)
    num_larger_tiles = row_count % tiles
    index = F.when(
        position <= num_larger_tiles * (size + 1),
        integer_divide(position - 1, size + 1),
    )
    return (
        index.otherwise(integer_divide(position - num_larger_tiles - 1, size)) + 1
    ).cast("int")


def tile_end(number: Column, row_count: Column, tiles: int) -> Column:
    """Return the position of the last row of tile ``number``, or 0 for tile 0."""
    return number * integer_divide(row_count, tiles) + F.least(
        number, row_count % tiles
    )


def collect_rows_at_positions(
    df: DataFrame,
    order: Sequence[Column | str],
    positions_fn: Callable[[int], Iterable[int]],
) -> list[Row]:
    """Collect a few order statistics: the rows at the positions from ``positions_fn(row_count)``.

    Only one count per partition and the selected rows are collected. Empty input returns no rows.
    """
    sorted_df = _sort_with_monotonic_id(df, order)
    partition_id = F.shiftright("_serial", 33)
    partition_stats = sorted(
        (row.last, row.size)
        for row in sorted_df.groupBy(partition_id)
        .agg(F.max("_serial").alias("last"), F.count("*").alias("size"))
        .collect()
    )
    if not partition_stats:
        return []
    cumulative_counts = list(accumulate(size for _, size in partition_stats))
    row_ids = []
    for position in positions_fn(cumulative_counts[-1]):
        index = bisect_left(cumulative_counts, position)
        row_ids.append(
            partition_stats[index][0] - (cumulative_counts[index] - position)
        )
    rows_by_id = {
        row["_serial"]: row
        for row in sorted_df.filter(F.col("_serial").isin(row_ids)).collect()
    }
    return [rows_by_id[row_id] for row_id in row_ids]


def exact_median(df: DataFrame, value: Column, tie_breaker: str) -> float | None:
    """Return the exact median of the non-null doubles, regardless of their cardinality."""
    non_null_df = df.select(value.alias("value"), tie_breaker).filter(
        "value IS NOT NULL"
    )
    middle = collect_rows_at_positions(
        non_null_df,
        ["value", tie_breaker],
        lambda count: ((count + 1) // 2, count // 2 + 1),
    )
    return middle[0].value / 2 + middle[1].value / 2 if middle else None


def nulls_as_infinity(metric_col: str) -> Column:
    """Cast a finite numeric column to double, replacing nulls with infinity so they sort last."""
    return F.coalesce(F.col(metric_col).cast("double"), F.lit(math.inf))


def with_tiles(
    df: DataFrame, metrics: Mapping[str, str], tie_breaker: str, tiles: int
) -> DataFrame:
    """Add one global ``ntile`` column per entry of ``metrics``, ascending with nulls last.

    A single sort of all metrics finds the last row of every tile. Each row is then compared with
    those few boundaries, so the wide rows are neither sorted nor joined.
    """
    if not metrics:
        return df
    values = [nulls_as_infinity(metric_col) for metric_col in metrics.values()]
    unpivoted = df.select(
        F.posexplode(F.array(*values)).alias("figure", "value"), tie_breaker
    )

    def get_boundary_positions(unpivoted_count: int) -> list[int]:
        count = unpivoted_count // len(values)
        tile_ends = [
            n * (count // tiles) + min(n, count % tiles) for n in range(1, tiles)
        ]
        return [
            index * count + end for index in range(len(values)) for end in tile_ends
        ]

    boundaries = collect_rows_at_positions(
        unpivoted, ["figure", "value", tie_breaker], get_boundary_positions
    )

    def get_tile_number(index: int) -> Column:
        value, key = values[index], F.col(tie_breaker)
        exceeds_boundary = [
            (
                (value > boundary.value)
                | ((value == boundary.value) & (key > boundary[tie_breaker]))
            ).cast("int")
            for boundary in boundaries
            if boundary.figure == index
        ]
        return sum_columns([F.lit(1), *exceeds_boundary])

    return df.withColumns(
        {name: get_tile_number(index) for index, name in enumerate(metrics)}
    )


def with_moving_mean(
    ranked_df: DataFrame,
    value: str,
    name: str,
    reach: int = 1,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the exact mean of the non-null values within ``reach`` positions of each row.

    Rows are partitioned into blocks by ``position``. Rows near a block boundary are temporarily
    replicated to the adjacent block so that its window frames are complete.
    """
    position = F.col("position")
    block_size = 1 << BLOCK_BITS
    block_ids = F.sequence(
        integer_divide(position - reach, block_size),
        integer_divide(position + reach, block_size),
    )
    window = (
        Window.partitionBy(*group_cols, "_block")
        .orderBy(position)
        .rangeBetween(-reach, reach)
    )
    return (
        ranked_df.withColumn("_block", F.explode(block_ids))
        .withColumn("_total", F.sum(hundredths(value)).over(window))
        .withColumn("_count", F.count(value).over(window))
        .filter(F.col("_block") == integer_divide(position, block_size))
        .select(
            *ranked_df.columns,
            mean_from_total(F.col("_total"), F.col("_count")).alias(name),
        )
    )
