"""Shuffles that scale the number of partitions with the row count.

Adaptive query execution (AQE) coalesces small shuffle partitions but cannot split those that feed a
sort. With few shuffle partitions, each task would sort a fixed fraction of the table and spill most
of it. Configuring more does not help, because AQE coalesces them by compressed size, which is a
fraction of the memory a sort needs.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

# Target number of rows per task, small enough to sort comfortably in memory.
TASK_ROWS = 500_000

# Above this many partitions, Spark buffers and spills each input split to write its shuffle files.
STREAMED_TASKS = 200

# Tasks may grow to this many rows to keep the partition count within STREAMED_TASKS.
MAX_ROWS_PER_TASK = 4_000_000


def estimate_num_partitions(df: DataFrame) -> int | None:
    """Return the partition count for a materialized ``df``, or ``None`` if the default suffices.

    AQE may coalesce the session's shuffle partitions down to one per core, so no more are assumed.
    """
    spark, row_count = df.sparkSession, df.count()
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    preferred = min(math.ceil(row_count / TASK_ROWS), STREAMED_TASKS)
    required = max(preferred, math.ceil(row_count / MAX_ROWS_PER_TASK))
    return (
        required
        if required > min(configured, spark.sparkContext.defaultParallelism)
        else None
    )


def sort_materialized(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Sort a materialized ``df``, scaling the number of range partitions to its row count."""
    if num_partitions := estimate_num_partitions(df):
        return df.repartitionByRange(num_partitions, *order).sortWithinPartitions(
            *order
        )
    return df.orderBy(*order)


def repartition_by_key(
    df: DataFrame, key: str, num_partitions: int | None
) -> DataFrame:
    """Repartition ``df`` by ``key`` into ``num_partitions``, or the session default if ``None``."""
    return (
        df.repartition(num_partitions, key) if num_partitions else df.repartition(key)
    )
