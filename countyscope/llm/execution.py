"""Helpers that limit Python task memory and the disk usage of completed steps."""

import threading
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from countyscope.storage.workspace import materialize

BATCH_BYTES = 4 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CLEANUP_LOCK = threading.Lock()

Batches = Iterator[pa.RecordBatch]


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to a few megabytes, unless a size is already configured.

    Text processing needs many times a batch's size in memory, so Spark's default is too large.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    return df


def map_stream(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with a bounded batch size."""
    return limit_arrow_batch_size(df).mapInArrow(func, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each Arrow batch using :func:`map_stream`."""
    return map_stream(df, lambda batches: map(func, batches), schema)


def extend_schema(df: DataFrame, columns_ddl: str) -> StructType:
    """Return the schema of ``df`` with ``columns_ddl`` appended, for a Python task's output."""
    return StructType([*df.schema, *StructType.fromDDL(columns_ddl)])


def settle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and delete its upstream shuffle files.

    Otherwise those files remain until garbage collection, and shuffle data from every step
    accumulates on executor disks. A DataFrame captures the cleanup setting when it is created.
    """
    conf = df.sparkSession.conf
    with _CLEANUP_LOCK:
        previous_value = conf.get(_CLEANUP_SETTING)
        conf.set(_CLEANUP_SETTING, "true")
        try:
            df_with_cleanup = df.select("*")
        finally:
            conf.set(_CLEANUP_SETTING, previous_value)
    return materialize(df_with_cleanup)


def materialize_and_sum(df: DataFrame, value: Column) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` with :func:`settle` and sum ``value`` in the same pass."""
    observation = Observation()
    materialized = settle(df.observe(observation, F.sum(value).alias("total")))
    return materialized, observation.get.get("total") or 0
