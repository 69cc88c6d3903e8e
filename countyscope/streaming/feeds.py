"""Helpers for reading input tables as streams and running them with the available-now trigger.

Every streaming job processes the available data and then stops, so it can be scheduled at any
frequency. Its checkpoint is stored next to its output, so a rerun with the same ``output_dir``
resumes from it. No job sets a watermark, because late rows must be processed like any others.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from countyscope.sources.tables import read_table, table_path
from countyscope.storage.files import Folder
from countyscope.storage.tables import StoredTable

# Maximum number of files per micro-batch.
FILES_PER_BATCH = 256

_SPLIT_BYTES = 256 * 1024

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _use_state_store_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily set the state store configuration, which a query copies when it starts.

    Unless the session sets a provider, RocksDB keeps state on disk so it can exceed the heap.
    """
    original_conf = {key: spark.conf.get(key, None) for key in _ROCKSDB_STATE_CONF}
    effective_conf = {
        key: original_conf[key] or value for key, value in _ROCKSDB_STATE_CONF.items()
    }
    for key, value in effective_conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in effective_conf:
            if original_conf[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_conf[key])


def _split_file(df: DataFrame, size_bytes: int, location: str) -> str:
    """Copy a single-file table once into enough files for two batches and return their folder."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_files = 2 * min(math.ceil(size_bytes / 2 / _SPLIT_BYTES), parallelism)
    options = {"maxRecordsPerFile": math.ceil(df.count() / num_files)}
    split_table = StoredTable(df.sparkSession, location, options)
    split_table.read_or_create(lambda: df)
    return split_table.folders()[0]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    folder: str,
    files_per_batch: int = FILES_PER_BATCH,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Read ``columns`` of an input table as a file stream, using the declared schema.

    A folder is streamed in place, and files added later are picked up. Batches are capped at half
    the files, rounded up. A file stream cannot split a file across batches, so a single-file table
    is first split into multiple files under ``folder``.
    """
    source_path = table_path(data_dir, name)
    df = read_table(spark, data_dir, name).select(*columns)
    size_bytes = Folder(spark, source_path).file_size()
    if size_bytes is not None:
        source_path = _split_file(df, size_bytes, f"{folder}/feed/{name}")
    half_file_count = max(math.ceil(Folder(spark, source_path).file_count() / 2), 1)
    reader = spark.readStream.schema(df.schema)
    return reader.option(
        "maxFilesPerTrigger", min(files_per_batch, half_file_count)
    ).parquet(source_path)


def apply_batches(
    stream: DataFrame, process_batch: Callable[[DataFrame, str], None], folder: str
) -> None:
    """Call ``process_batch(df, tag)`` on each available batch, then stop. Replays reuse the tag."""
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: process_batch(df, f"batch-{batch_id}")
    )
    with _use_state_store_conf(stream.sparkSession):
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=f"{folder}/checkpoint"
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
