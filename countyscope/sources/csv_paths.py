"""Parallel reader for CSV files of any size, with support for multiline fields.

A task that starts in the middle of a file cannot know whether it starts inside a quoted field. Each
block of lines is therefore evaluated for both initial quote states, and a second pass over one row
per block resolves the actual state. No file has to be loaded as one value or read by a single task.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from countyscope.functions.documents import has_unclosed_quote
from countyscope.operators.joins import join_lookup
from countyscope.storage.workspace import materialize

_BLOCK_KEY = ["file_id", "block"]
_INITIAL_QUOTE_STATES = {"if_outside": False, "if_inside": True}

# Target input size per task, regardless of the number of files.
_TASK_BYTES = 32 * 1024 * 1024


def _with_quote_states(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose quote state transitions cumulatively over ``window``.

    ``if_outside`` and ``if_inside`` indicate whether a row ends inside quotes, given its initial
    state. In the result they refer to the initial state of the window's first row instead. Each
    transition preserves, toggles or resets the state, so only the last reset and the toggles after
    it matter.
    """
    outside = F.col("if_outside")
    inside = F.col("if_inside")
    flipped = F.col("flipped")
    last_reset = F.last(
        F.when(outside == inside, inside != flipped), ignorenulls=True
    ).over(window)
    states = {
        name: F.coalesce("fixed", F.lit(initial)) != flipped
        for name, initial in _INITIAL_QUOTE_STATES.items()
    }
    return (
        transitions.withColumn(
            "flipped", F.count_if(outside & ~inside).over(window) % 2 == 1
        )
        .withColumn("fixed", last_reset)
        .withColumns(states)
        .drop("flipped", "fixed")
    )


def _select_by_initial_state(prefix: str = "") -> Column:
    """Select the column variant that matches the block's actual initial quote state."""
    return F.expr(f"if(entered_inside, {prefix}if_inside, {prefix}if_outside)")


def _estimate_scan_tasks(df: DataFrame) -> int:
    """Estimate the task count from input size. Spark would start one per few dozen small files."""
    size_bytes = int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    return max(
        math.ceil(size_bytes / _TASK_BYTES),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def _scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their quote state and running record count for both initial block states."""
    line = F.col("value")
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("serial")
    raw_lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    lines = raw_lines.select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("serial"),
        line,
        has_unclosed_quote(line).alias("if_outside"),
        (~line.contains('"') | has_unclosed_quote(F.concat(F.lit('"'), line))).alias(
            "if_inside"
        ),
    )
    continuation_flags = {
        f"continues_{name}": F.lag(name, 1, initial).over(block_window)
        for name, initial in _INITIAL_QUOTE_STATES.items()
    }
    is_nonblank = ~line.isin("", "\r")
    record_counts = {
        f"begun_{name}": F.count_if(is_nonblank & ~F.col(f"continues_{name}")).over(
            block_window
        )
        for name in _INITIAL_QUOTE_STATES
    }
    states = _with_quote_states(
        lines.coalesce(_estimate_scan_tasks(raw_lines)), block_window
    )
    return materialize(
        states.withColumns(continuation_flags).withColumns(record_counts)
    )


def _resolve_block_start_states(lines: DataFrame) -> DataFrame:
    """Return each block's initial quote state and the number of records that start before it."""
    file_window = Window.partitionBy("file_id").orderBy("block")
    line_state = F.struct(
        *_INITIAL_QUOTE_STATES, *(f"begun_{name}" for name in _INITIAL_QUOTE_STATES)
    )
    blocks = lines.groupBy(*_BLOCK_KEY).agg(
        F.max_by(line_state, "serial").alias("last")
    )
    record_offset = F.sum(_select_by_initial_state("begun_")).over(
        file_window
    ) - _select_by_initial_state("begun_")
    return (
        _with_quote_states(blocks.select(*_BLOCK_KEY, "last.*"), file_window)
        .withColumn("entered_inside", F.lag("if_outside", 1, False).over(file_window))
        .select(*_BLOCK_KEY, "entered_inside", record_offset.alias("begun_before"))
    )


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path`` as ``file_id``, zero-based ``record_no`` and raw ``record`` text.

    Lines end in LF or CRLF, and blank lines between records are skipped.
    """
    lines = _scan_lines(spark, path)
    line = F.col("value")
    ends_in_quotes = _select_by_initial_state()
    is_continuation = _select_by_initial_state("continues_")
    without_cr = F.when(
        ~ends_in_quotes & line.endswith("\r"), F.left(line, F.length(line) - 1)
    )
    fragments = (
        join_lookup(lines, _resolve_block_start_states(lines), _BLOCK_KEY)
        .filter(is_continuation | ~line.isin("", "\r"))
        .select(
            "file_id",
            (F.col("begun_before") + _select_by_initial_state("begun_") - 1)
            .cast("int")
            .alias("record_no"),
            without_cr.otherwise(line).alias("record"),
            F.when(ends_in_quotes | is_continuation, F.struct("block", "serial")).alias(
                "place"
            ),
        )
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("place", "record")))[
        "record"
    ]
    multiline_records = (
        fragments.filter("place IS NOT NULL")
        .groupBy("file_id", "record_no")
        .agg(F.array_join(sorted_fragments, "\n").alias("record"))
    )
    return materialize(
        fragments.filter("place IS NULL").drop("place").union(multiline_records)
    )
