"""Mix data sources into a training curriculum using only built-in Spark functions.

A source's schedule gives its weight at evenly spaced training positions, linearly interpolated in
between. The schedule's integral is the source's overall weight, which determines its token target.
The integral up to a position, scaled to the target, is the cumulative demand for the source's
tokens. Each source supplies its documents in a seeded random order that repeats every epoch, and
each occurrence of a document is placed where cumulative demand reaches its middle token.
"""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countyscope.llm.columns import packed, unpack_columns, text_or_empty, word_count
from countyscope.operators.joins import join_lookup, join_nulls_equal
from countyscope.operators.ordering import with_position
from countyscope.storage.workspace import materialize, materialize_with_metric

# Running totals are computed within this many hash ranges per shuffle partition and source.
_RANGES_PER_PARTITION = 8

# Ids with more rows than this, such as null, are salted to spread them across the hash ranges.
SKEWED_ID_ROW_THRESHOLD = 1_000


def assign_schedules_round_robin(
    documents: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign ``schedules`` round-robin to the sources, sorted by code point with nulls last."""
    schedule_array = F.array(
        *(F.lit([float(weight) for weight in knots]) for knots in schedules)
    )
    sources = with_position(
        documents.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    schedule_idx = ((F.col("position") - 1) % len(schedules)).cast("int")
    return sources.select("source", schedule_array[schedule_idx].alias("weights"))


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Add ``areas``, each schedule's cumulative integral at every knot, and its mean ``weight``."""
    weights = F.col("weights")
    cleaned = F.transform(
        F.max(weights), lambda w: F.greatest(F.nanvl(w, F.lit(0.0)), F.lit(0.0))
    )
    num_spans = F.size(weights) - 1
    areas = F.aggregate(
        F.sequence(F.lit(1), num_spans),
        F.array(F.lit(0.0)).cast("array<double>"),
        lambda acc, i: F.array_append(
            acc, acc[i - 1] + (weights[i - 1] + weights[i]) / 2
        ),
    )
    return (
        schedules.filter(F.size(weights) > 0)
        .groupBy("source")
        .agg(cleaned.alias("weights"))
        .withColumn(
            "weights",
            F.when(num_spans > 0, weights).otherwise(F.concat(weights, weights)),
        )
        .withColumn("areas", areas)
        .withColumn("weight", F.element_at("areas", -1) / num_spans)
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess from sources at capacity."""
    weight = F.coalesce("weight", F.lit(0.0))
    capacity = F.col("source_size") * max_epochs
    scale, prev_num_capped = 0.0, None
    while True:
        is_capped = capacity <= weight * scale
        total, num_capped, allocated, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, capacity).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(weight * scale, capacity.cast("double"))
            )
        scale = max(scale, (budget * total - allocated) / uncapped_weight)
        prev_num_capped = num_capped


def _invert_cumulative_demand(demand: Column) -> Column:
    """Return the training position (0 to 1) where cumulative demand reaches ``demand`` tokens."""
    weights, areas = F.col("weights"), F.col("areas")
    num_spans = F.size(weights) - 1
    area = demand / F.col("target") * areas[num_spans]
    span = (
        F.least(F.size(F.filter(areas, lambda knot_area: knot_area <= area)), num_spans)
        - 1
    )
    residual = area - areas[span]
    w_start = weights[span]
    slope = weights[span + 1] - weights[span]
    w_at_demand = F.sqrt(
        F.greatest(w_start * w_start + 2 * slope * residual, F.lit(0.0))
    )
    return (
        span + F.coalesce(F.try_divide(2 * residual, w_start + w_at_demand), F.lit(0.0))
    ) / num_spans


def _salt_skewed_ids(df: DataFrame) -> DataFrame:
    """Salt skewed ids with a row number, as their rows would otherwise share a few hashes."""
    counts = (
        df.groupBy("doc_id").count().filter(F.col("count") > SKEWED_ID_ROW_THRESHOLD)
    )
    skewed_ids, num_skewed_ids = materialize_with_metric(counts, F.count("*"))
    if not num_skewed_ids:
        return df
    joined = join_lookup(df, skewed_ids, ["doc_id"])
    is_skewed = F.col("count").isNotNull()
    skewed = materialize(
        joined.filter(is_skewed).withColumn("tie", F.monotonically_increasing_id())
    )
    numbered = with_position(skewed, [F.asc(name) for name in ("lot", "source", "tie")])
    salted = numbered.withColumn("lot", F.xxhash64("lot", "position"))
    return joined.filter(~is_skewed).select(df.columns).union(salted.select(df.columns))


def _build_schedule(
    documents: DataFrame,
    schedules: DataFrame,
    size: Column | None,
    budget: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "The budget must not be negative, and max_epochs must be at least 1"
        )
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    range_bits = (num_partitions * _RANGES_PER_PARTITION).bit_length()
    size = word_count(text_or_empty()) if size is None else size.cast("long")
    df = documents.select(
        packed(),
        "doc_id",
        "source",
        F.greatest(size, F.lit(0)).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", size).alias("lot"),
    )
    df = _salt_skewed_ids(df).withColumn("range", F.shiftright("lot", 64 - range_bits))

    ranges = materialize(
        df.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    )
    totals = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    sources = materialize(
        join_nulls_equal(totals, _integrate_schedules(schedules), ["source"])
    )
    range_cumsum = F.sum("range_size").over(
        Window.partitionBy("source").orderBy("range")
    )
    offsets = ranges.select(
        "source", "range", (range_cumsum - F.col("range_size")).alias("offset")
    )

    range_window = Window.partitionBy("source", "range").orderBy(
        "lot", "row.doc_id", "size"
    )
    row_cumsum = F.sum("size").over(
        range_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_midpoints = join_lookup(df, offsets, ["source", "range"]).withColumn(
        "middle", F.col("offset") + row_cumsum - F.col("size") / 2
    )
    epoch_midpoints = F.transform(
        F.sequence(F.lit(0), F.lit(max_epochs - 1)),
        lambda epoch: epoch * F.col("source_size") + F.col("middle"),
    )
    selected = F.filter(
        epoch_midpoints, lambda mid: (mid < F.col("target")) & (F.col("size") > 0)
    )
    return (
        join_lookup(
            with_midpoints, _with_targets(sources, budget, max_epochs), ["source"]
        )
        .withColumn("positions", F.transform(selected, _invert_cumulative_demand))
        .withColumn("taken", F.col("size") * F.size("positions"))
    )


def schedule_documents(
    documents: DataFrame,
    schedules: DataFrame,
    size: Column | None = None,
    budget: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``taken`` and ``positions`` to every document.

    ``schedules`` has ``source`` and ``weights`` columns. The mix targets ``budget`` times the total
    size (word count by default) and samples each document at most ``max_epochs`` times. Each source
    ends within half a document of its target. ``positions`` holds the training position, from 0 to
    1, of each occurrence. Positions depend on ``doc_id``, size and ``seed``, never on partitioning.

    Null is treated as a regular source. Null or empty texts have size 0 and are never sampled, nor
    are sources without a schedule. Null and negative weights count as 0. Duplicate rows are treated
    as separate documents regardless of length. Existing columns with any of the five names are
    replaced, and empty input produces empty output.
    """
    scheduled = _build_schedule(documents, schedules, size, budget, max_epochs, seed)
    return unpack_columns(
        scheduled, "size", "source_size", "target", "taken", "positions"
    )


def training_order(
    documents: DataFrame,
    schedules: DataFrame,
    size: Column | None = None,
    budget: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return one row per scheduled document occurrence, range-sorted by training position.

    See :func:`schedule_documents`. Ties are broken by source, then ``doc_id``.
    """
    return (
        _build_schedule(documents, schedules, size, budget, max_epochs, seed)
        .select("row", F.explode("positions").alias("position"))
        .orderBy("position", "row.source", "row.doc_id")
        .select("row.*")
    )


def with_stored_position(ordered: DataFrame) -> DataFrame:
    """Add or replace ``position``, the zero-based row index of data whose sort key was dropped.

    Spark reads Parquet files largest first, so rows read directly from files are ordered by file
    name. Other inputs are materialized first and ordered by partition.
    """
    try:
        meta = ordered.metadataColumn("_metadata")
        df = ordered.select(
            packed(), meta.file_path.alias("part"), meta.row_index.alias("at")
        )
    except AnalysisException:
        partition_id = F.spark_partition_id()
        row_id = F.monotonically_increasing_id()
        df = materialize(
            ordered.select(packed(), partition_id.alias("part"), row_id.alias("at"))
        )
    running_count = F.sum(F.count("*")).over(Window.orderBy("part"))
    offsets = df.groupBy("part").agg((running_count - F.max("at") - 1).alias("shift"))
    indexed = join_lookup(df, offsets, ["part"]).withColumn(
        "position", F.col("at") + F.col("shift")
    )
    return unpack_columns(indexed, "position")
