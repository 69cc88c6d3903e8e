"""Utilities for merging half-open ranges within documents and finding the gaps between them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countyscope.llm.columns import packed, row_key, text_or_empty
from countyscope.llm.execution import settle
from countyscope.operators.joins import join_lookup, join_nulls_equal, salted_join

_SPANS_TYPE = "array<struct<start: long, end: long>>"


class KeyedTexts:
    """Duplicate search input: ``rows`` of ``key``, ``start`` and ``text`` totalling ``size`` bytes.

    Rows with the same id and text share a key and would skew a single task. Two copies are enough
    to detect duplication, so the rest are excluded from the search and get the same spans later.
    """

    def __init__(self, documents: DataFrame):
        key = row_key("doc_id", text_or_empty()).alias("key")
        n_copies = F.col("count")
        texts = documents.select(key, text_or_empty().alias("text"))
        counts = texts.groupBy("key", F.octet_length("text").alias("bytes")).count()
        self.size, n_hot_keys = counts.agg(
            F.sum(F.col("bytes") * F.least(n_copies, F.lit(2))),
            F.count_if(n_copies > 2),
        ).first()
        if n_hot_keys:
            joined = join_lookup(
                texts, counts.filter(n_copies > 2).drop("bytes"), ["key"]
            )
            hot_key_texts = joined.filter(n_copies.isNotNull()).dropDuplicates(["key"])
            two_copies = hot_key_texts.select(
                "key", F.explode(F.array_repeat("text", 2))
            )
            texts = (
                joined.filter(n_copies.isNull()).select("key", "text").union(two_copies)
            )
        self.rows = texts.withColumn("start", F.lit(0).cast("long"))
        self._documents = documents.select(key, packed())
        self._join = salted_join if n_hot_keys else join_nulls_equal

    def with_spans(self, ranges: DataFrame) -> DataFrame:
        """Return each document as a ``row`` struct, with its key's merged ranges as ``spans``."""
        joined = self._join(
            self._documents, settle(_merge_ranges(ranges)), ["key"], "left"
        )
        return joined.withColumn(
            "spans", F.coalesce("spans", F.array().cast(_SPANS_TYPE))
        )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each key's overlapping or adjacent ranges into a sorted ``spans`` array."""
    window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        ranges.withColumn(
            "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
        )
        .withColumn("run", F.count_if("opens").over(window))
        .groupBy("key", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of the spans."""
    zero = F.lit(0).cast("long")
    return F.aggregate(spans, zero, lambda total, span: total + span.end - span.start)


def span_gaps(spans: Column, length: Column) -> Column:
    """Return the gaps before, between and after the spans. The first and last may be empty."""
    return F.zip_with(
        F.array_prepend(spans["end"], F.lit(0).cast("long")),
        F.array_append(spans["start"], length.cast("long")),
        lambda start, end: F.struct(
            start.cast("int").alias("start"), end.cast("int").alias("end")
        ),
    )
