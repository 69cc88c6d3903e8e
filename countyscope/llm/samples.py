"""Bounded, deterministic sampling of labelled texts for classifier training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countyscope.llm.columns import text_or_empty
from countyscope.operators.joins import broadcast_if_small

_SAMPLES_PER_BUCKET = 4


def text_sampling_hash() -> Column:
    """Return the sampling hash (``lot``). It depends only on the text, so duplicates count once."""
    return F.xxhash64(text_or_empty()).alias("lot")


def sample_distinct_texts(
    documents: DataFrame,
    labelled_hashes: DataFrame,
    sample_size: int,
    per: Sequence[str] = (),
) -> DataFrame:
    """Sample up to ``sample_size`` distinct ``(lot, label)`` rows per group, with their ``text``.

    Sampling runs on hashes, so only the selected texts are shuffled. Each group is split into
    buckets and the lowest hashes in each are kept, so no task has to rank an entire group.
    """
    n_buckets = max(sample_size // _SAMPLES_PER_BUCKET, 1)
    window = Window.partitionBy(*per, F.pmod("lot", n_buckets)).orderBy("lot", "label")
    ranked = (
        labelled_hashes.select("lot", "label")
        .distinct()
        .withColumn("place", F.row_number().over(window))
    )
    sampled = ranked.filter(F.col("place") <= sample_size // n_buckets).drop("place")
    texts = documents.select(text_sampling_hash(), text_or_empty().alias("text"))
    return texts.join(broadcast_if_small(sampled), "lot").dropDuplicates(
        ["lot", "label"]
    )
