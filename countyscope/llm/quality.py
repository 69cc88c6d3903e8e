"""Text quality classifier: a byte-level network trained on a bounded sample to score a corpus."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyscope.llm.arrays import flatten_to_bytes, counts_to_offsets
from countyscope.llm.byte_network import (
    CHUNK_BYTES,
    ByteNetwork,
    chunk_layout,
    extract_chunks,
    train_network,
)
from countyscope.llm.columns import text_or_empty
from countyscope.llm.execution import limit_arrow_batch_size, map_batches
from countyscope.llm.samples import sample_distinct_texts, text_sampling_hash


def fit_quality_network(
    documents: DataFrame,
    labels: DataFrame,
    sample_texts: int = 4000,
    chunks_per_text: int = 16,
    steps: int = 600,
    seed: int = 0,
) -> ByteNetwork:
    """Train a network to predict binary ``labels.quality``, joined on ``doc_id``, from text alone.

    Training uses a hash-based sample of at most ``sample_texts`` distinct labelled texts, with at
    most ``chunks_per_text`` chunks spread across each text (up to 25 MB by default). Null ids and
    labels other than 0 and 1 are dropped, and duplicate rows count once. With no training data,
    the network scores every text 0.88, so a quality filter keeps them all.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", F.col("quality").cast("int").alias("label")
    )
    labelled_hashes = documents.select("doc_id", text_sampling_hash()).join(
        valid_labels, "doc_id"
    )

    def sample_chunks(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = flatten_to_bytes(batch["text"])
        text_idx, starts = chunk_layout(offsets, chunks_per_text)
        symbols = extract_chunks(data, starts, offsets[text_idx + 1]).ravel()
        symbol_lists = pa.ListArray.from_arrays(
            counts_to_offsets(np.bincount(text_idx) * CHUNK_BYTES), symbols
        )
        return batch.select(["lot", "label"]).append_column("symbols", symbol_lists)

    sampled_df = sample_distinct_texts(documents, labelled_hashes, sample_texts)
    sample = map_batches(
        sampled_df, sample_chunks, "lot long, label int, symbols array<short>"
    ).toArrow()
    sample = sample.sort_by([("lot", "ascending"), ("label", "ascending")])
    chunks = pc.list_flatten(sample["symbols"]).to_numpy().reshape(-1, CHUNK_BYTES)
    chunk_counts = pc.list_value_length(sample["symbols"]).to_numpy() // CHUNK_BYTES
    return train_network(chunks, chunk_counts, sample["label"].to_numpy(), steps, seed)


def with_quality_score(
    documents: DataFrame, network: ByteNetwork, name: str = "score"
) -> DataFrame:
    """Add or replace column ``name`` with the probability of label 1, rounded to six decimals.

    Texts are scored in full, without truncation or a shuffle. Null text is treated as empty.
    Other columns are preserved, and empty input produces empty output.
    """

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        return pa.array(network.probabilities(*flatten_to_bytes(texts)).round(6))

    # Mark as nondeterministic so the optimizer does not evaluate it twice for a downstream filter.
    score_udf = probability.asNondeterministic()
    return limit_arrow_batch_size(documents).withColumn(
        name, score_udf(text_or_empty().cast("binary"))
    )
