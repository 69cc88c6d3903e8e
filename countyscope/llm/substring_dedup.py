"""Remove passages that occur in an earlier document, using fixed-block anchors to find them.

Each document is split into non-overlapping blocks of half a window, so any duplicate window
contains a full block of the earlier document. The blocks are indexed, and the index is probed at
every position of every document. Hits are then extended in both directions: each full window
containing the block is compared by a 128-bit fingerprint, and windows that match an earlier
document are merged into maximal spans. Hits are never compared pairwise, so the cost is linear
rather than quadratic in the number of documents that share a passage.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyscope.llm.arrays import (
    distinct,
    enumerate_runs,
    hash_words,
    merge_ranges,
    counts_to_offsets,
    rolling_hashes,
    split_words,
)
from countyscope.llm.columns import unpack_columns, text_or_empty, extract_words
from countyscope.llm.exchange import SHARD_BYTES, consult_corpus, shard_count
from countyscope.llm.execution import extend_schema, settle, materialize_and_sum
from countyscope.llm.spans import KeyedTexts, total_span_length, span_gaps

# A probe packs 30 hash bits (separate from those used for bucketing) and the two flags below.
# A false positive only costs an unnecessary extension; it does not affect the result.
_PROBE_DTYPE = np.dtype("<u4")
_IS_BLOCK, _IN_SEVERAL = 1, 2

_WINDOW_DTYPE = np.dtype([("high", "<u8"), ("low", "<u8"), ("doc_id", "<i8")])
_MAX_DOC_ID = 2**63 - 1


class _Probes:
    """Rolling block hashes for the documents in one shard, used to probe the block index."""

    def __init__(self, shard: pa.Table, window: int):
        self.keys = shard["key"]
        self.window = window
        self.block = (window + 1) // 2
        self.words, self.offsets = split_words(shard["text"])
        counts = np.maximum(np.diff(self.offsets) - self.block + 1, 0)
        self.owner, self.position = enumerate_runs(counts)
        block_hashes = rolling_hashes(hash_words(self.words)[0], self.block)
        block_hashes = block_hashes[self.offsets[self.owner] + self.position]
        unique_idx, self.entry = distinct(block_hashes)
        self.hashes = block_hashes[unique_idx]
        self.entries = self.hashes.astype(_PROBE_DTYPE) << 2
        self.entries[self.entry[self.position % self.block == 0]] |= _IS_BLOCK
        self.entries[
            self.entry[self.owner != self.owner[unique_idx][self.entry]]
        ] |= _IN_SEVERAL

    def conclude(self, responses: np.ndarray) -> pa.Table:
        """Return candidate passages formed by merging all windows that contain a hit."""
        is_hit = responses[self.entry] > 0
        doc_idx = self.owner[is_hit]
        position = self.position[is_hit]
        min_start = np.maximum(position + self.block - self.window, 0)
        max_start = np.minimum(position, np.diff(self.offsets)[doc_idx] - self.window)
        valid = min_start <= max_start
        doc_idx, start, end = merge_ranges(
            doc_idx[valid], min_start[valid], max_start[valid] + 1
        )
        lengths = end - start + self.window - 1
        passage_idx, word_idx = enumerate_runs(lengths)
        words = self.words.take(
            (self.offsets[doc_idx] + start)[passage_idx] + word_idx
        ).cast(pa.string())
        text = pc.binary_join(
            pa.ListArray.from_arrays(counts_to_offsets(lengths), words), " "
        )
        return pa.table({"key": self.keys.take(doc_idx), "start": start, "text": text})


def _find_probe_hits(probes: np.ndarray) -> np.ndarray:
    """Return a mask of probes matching an indexed block that occurs in more than one document."""
    hashes = probes >> 2
    index = pa.array(np.unique(hashes[probes & _IS_BLOCK > 0]))
    block_idx = pc.index_in(hashes, index).fill_null(len(index)).to_numpy()
    doc_counts = np.bincount(block_idx, 1 + (probes & _IN_SEVERAL), len(index) + 1)
    return (doc_counts[block_idx] > 1) & (block_idx < len(index))


def _min_doc_id_per_entry(
    entry_idx: np.ndarray, doc_ids: np.ndarray, n_entries: int
) -> np.ndarray:
    min_doc_ids = np.full(n_entries, _MAX_DOC_ID)
    np.minimum.at(min_doc_ids, entry_idx, doc_ids)
    return min_doc_ids


class _CandidateWindows:
    """Fingerprints of every full window in one shard of candidate passages."""

    def __init__(self, passages: pa.Table, window: int):
        self.passages, self.window = passages, window
        words, offsets = split_words(passages["text"])
        self.owner, self.position = enumerate_runs(np.diff(offsets) - window + 1)
        starts = offsets[self.owner] + self.position
        high, low = (rolling_hashes(half, window)[starts] for half in hash_words(words))
        doc_ids = (
            pc.struct_field(passages["key"], "id")
            .cast(pa.int64())
            .fill_null(_MAX_DOC_ID)
        )
        self.doc_ids = doc_ids.to_numpy()[self.owner]
        unique_idx, self.entry = distinct(high, low)
        self.hashes = high[unique_idx]
        self.earliest = _min_doc_id_per_entry(self.entry, self.doc_ids, len(unique_idx))
        self.entries = np.rec.fromarrays(
            [self.hashes, low[unique_idx], self.earliest], _WINDOW_DTYPE
        )

    def conclude(self, responses: np.ndarray) -> pa.Table:
        """Return the merged ranges of windows that occur in an earlier document in any shard."""
        is_duplicate = (responses[self.entry] > 0) | (
            self.earliest[self.entry] < self.doc_ids
        )
        passage_idx = self.owner[is_duplicate]
        window_start = (
            self.passages["start"].to_numpy()[passage_idx] + self.position[is_duplicate]
        )
        passage_idx, start, end = merge_ranges(
            passage_idx, window_start, window_start + self.window
        )
        return pa.table(
            {"key": self.passages["key"].take(passage_idx), "start": start, "end": end}
        )


def _occurs_in_earlier_doc(windows: np.ndarray) -> np.ndarray:
    unique_idx, entry_idx = distinct(windows["high"], windows["low"])
    doc_ids = np.ascontiguousarray(windows["doc_id"])
    return (
        _min_doc_id_per_entry(entry_idx, doc_ids, len(unique_idx))[entry_idx] < doc_ids
    )


def remove_duplicate_passages(
    documents: DataFrame, window: int = 50, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs under a smaller ``doc_id``.

    Adds ``n_words``, ``n_removed``, ``spans`` (the removed word ranges, zero-based and half-open)
    and ``kept_text`` (the remaining words joined by single spaces). Windows are matched against
    the original input. Each task holds about ``shard_bytes`` of text, or one text if it is longer.

    Null and empty texts have no words. Null ids sort last. Rows with the same id are not
    deduplicated against each other, so duplicate rows do not affect what is removed. Existing
    columns with any of the four output names are replaced, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    texts = KeyedTexts(documents)
    keys = texts.rows.select("key")
    candidates = consult_corpus(
        texts.rows,
        shard_count(texts.size, shard_bytes),
        lambda shard: _Probes(shard, window),
        _PROBE_DTYPE,
        _find_probe_hits,
        extend_schema(keys, "start long, text string"),
    )
    passages, passage_bytes = materialize_and_sum(candidates, F.octet_length("text"))
    duplicate_ranges = consult_corpus(
        passages,
        shard_count(passage_bytes, shard_bytes),
        lambda shard: _CandidateWindows(shard, window),
        _WINDOW_DTYPE,
        _occurs_in_earlier_doc,
        extend_schema(keys, "start long, end long"),
    )

    words, spans = F.col("words"), F.col("spans")
    kept_segments = F.transform(
        span_gaps(spans, F.size(words)),
        lambda gap: F.slice(words, gap.start + 1, gap.end - gap.start),
    )
    output_columns = {
        "n_words": F.size(words).cast("long"),
        "n_removed": total_span_length(spans),
        "spans": spans,
        "kept_text": F.array_join(F.flatten(kept_segments), " "),
    }
    annotated = texts.with_spans(duplicate_ranges).withColumn(
        "words", extract_words(text_or_empty("row.text"))
    )
    return unpack_columns(annotated.withColumns(output_columns), *output_columns)
