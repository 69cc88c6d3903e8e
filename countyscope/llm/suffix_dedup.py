"""Exact substring deduplication using suffix arrays built column by column.

A suffix array of the whole corpus does not fit on one machine, and column-wise construction works
best on many short strings. The corpus is therefore partitioned so that matching windows always land
together. Each sliding window selects a content-defined anchor within itself, and consecutive
windows with the same anchor form a chunk. Identical windows have identical anchors, so only chunks
with the same anchor need to share an index:

- A chunk with a unique anchor has no duplicates, and a chunk that occurs twice is fully duplicated.
- Distinct chunks that share an anchor are indexed together and compared by longest common prefix.
- A skewed anchor, with too many chunks for one index, is split using window-length anchors.

Word n-grams shorter than a window can also be deduplicated; each serves as its own anchor.
"""

import math
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countyscope.llm.arrays import (
    run_start_mask,
    distinct,
    flatten_to_bytes,
    merge_ranges,
    rolling_reduce,
)
from countyscope.llm.bwt import build_index, file_pair
from countyscope.llm.columns import unpack_columns, text_or_empty
from countyscope.llm.exchange import SHARD_BYTES, consult_corpus, shard_count
from countyscope.llm.execution import extend_schema, settle
from countyscope.llm.spans import KeyedTexts, total_span_length, span_gaps
from countyscope.storage.files import Folder
from countyscope.storage.workspace import get_shared_root

# Maximum number of window bytes outside the anchor. A chunk averages about half this many windows.
_CONTEXT_BYTES = 144
_SCAN_BYTES = 1 << 15
_CHUNKS_PER_BATCH = 256

_CHUNK_DTYPE = np.dtype(
    [("anchor", "<u8"), ("high", "<u8"), ("low", "<u8"), ("flags", "u1")]
)
_NGRAM_DTYPE = np.dtype([("high", "<u8"), ("low", "<u8")])
_REPEATED, _TO_INDEX, _CROWDED = 1, 2, 4
_CLASSIFIED_CHUNK_SCHEMA = (
    "kind int, start long, end long, anchor long, anchor_at long, text binary"
)


def _find_anchor_changes(
    data: np.ndarray, num_candidates: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor changes, and the new anchor offsets.

    A window's anchor is its minimizer: the position with the lowest 8-byte hash among its first
    ``num_candidates`` positions. Ties go to the last position.
    """
    padded = np.concatenate([data, np.zeros(num_candidates + 8, np.uint8)])
    ngrams = np.ndarray(len(data) + num_candidates - 1, "<u8", padded, strides=(1,))
    position_mask = np.uint64(2**16 - 1)
    tiebreakers = position_mask - np.arange(
        _SCAN_BYTES + num_candidates, dtype=np.uint64
    )
    windows = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.int64)]
    for base in range(0, len(data), _SCAN_BYTES):
        hashes = ngrams[base : base + _SCAN_BYTES + num_candidates - 1] * np.uint64(
            0x9E3779B97F4A7C15
        )
        minimizers = rolling_reduce(
            hashes & ~position_mask | tiebreakers[: len(hashes)],
            num_candidates,
            np.minimum,
        )
        change_idx = np.flatnonzero(run_start_mask(minimizers))
        windows.append(base + change_idx)
        anchors.append(
            base + (~minimizers[change_idx] & position_mask).astype(np.int64)
        )
    windows = np.concatenate(windows)
    anchors = np.concatenate(anchors)
    return windows[run_start_mask(anchors)], anchors[run_start_mask(anchors)]


def _hash_ranges(content: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the 128-bit hash of each byte range as two 64-bit halves."""
    digests = bytearray()
    for batch_start in range(0, len(starts), _SCAN_BYTES):
        batch = slice(batch_start, batch_start + _SCAN_BYTES)
        ranges = zip(starts[batch].tolist(), ends[batch].tolist())
        digests += b"".join([xxhash.xxh3_128_digest(content[a:b]) for a, b in ranges])
    return np.frombuffer(digests, np.uint64).reshape(-1, 2).T


class _ShardChunks:
    """Content-defined chunks and their hashes for one shard of texts."""

    def __init__(
        self, shard: pa.Table, length: int, anchor_bytes: int, skew_threshold: int
    ):
        data, offsets = flatten_to_bytes(shard["text"])
        self.keys = shard["key"]
        self.content = data.tobytes()
        change_offsets, anchors = _find_anchor_changes(data, length - anchor_bytes + 1)
        boundaries = np.sort(np.concatenate([change_offsets, offsets]))
        row_idx = np.searchsorted(offsets[1:-1], boundaries[:-1], side="right")
        end = np.minimum(boundaries[1:] + length - 1, offsets[row_idx + 1])
        is_valid = end - boundaries[:-1] >= length
        self.owner = row_idx[is_valid]
        self.start = boundaries[:-1][is_valid]
        self.end = end[is_valid]
        self.anchor_at = anchors[
            np.searchsorted(change_offsets, self.start, side="right") - 1
        ]
        self.shift = (shard["start"].to_numpy() - offsets[:-1])[self.owner]

        high, low = _hash_ranges(self.content, self.start, self.end)
        unique_idx, chunk_ids = distinct(high, low)
        anchor_offsets = self.anchor_at[unique_idx]
        anchor_hashes = _hash_ranges(
            self.content, anchor_offsets, anchor_offsets + anchor_bytes
        )[0]
        flags = np.where(np.bincount(chunk_ids) > 1, _REPEATED, 0)

        # If an anchor is already skewed within this shard, send one entry for all of its chunks.
        _, anchor_ids = distinct(anchor_hashes)
        is_skewed = np.bincount(anchor_ids)[anchor_ids] > skew_threshold
        flags[is_skewed] = _CROWDED
        sent_idx, entry_ids = distinct(
            anchor_hashes, np.where(is_skewed, 0, np.arange(len(anchor_hashes)))
        )
        self.examples = unique_idx[sent_idx]
        self.entry = entry_ids[chunk_ids]
        self.hashes = anchor_hashes[sent_idx]
        fields = [self.hashes, high[self.examples], low[self.examples], flags[sent_idx]]
        self.entries = np.rec.fromarrays(fields, _CHUNK_DTYPE)

    def conclude(self, replies: np.ndarray) -> pa.Table:
        """Return rows for duplicate ranges, chunks to index, and skewed ranges to split."""
        chunk_flags = replies[self.entry]
        tables = [
            self._ranges(chunk_flags & kind > 0, kind) for kind in (_REPEATED, _CROWDED)
        ]
        needs_index = replies & _TO_INDEX > 0
        chunk_idx = self.examples[needs_index]
        start = self.start[chunk_idx]
        end = self.end[chunk_idx]
        anchor_hashes = self.hashes[needs_index].view(np.int64)
        tables.append(
            self._rows(
                _TO_INDEX,
                chunk_idx,
                start,
                end,
                anchor_hashes,
                self.anchor_at[chunk_idx] - start,
            )
        )
        return pa.concat_tables(tables)

    def _ranges(self, mask: np.ndarray, kind: int) -> pa.Table:
        """Merge consecutive selected chunks into ranges that contain no other chunk's windows."""
        chunk_idx = np.flatnonzero(mask)
        _, start_idx, end_idx = merge_ranges(
            self.owner[chunk_idx], chunk_idx, chunk_idx + 1
        )
        unused = np.zeros(len(start_idx), np.int64)
        return self._rows(
            kind,
            start_idx,
            self.start[start_idx],
            self.end[end_idx - 1],
            unused,
            unused,
        )

    def _rows(
        self, kind: int, chunk_idx, start, end, anchor_hashes, anchor_offsets
    ) -> pa.Table:
        ranges = zip(start.tolist(), end.tolist())
        texts = [b"" if kind == _REPEATED else self.content[a:b] for a, b in ranges]
        return pa.table(
            {
                "key": self.keys.take(self.owner[chunk_idx]),
                "kind": np.full(len(chunk_idx), kind, np.int32),
                "start": start + self.shift[chunk_idx],
                "end": end + self.shift[chunk_idx],
                "anchor": anchor_hashes,
                "anchor_at": anchor_offsets,
                "text": pa.array(texts, pa.binary()),
            }
        )


def _classify_chunks(entries: np.ndarray, max_chunks: int) -> np.ndarray:
    """Return the flags for each entry. Only a chunk's first occurrence is flagged for indexing."""
    unique_idx, chunk_ids = distinct(entries["high"], entries["low"], entries["anchor"])
    _, anchor_ids = distinct(entries["anchor"][unique_idx])
    is_duplicate = np.bincount(chunk_ids, 1 + (entries["flags"] & _REPEATED)) > 1
    chunk_counts = np.bincount(anchor_ids)
    is_skewed = (chunk_counts > max_chunks) | (
        np.bincount(anchor_ids[chunk_ids], entries["flags"] & _CROWDED) > 0
    )
    needs_index = (chunk_counts > 1) & (np.bincount(anchor_ids, ~is_duplicate) > 0)
    replies = np.where(is_duplicate[chunk_ids], _REPEATED, 0)
    first_idx = np.full(len(unique_idx), len(entries))
    np.minimum.at(first_idx, chunk_ids, np.arange(len(entries)))
    replies[first_idx[needs_index[anchor_ids]]] |= _TO_INDEX
    return np.where(is_skewed[anchor_ids[chunk_ids]], _CROWDED, replies)


def _batch_anchor_groups(chunks: pa.Table) -> Iterator[pa.Table]:
    """Yield batches of complete anchor groups, sized so that each index fits in the CPU cache."""
    chunks = chunks.sort_by("anchor")
    group_starts = np.flatnonzero(run_start_mask(chunks["anchor"].to_numpy()))
    batch_starts = group_starts[run_start_mask(group_starts // _CHUNKS_PER_BATCH)]
    for start, end in zip(batch_starts, [*batch_starts[1:], len(chunks)]):
        yield chunks.slice(start, end - start)


def _find_repeats_in_chunks(
    chunks: pa.Table, length: int, anchor_bytes: int, folder: str | None
) -> pa.Table:
    """Find duplicate ranges in chunks. Every window contains its anchor, encoded as one symbol."""
    results = []
    with file_pair(folder) as files:
        for batch in _batch_anchor_groups(chunks):
            strings, anchor_symbols = [], {}
            for text, offset in zip(
                *batch.select(["text", "anchor_at"]).to_pydict().values()
            ):
                symbol = anchor_symbols.setdefault(
                    text[offset : offset + anchor_bytes], 256 + len(anchor_symbols)
                )
                data = np.frombuffer(text, np.uint8)
                strings.append(
                    np.concatenate(
                        [data[:offset], [symbol], data[offset + anchor_bytes :]]
                    )
                    + 1
                )
            index = build_index(strings, files)
            match_idx = np.flatnonzero(index.longest_matches() > length - anchor_bytes)
            match_idx = match_idx[
                np.lexsort((index.start[match_idx], index.string[match_idx]))
            ]
            chunk_idx = index.string[match_idx]
            match_starts = batch["start"].to_numpy()[chunk_idx] + index.start[match_idx]
            chunk_idx, start, end = merge_ranges(
                chunk_idx, match_starts, match_starts + length
            )
            keys = batch["key"].take(chunk_idx)
            results.append(pa.table({"key": keys, "start": start, "end": end}))
    return pa.concat_tables(results)


def _get_mounted_folder(spark: SparkSession) -> str | None:
    """Return the shared folder's local path for Python tasks, or None if it is not mounted."""
    location = urlsplit(Folder(spark, get_shared_root(spark)).uri())
    return location.path if location.scheme == "file" else None


def _find_repeated_ranges(
    texts_df: DataFrame,
    total_bytes: int,
    length: int,
    anchor_bytes: int,
    max_chunks: int,
    shard_bytes: int,
) -> DataFrame:
    """Return ranges (``key``, ``start``, ``end``) that together cover all duplicate windows."""
    keys_df = texts_df.select("key")
    skew_threshold = math.ceil(max_chunks / 16)
    classified_df = consult_corpus(
        texts_df,
        shard_count(total_bytes, shard_bytes),
        lambda shard: _ShardChunks(shard, length, anchor_bytes, skew_threshold),
        _CHUNK_DTYPE,
        lambda entries: _classify_chunks(entries, max_chunks),
        extend_schema(keys_df, _CLASSIFIED_CHUNK_SCHEMA),
    )
    classified_df = settle(classified_df)
    kind = F.col("kind")
    bytes_by_kind = dict(
        classified_df.groupBy(kind).agg(F.sum(F.length("text"))).collect()
    )

    ranges_df = classified_df.filter(kind == _REPEATED).select("key", "start", "end")
    # Use smaller shards because the remaining stages cost far more per byte than chunking.
    shard_bytes = math.ceil(shard_bytes / 8)
    if _TO_INDEX in bytes_by_kind:
        folder = _get_mounted_folder(texts_df.sparkSession)
        num_shards = shard_count(bytes_by_kind[_TO_INDEX], shard_bytes)
        matches_df = (
            classified_df.filter(kind == _TO_INDEX)
            .withColumn("shard", F.pmod("anchor", num_shards).cast("int"))
            # Repartition explicitly so Spark does not coalesce these small but slow partitions.
            .repartitionById(num_shards, "shard")
            .groupBy("shard")
            .applyInArrow(
                lambda chunks: _find_repeats_in_chunks(
                    chunks, length, anchor_bytes, folder
                ),
                ranges_df.schema,
            )
        )
        ranges_df = ranges_df.union(matches_df)
    if _CROWDED in bytes_by_kind:
        skewed_df = classified_df.filter(kind == _CROWDED)
        total_bytes = bytes_by_kind[_CROWDED]
        skewed_ranges_df = _find_repeated_ranges(
            skewed_df, total_bytes, length, length, max_chunks, shard_bytes
        )
        ranges_df = ranges_df.union(skewed_ranges_df)
    return ranges_df


def _find_word_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and end offsets in concatenated texts, splitting on ASCII whitespace."""
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    return (
        np.flatnonzero(is_word_byte & ~continues_word[:-1]),
        np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
    )


class _ShortNgrams:
    """All n-grams of ``words`` words in one shard that are shorter than ``length`` bytes."""

    def __init__(self, shard: pa.Table, words: int, length: int):
        data, offsets = flatten_to_bytes(shard["text"])
        start, end = _find_word_bounds(data, offsets)
        end = end[words - 1 :]
        start = start[: len(end)]
        row_idx = np.searchsorted(offsets[1:-1], start, side="right")
        is_valid = (end - start < length) & (end <= offsets[row_idx + 1])
        self.owner = row_idx[is_valid]
        self.start = start[is_valid]
        self.end = end[is_valid]
        self.keys = shard["key"]
        self.shift = shard["start"].to_numpy() - offsets[:-1]

        high, low = _hash_ranges(data.tobytes(), self.start, self.end)
        unique_idx, self.entry = distinct(high, low)
        self.hashes = high[unique_idx]
        self.entries = np.rec.fromarrays([self.hashes, low[unique_idx]], _NGRAM_DTYPE)

    def conclude(self, replies: np.ndarray) -> pa.Table:
        """Return the ranges of n-grams duplicated within this shard or across shards."""
        is_duplicate = ((replies > 0) | (np.bincount(self.entry) > 1))[self.entry]
        row_idx, start, end = merge_ranges(
            self.owner[is_duplicate], self.start[is_duplicate], self.end[is_duplicate]
        )
        shift = self.shift[row_idx]
        return pa.table(
            {"key": self.keys.take(row_idx), "start": start + shift, "end": end + shift}
        )


def _is_duplicate_ngram(runs: np.ndarray) -> np.ndarray:
    _, ngram_ids = distinct(runs["high"], runs["low"])
    return np.bincount(ngram_ids)[ngram_ids] > 1


def _find_repeated_ngrams(
    texts_df: DataFrame, total_bytes: int, words: int, length: int, shard_bytes: int
) -> DataFrame:
    """Return ranges covering duplicate n-grams of ``words`` words shorter than ``length`` bytes."""
    ranges_df = consult_corpus(
        texts_df.filter(F.length("text") >= 2 * words - 1),
        shard_count(total_bytes, shard_bytes),
        lambda shard: _ShortNgrams(shard, words, length),
        _NGRAM_DTYPE,
        _is_duplicate_ngram,
        extend_schema(texts_df.select("key"), "start long, end long"),
    )
    return settle(ranges_df)


def _kept(data: Column, ranges: Column) -> Column:
    """Concatenate the given byte ranges into a string, which may not be valid UTF-8."""
    parts = F.transform(
        ranges, lambda r: data.substr(r.start + 1, r.end - r.start).cast("string")
    )
    return F.array_join(parts, "")


def _trim_to_utf8_boundaries(data: Column, gap: Column) -> Column:
    """Shrink a byte range to exclude partial UTF-8 characters at either end."""

    def find_boundary(position: Column, step: int) -> Column:
        def is_char_start(offset: Column) -> Column:
            return ~data.substr(offset + 1, F.lit(1)).between(
                F.lit(b"\x80"), F.lit(b"\xbf")
            )

        candidates = (
            F.greatest(position + step * distance, F.lit(0)) for distance in range(4)
        )
        return F.coalesce(
            *(F.when(is_char_start(offset), offset) for offset in candidates), position
        )

    return F.struct(
        find_boundary(gap.start, 1).alias("start"),
        find_boundary(gap.end, -1).alias("end"),
    )


def remove_repeated_bytes(
    documents_df: DataFrame,
    length: int = 400,
    max_chunks: int = 1024,
    shard_bytes: int = SHARD_BYTES,
    words: int | None = None,
) -> DataFrame:
    """Remove every substring of ``length`` bytes that occurs more than once in the corpus.

    Matches may overlap or occur within one document, but never cross document boundaries. They are
    computed on the original input, so all occurrences are removed. Adds ``n_bytes``, ``n_removed``,
    ``spans`` (the removed byte ranges, zero-based and end-exclusive), ``kept_bytes``, and
    ``kept_text``, which also drops characters split by a span. Each index holds at most
    ``max_chunks`` chunks per anchor, and each task processes about ``shard_bytes`` of text, or a
    single text if that is longer. Neither setting affects the result.

    If ``words`` is set, n-grams of that many whole words that repeat byte for byte are also
    removed, regardless of their length in bytes.

    Null text is treated as empty. IDs are ignored, so they may be null, and a duplicate row counts
    as a second occurrence. The five output columns overwrite input columns of the same name. Empty
    input produces empty output.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    if words is not None and words < 1:
        raise ValueError("words must be at least 1")
    texts = KeyedTexts(documents_df)
    binary_df = texts.rows.withColumn("text", F.col("text").cast("binary"))
    long_texts_df = binary_df.filter(F.length("text") >= length)
    anchor_bytes = min(max(length - _CONTEXT_BYTES, length // 2, 8), length)
    ranges_df = _find_repeated_ranges(
        long_texts_df, texts.size, length, anchor_bytes, max_chunks, shard_bytes
    )
    if words is not None:
        ranges_df = ranges_df.union(
            _find_repeated_ngrams(binary_df, texts.size, words, length, shard_bytes)
        )

    data, spans = F.col("data"), F.col("spans")
    gaps = span_gaps(spans, F.length(data))
    output_columns = {
        "n_bytes": F.length(data).cast("long"),
        "n_removed": total_span_length(spans),
        "spans": spans,
        "kept_bytes": _kept(data, gaps).cast("binary"),
        "kept_text": _kept(
            data, F.transform(gaps, lambda gap: _trim_to_utf8_boundaries(data, gap))
        ),
    }
    annotated_df = texts.with_spans(ranges_df).withColumn(
        "data", text_or_empty("row.text").cast("binary")
    )
    return unpack_columns(annotated_df.withColumns(output_columns), *output_columns)
