"""NumPy views of Arrow columns, and the index arithmetic that tasks do on them."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

ArrowColumn = pa.Array | pa.ChunkedArray


def _to_contiguous_array(column: ArrowColumn, kind: pa.DataType) -> pa.Array:
    column = column.cast(kind)
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of several runs starts when they are laid end to end, and where the last ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs laid end to end, the run of every element and its place in that run."""
    run = np.repeat(np.arange(len(counts)), counts)
    return run, np.arange(len(run)) - counts_to_offsets(counts)[run]


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the row before them; the first always does."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def distinct(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row index for each distinct row, in sorted order, and every row's place in that list.

    The first column is a hash that nearly always decides the order, so it is tried alone first.
    """
    order = np.argsort(columns[0])
    leading = columns[0][order]
    fresh = run_start_mask(leading, *(column[order] for column in columns[1:]))
    if (unsettled := fresh & ~run_start_mask(leading)).any():
        tied = np.flatnonzero(np.isin(leading, leading[unsettled]))
        order[tied] = order[tied][
            np.lexsort([column[order[tied]] for column in columns[::-1]])
        ]
        fresh = run_start_mask(*(column[order] for column in columns))
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(fresh) - 1
    return order[fresh], place


def merge_ranges(
    owner: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join the ranges of one owner that overlap or touch. Starts and ends ascend per owner."""
    opens = run_start_mask(owner)
    opens[1:] |= start[1:] > end[:-1]
    return owner[opens], start[opens], end[np.roll(opens, -1)]


def flatten_to_bytes(texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, none of them null, end to end, and the offsets between them."""
    texts = _to_contiguous_array(texts, pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: ArrowColumn) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts end to end, and the offsets between the texts."""
    parts = pc.ascii_split_whitespace(_to_contiguous_array(texts, pa.large_string()))
    filled = pc.binary_length(parts.values).to_numpy() > 0
    return (
        parts.values.filter(filled),
        counts_to_offsets(filled)[parts.offsets.to_numpy()],
    )


def hash_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The two halves of every word's 128-bit hash. Each distinct word is hashed once."""
    coded = words.dictionary_encode()
    vocabulary = coded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    halves = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, vocabulary)), np.uint64)
    codes = coded.indices.to_numpy()
    return halves[0::2].take(codes), halves[1::2].take(codes)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values, so that sums of them do not cancel."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def rolling_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Fold every ``width`` consecutive values, by joining windows that double in width."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """An order-sensitive hash of every ``width`` consecutive hashes."""
    return rolling_reduce(hashes, width, lambda left, right: mix64(mix64(left) + right))


def to_matrix(vectors: ArrowColumn, dtype: type) -> np.ndarray:
    """Vectors as the rows of a matrix. Shorter ones are filled up with zeros."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as an Arrow column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
