"""Column-wise construction of a string collection's Burrows-Wheeler transform (BWT) and LCP array.

Implements the method of Bauer, Cox, Rosone and Sciortino (2012). All strings are processed together
from right to left. Each iteration inserts one more suffix of every string: it sequentially reads
the partial BWT and longest common prefix (LCP) array from one file and writes the extended arrays
to another.
"""

import io
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from typing import BinaryIO

import numpy as np

from countyscope.llm.arrays import counts_to_offsets

END_SYMBOL = 0


@dataclass(frozen=True)
class SuffixIndex:
    """The sorted suffixes of a collection, empty ones first, with ties broken by string index."""

    preceding: np.ndarray
    """The BWT: the symbol before each suffix, or ``END_SYMBOL`` if the suffix is a whole string."""
    common: np.ndarray
    """The LCP array: the length of the prefix that each suffix shares with the previous one."""
    string: np.ndarray
    start: np.ndarray

    def longest_matches(self) -> np.ndarray:
        """Return each suffix's maximum LCP with any other; only its neighbours need checking."""
        return np.maximum(self.common, np.append(self.common[1:], 0))


@contextmanager
def file_pair(folder: str | None) -> Iterator[tuple[BinaryIO, BinaryIO]]:
    """Yield two anonymous temp files in ``folder``, freed on close, or buffers if it is None."""
    if folder is None:
        yield io.BytesIO(), io.BytesIO()
        return
    paths = [Path(folder, f"suffixes-{uuid.uuid4().hex}") for _ in range(2)]
    with paths[0].open("x+b") as first_file, paths[1].open("x+b") as second_file:
        for path in paths:
            path.unlink()
        yield first_file, second_file


def _write_columns(file: BinaryIO, *columns: np.ndarray) -> None:
    file.seek(0)
    for column in columns:
        file.write(column.data)


def _read(file: BinaryIO, num_rows: int, *dtypes: np.dtype) -> list[np.ndarray]:
    file.seek(0)
    return [
        np.frombuffer(file.read(num_rows * dtype.itemsize), dtype) for dtype in dtypes
    ]


def _sort_and_rank(bwt: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices stably sorted by symbol, and the rank of each row in that order."""
    order = np.argsort(bwt, kind="stable")
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order), dtype=np.int32)
    return order, rank


def _extend_common_prefixes(
    bwt: np.ndarray, lcp: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the LCP of each pair of suffixes after prepending their BWT symbols."""
    is_match = (left_rows < right_rows) & (bwt[left_rows] == bwt[right_rows])
    bounds = (
        np.stack([left_rows[is_match], right_rows[is_match]], axis=1)[::-1].ravel() + 1
    )
    extended_lcp = np.zeros(len(left_rows), lcp.dtype)
    extended_lcp[is_match] = np.minimum.reduceat(lcp, bounds)[-2::-2] + 1
    return extended_lcp


def build_index(
    strings: Sequence[np.ndarray], files: tuple[BinaryIO, BinaryIO]
) -> SuffixIndex:
    """Build a suffix index over strings of positive symbols in O(total length * max length)."""
    count = len(strings)
    lengths = np.array([len(string) for string in strings])
    ends = counts_to_offsets(lengths + 1)[1:] - 1
    delimited = np.insert(
        np.concatenate(strings), counts_to_offsets(lengths)[:-1], END_SYMBOL
    )
    alphabet, symbols = np.unique(delimited, return_inverse=True)
    dtypes = np.min_scalar_type(len(alphabet) - 1), np.min_scalar_type(lengths.max())
    symbols = symbols.astype(dtypes[0])

    # Both arrays have one padding row, so that the last suffix has a successor to update.
    current_file, next_file = files
    active_ids, rows, size = np.arange(count), np.arange(count), count
    _write_columns(
        current_file,
        np.append(symbols[ends], symbols[:1]),
        np.zeros(count + 1, dtypes[1]),
    )
    for suffix_length in range(1, lengths.max() + 1):
        bwt, lcp = _read(current_file, size + 1, *dtypes)
        is_active = lengths[active_ids] >= suffix_length
        active_ids = active_ids[is_active]
        rows = rows[is_active]
        order, rank = _sort_and_rank(bwt[:-1])
        ranks = rank[rows]
        predecessor_lcp = _extend_common_prefixes(bwt, lcp, order[ranks - 1], rows)
        successor_lcp = _extend_common_prefixes(
            bwt, lcp, rows, order[(ranks + 1) % size]
        )

        # Exhausted strings have the lowest ranks, and empty suffixes occupy the first rows.
        rows, size = ranks + len(active_ids), size + len(active_ids)
        is_existing = np.ones(size + 1, bool)
        is_existing[rows] = False
        new_bwt, new_lcp = (np.empty(size + 1, dtype) for dtype in dtypes)
        new_bwt[is_existing], new_bwt[rows] = (
            bwt,
            symbols[ends[active_ids] - suffix_length],
        )
        new_lcp[is_existing], new_lcp[rows + 1], new_lcp[rows] = (
            lcp,
            successor_lcp,
            predecessor_lcp,
        )
        _write_columns(next_file, new_bwt, new_lcp)
        current_file, next_file = next_file, current_file
        row_order = np.argsort(rows)
        active_ids = active_ids[row_order]
        rows = rows[row_order]

    bwt, lcp = (column[:-1] for column in _read(current_file, size + 1, *dtypes))
    return SuffixIndex(alphabet[bwt], lcp, *_recover_suffix_array(bwt, lengths))


def _recover_suffix_array(
    bwt: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Recover each suffix's string index and start offset by LF-mapping from the string ends."""
    lf_mapping = _sort_and_rank(bwt)[1]
    string_ids, starts = np.empty((2, len(bwt)), np.int64)
    active_ids = rows = np.arange(len(lengths))
    for suffix_length in range(lengths.max() + 1):
        string_ids[rows], starts[rows] = active_ids, lengths[active_ids] - suffix_length
        is_active = lengths[active_ids] > suffix_length
        active_ids = active_ids[is_active]
        rows = lf_mapping[rows[is_active]]
    return string_ids, starts
