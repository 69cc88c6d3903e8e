import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from countyscope.llm.bwt import build_index, file_pair
from countyscope.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import (
    make_documents_df,
    make_repetitive_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

RESULT = ("doc_id", "n_bytes", "n_removed", "size(spans)", "kept_bytes", "kept_text")


def word_ngram_slices(text: bytes, n: int | None) -> list[slice]:
    tokens = list(re.finditer(rb"\S+", text))
    return (
        [slice(a.start(), b.end()) for a, b in zip(tokens, tokens[n - 1 :])]
        if n
        else []
    )


def brute_force(
    rows: list[tuple], length: int, words: int | None = None
) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    substring_counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    ngram_counts = Counter(
        text[span] for text in texts for span in word_ngram_slices(text, words)
    )
    result = []
    for (doc_id, _), text in zip(rows, texts):
        mask = bytearray(b"k" * len(text))
        for i in range(len(text) - length + 1):
            if substring_counts[text[i : i + length]] > 1:
                mask[i : i + length] = b"x" * length
        for span in word_ngram_slices(text, words):
            if ngram_counts[text[span]] > 1:
                mask[span] = b"x" * len(text[span])
        chunks = [
            text[match.start() : match.end()] for match in re.finditer(b"k+", mask)
        ]
        decoded = "".join(chunk.decode(errors="ignore") for chunk in chunks)
        span_count = len(re.findall(b"x+", mask))
        result.append(
            (doc_id, len(text), mask.count(b"x"), span_count, b"".join(chunks), decoded)
        )
    return result


@pytest.mark.parametrize("alphabet, longest", [(1, 9), (2, 12), (3, 300), (700, 200)])
def test_bwt_index_matches_naive_suffix_sort(tmp_path, alphabet, longest):
    rng = random.Random(alphabet)
    for trial in range(25):
        sizes = [rng.randint(0, longest) for _ in range(rng.randint(1, 7))]
        strings = [[rng.randint(1, alphabet) for _ in range(size)] for size in sizes]
        with file_pair(str(tmp_path) if trial % 2 else None) as files:
            index = build_index(
                [np.array(string, np.int64) for string in strings], files
            )
        suffixes = sorted(
            (s[i:], n, i) for n, s in enumerate(strings) for i in range(len(s) + 1)
        )
        assert list(zip(index.string, index.start)) == [
            (n, offset) for _, n, offset in suffixes
        ]
        assert list(index.preceding) == [
            ([0] + strings[n])[offset] for _, n, offset in suffixes
        ]
        lcp = [
            len(os.path.commonprefix([a[0], b[0]]))
            for a, b in zip(suffixes, suffixes[1:])
        ]
        assert list(index.common) == [0, *lcp]
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "length, max_pieces, shard_bytes",
    [(400, 1024, 40_000), (400, 20, 90_000), (30, 200, 60_000)],
)
def test_dedup_matches_brute_force_across_partitionings(
    spark, length, max_pieces, shard_bytes
):
    rows = make_repetitive_documents(length + max_pieces)
    documents = with_conflicting_columns(make_documents_df(spark, rows))
    result = remove_repeated_bytes(documents, length, max_pieces, shard_bytes)
    assert_same_rows(result.selectExpr(*RESULT), brute_force(rows, length))
    assert set(result.columns) == set(documents.columns)


@pytest.mark.parametrize("length, words", [(300, 51), (400, 6)])
def test_word_ngram_dedup_matches_brute_force(spark, length, words):
    # Synthetic cases: repeated short words, and two 40-word passages that overlap in a third text.
    numbers = list(map(str, range(70)))
    extra = [["a"] * 52, ["b"] * 51, numbers, numbers[:40], numbers[30:]]
    rows = make_repetitive_documents(words) + [
        (2000 + n, " ".join(t)) for n, t in enumerate(extra)
    ]
    documents = with_conflicting_columns(make_documents_df(spark, rows))
    result = remove_repeated_bytes(documents, length, shard_bytes=4_000, words=words)
    expected = brute_force(rows, length, words)
    assert expected != brute_force(rows, length)
    assert_same_rows(result.selectExpr(*RESULT), expected)


def test_matches_can_overlap_but_do_not_cross_documents_or_leave_partial_characters(
    spark,
):
    rows = [
        (1, "xaaaaay"),
        (2, "12"),
        (3, "34"),
        (4, "1234"),
        (5, "pqré!"),
        (6, "pqrè?"),
    ]
    result = remove_repeated_bytes(make_documents_df(spark, rows).coalesce(1), length=4)
    assert_same_rows(
        result.filter("n_removed > 0").select("doc_id", "kept_bytes", "kept_text"),
        [(1, b"xy", "xy"), (5, b"\xa9!", "!"), (6, b"\xa8?", "?")],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(make_documents_df(spark, [])).collect() == []
