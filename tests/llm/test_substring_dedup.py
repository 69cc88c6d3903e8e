import math

import numpy as np
import pytest

from countyscope.llm import substring_dedup
from countyscope.llm.arrays import distinct
from countyscope.llm.queries import read_corpus
from countyscope.llm.substring_dedup import remove_duplicate_passages
from tests.llm.corpus import (
    make_documents_df,
    make_repetitive_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan

RESULT_COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")


def brute_force_dedup(rows: list[tuple], window: int) -> list[tuple]:
    texts = [
        (math.inf if n is None else n, tuple((text or "").encode().split()))
        for n, text in rows
    ]
    min_rank = {}
    for rank, text in sorted(texts):
        for i in range(len(text) - window + 1):
            min_rank.setdefault(text[i : i + window], rank)
    result = []
    for (doc_id, _), (rank, text) in zip(rows, texts):
        starts = [
            i
            for i in range(len(text) - window + 1)
            if min_rank[text[i : i + window]] < rank
        ]
        removed = {i + offset for i in starts for offset in range(window)}
        kept_text = b" ".join(word for i, word in enumerate(text) if i not in removed)
        result.append((doc_id, len(text), len(removed), kept_text.decode()))
    return result


@pytest.mark.parametrize(
    "window, shard_bytes", [(50, 10**7), (50, 8_000), (7, 30_000), (1, 50_000)]
)
def test_dedup_matches_brute_force_across_shard_sizes(spark, window, shard_bytes):
    rows = make_repetitive_documents(window)
    documents = with_conflicting_columns(make_documents_df(spark, rows))
    result = remove_duplicate_passages(documents, window, shard_bytes)
    assert_same_rows(result.select(*RESULT_COLUMNS), brute_force_dedup(rows, window))


def test_removes_only_full_window_matches_at_any_block_offset(spark):
    words = [f"w{n}" for n in range(4000)]
    rows = [(0, " ".join(words))]
    rows += [
        (n, " ".join(["new", *words[51 * n :][: 49 + n % 2], "end"]))
        for n in range(1, 60)
    ]
    result = remove_duplicate_passages(
        make_documents_df(spark, rows), shard_bytes=5_000
    )
    assert_same_rows(
        result.select("doc_id", "n_removed"), [(n, n % 2 * 50) for n in range(60)]
    )


def test_distinct_compares_both_fingerprint_halves():
    representatives, inverse = distinct(
        np.array([5, 5, 1, 5, 5]), np.array([2, 1, 9, 2, 1])
    )
    assert len(representatives) == 3 and inverse.tolist() == [2, 1, 0, 2, 1]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_removes_nothing_when_corpus_has_no_full_window(spark, rows):
    result = remove_duplicate_passages(make_documents_df(spark, rows))
    assert_same_rows(result.select(*RESULT_COLUMNS), brute_force_dedup(rows, 50))


def test_corpus_lookup_shuffles_texts_once(spark, small_dir, monkeypatch):
    plans = []
    original_consult_corpus = substring_dedup.consult_corpus

    def consult_corpus_spy(*args):
        (result := original_consult_corpus(*args)).collect()
        plans.append(get_physical_plan(result).partition("Initial Plan")[0])
        return result

    monkeypatch.setattr(substring_dedup, "consult_corpus", consult_corpus_spy)
    remove_duplicate_passages(read_corpus(spark, small_dir), shard_bytes=20_000)
    # Expect one shuffle each for texts, entries and lookup results; the text exchange is reused.
    assert {
        (plan.count("- Exchange"), plan.count("ReusedExchange")) for plan in plans
    } == {(3, 1)}
