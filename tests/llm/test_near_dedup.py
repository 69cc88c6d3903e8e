import itertools
import math
import random

import numpy as np
import pytest

from countyscope.llm.near_dedup import (
    OrderMinHash,
    has_common_subsequence,
    required_band_count,
    order_minhash_sketches,
)
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    make_repetitive_documents,
    min_id_per_component,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows


def lcs_length(left: list, right: list) -> int:
    current = [0] * (len(right) + 1)
    for item in left:
        previous, current = current, [0]
        for j, candidate in enumerate(right):
            current.append(
                max(current[-1], previous[j + 1], previous[j] + (item == candidate))
            )
    return current[-1]


def brute_force(rows: list[tuple]) -> list:
    texts = [(text or "").lower().encode().split() for _, text in rows]
    shingles = [
        [tuple(text[i : i + 5]) for i in range(max(len(text) - 4, 1))] for text in texts
    ]
    shingle_sets = list(map(set, shingles))

    def is_similar(i: int, j: int) -> bool:
        min_lcs_length = (len(shingles[i]) + len(shingles[j])) * 4 / 9
        passes_jaccard = (
            len(shingle_sets[i] & shingle_sets[j])
            >= (len(shingle_sets[i]) + len(shingle_sets[j])) * 4 / 9
        )
        return passes_jaccard and lcs_length(shingles[i], shingles[j]) >= min_lcs_length

    pairs = [
        pair
        for pair in itertools.combinations(range(len(rows)), 2)
        if is_similar(*pair)
    ]
    return min_id_per_component([doc_id for doc_id, _ in rows], pairs)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(8)
    original = words(rng, 120)
    duplicate = words(rng, 30)
    texts = [
        apply_random_edits(rng, original, rng.randint(1, 6)) for _ in range(70)
    ] + [duplicate] * 40
    texts += [words(rng, 10) + ["buy", "now"] * 100 for _ in range(3)]
    return make_repetitive_documents(8) + [
        (2000 + n, " ".join(text)) for n, text in enumerate(texts)
    ]


def test_banded_alignment_is_exact():
    rng = random.Random(9)
    for _ in range(150):
        left, right = (rng.choices(range(4), k=rng.randint(1, 130)) for _ in range(2))
        expected_length = lcs_length(left, right)
        assert has_common_subsequence(np.array(left), np.array(right), expected_length)
        assert not has_common_subsequence(
            np.array(left), np.array(right), expected_length + 1
        )


def test_sketches_are_sensitive_to_order_and_repetition():
    shingles = np.random.default_rng(1).integers(2**64, size=300, dtype=np.uint64)
    variants = [shingles, shingles[:240], shingles[::-1], np.tile(shingles, 3)]
    baseline, *sketches = order_minhash_sketches(variants, bands=2000, band_shingles=4)
    collision_rates = [(baseline == sketch).mean() for sketch in sketches]
    assert collision_rates == pytest.approx([0.8**4, 0, 3**-4], abs=0.035)


def test_false_negative_bound_holds_for_all_text_lengths():
    for total in range(5, 2_000):
        collision_prob = math.comb(math.ceil(total * 4 / 5), 4) / math.comb(total, 4)
        assert (1 - collision_prob) ** required_band_count(total, 0.8, 20, 4) <= (
            1 - 0.8**4
        ) ** 20


def test_finds_short_pairs_exactly_at_threshold(spark):
    # Each eight-word text has a copy with a ninth word appended, so they share 4 of 5 shingles.
    rows = [
        (n, " ".join(f"w{n // 2}x{i}" for i in range(8 + n % 2))) for n in range(2_000)
    ]
    result_df = OrderMinHash().classes(make_documents_df(spark, rows))
    assert_same_rows(result_df, [(n, n - n % 2, n % 2 == 0) for n, _ in rows])


@pytest.mark.parametrize("block_shingles", [1 << 18, 6_000])
def test_clusters_match_brute_force_with_and_without_tiling(
    spark, rows, block_shingles
):
    documents_df = with_conflicting_columns(make_documents_df(spark, rows))
    result_df = OrderMinHash(block_shingles=block_shingles).classes(documents_df)
    expected = [
        (n, min_id, n == min_id) for (n, _), min_id in zip(rows, brute_force(rows))
    ]
    assert_same_rows(result_df, expected)


def test_keeps_one_row_per_cluster_and_compares_full_text(spark):
    rng = random.Random(10)
    original = words(rng, 40_000)
    prefix = original[:20_000]
    suffix = original[20_000:]
    expected = [(1, original), (2, prefix + words(rng, 20_000)), (3, suffix + prefix)]
    expected = [(n, " ".join(text)) for n, text in expected]
    expected += [(4, "a b"), (4, "c"), (None, "d"), (5, None)]
    reordered = (
        original[:100] + original[400:9000] + original[100:400] + original[9000:]
    )
    duplicates = [(6, " ".join(apply_random_edits(rng, reordered, 200)))]
    duplicates += [(4, "a b"), (None, "A\tB"), (None, "d"), (7, "")]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, expected + duplicates)
    )
    deduplicated_df = OrderMinHash().drop_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert OrderMinHash().classes(make_documents_df(spark, [])).collect() == []
