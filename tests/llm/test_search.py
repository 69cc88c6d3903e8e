import math
import random

import pytest

from countyscope.llm.search import top_k_search
from tests.llm.corpus import make_df, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan


def brute_force_search(
    queries: list, candidates: list, k: int, skip_own: bool = True
) -> list[tuple]:
    def filter_valid(rows: list) -> list:
        non_null = [(n, tuple(v)) for n, v in rows if n is not None and v is not None]
        return [
            (n, v)
            for n, v in non_null
            if all(x is not None and math.isfinite(x) for x in v)
        ]

    results = []
    for query_id, query_vector in set(filter_valid(queries)):
        ranked = sorted(
            (
                -max(
                    min(sum(a * b for a, b in zip(query_vector, vector)), 2**63 - 1),
                    1 - 2**63,
                ),
                n,
            )
            for n, vector in filter_valid(candidates)
            if n != query_id or not skip_own
        )
        results += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(ranked[:k], 1)
        ]
    return results


@pytest.mark.parametrize("scale", [1, 10_001, 2**28 + 1, 2**31 + 1])
def test_integer_search_is_exact_with_ties_tiling_and_multilevel_merge(spark, scale):
    rng = random.Random(5)
    rows = [
        (n, [scale * rng.randint(-2, 2) for _ in range(3)]) for n in range(-20, 130)
    ]
    rows += [(n, [scale] * 3) for n in range(200, 270)] + rows[:10]
    rows += [
        (None, [9, 9, 9]),
        (300, None),
        (305, [1, None, 1]),
        (310, []),
        (315, [1, 2, 3, 4]),
    ]
    vectors_df = with_conflicting_columns(
        make_df(spark, rows, "vec_id long, embedding array<long>")
    )
    result_df = top_k_search(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, k=4, block_values=96, fan_in=3
    )
    queries = [row for row in rows if (row[0] or 0) % 5 == 0]
    assert_same_rows(result_df, brute_force_search(queries, rows, 4))
    assert "Join" not in get_physical_plan(
        result_df
    ) and "Broadcast" not in get_physical_plan(result_df)


def test_float_search_with_fewer_than_k_candidates(spark):
    rows = [
        (1, [0.5, 1.0]),
        (2, [-1.0, 0.25]),
        (3, [math.nan, 1.0]),
        (4, [-math.inf, 0.0]),
    ]
    vectors_df = make_df(spark, rows, "vec_id long, embedding array<float>")
    result_df = top_k_search(vectors_df, vectors_df, skip_own=False)
    assert_same_rows(result_df, brute_force_search(rows, rows, 5, skip_own=False))
    assert top_k_search(vectors_df, vectors_df.limit(0)).collect() == []
    assert top_k_search(vectors_df.limit(0), vectors_df).collect() == []
