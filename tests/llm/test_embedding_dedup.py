import math

import numpy as np
import pytest

from countyscope.llm.embedding_dedup import (
    SignQuantizer,
    find_embedding_duplicates,
    error_bounds,
    cosine_estimators,
    l2_normalize_rows,
)
from tests.llm.corpus import make_df, min_id_per_component, with_conflicting_columns
from tests.support import assert_same_rows

VECTOR_SCHEMA = "vec_id long, label int, embedding array<double>"


def brute_force(rows: list[tuple], threshold: float) -> list[tuple]:
    unit_vectors = l2_normalize_rows(np.array([vector for _, _, vector in rows]))
    labels = np.array([label for _, label, _ in rows])
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
        labels[:, None] == labels
    )
    roots = min_id_per_component([row[0] for row in rows], np.argwhere(adjacency))
    degrees = (adjacency.sum(axis=1) - 1).tolist()
    return [
        (row[0], degree, root, row[0] == root)
        for row, degree, root in zip(rows, degrees, roots)
    ]


def make_clustered_vectors(num_singletons: int) -> list[tuple]:
    """Generate singletons, a cluster straddling the threshold, a chain and exact duplicates."""
    rng = np.random.default_rng(6)
    cluster = rng.normal(size=24) + 0.27 * rng.normal(size=(60, 24))
    angles = 0.3 * np.arange(12)
    chain = np.pad(
        np.stack([np.cos(angles), np.sin(angles)], axis=1), ((0, 0), (0, 22))
    )
    vectors = np.vstack(
        [
            rng.normal(size=(num_singletons, 24)),
            cluster,
            chain,
            np.tile(cluster[0], (90, 1)),
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    return [(n, int(n % 7 == 0), vector.tolist()) for n, vector in zip(ids, vectors)]


def test_cosine_estimates_are_unbiased_and_within_error_bounds():
    vector = np.eye(40)[:1]
    query = np.pad([[0.93, math.sqrt(1 - 0.93**2)]], ((0, 0), (0, 38)))
    errors, bounds = [], []
    for quantizer in map(SignQuantizer, range(600)):
        codes, factors = quantizer.encode(vector)
        errors.append(
            (quantizer.rotate(query) @ cosine_estimators(codes, factors).T).item()
            - 0.93
        )
        bounds.append(error_bounds(factors, 64, 0.93, 0.05).item())
    assert abs(np.mean(errors)) < 0.005
    assert 0 < np.mean(np.array(errors) < -np.array(bounds)) < 0.05


@pytest.mark.parametrize("loners, block_rows", [(100, 4096), (100, 40), (900, 6)])
def test_single_tile_multi_tile_and_banded_results_match_brute_force(
    spark, loners, block_rows
):
    rows = make_clustered_vectors(loners)
    result_df = find_embedding_duplicates(
        make_df(spark, rows, VECTOR_SCHEMA), block_rows=block_rows
    )
    assert_same_rows(result_df, brute_force(rows, 0.93))


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [(n, 1, vector) for n, vector in enumerate(invalid_vectors * 2, start=10)]
    rows += [(30, None, [1.0, 1.0]), (31, None, [1.0, 1.0]), (32, 1, [1.0, 1.0, 0.0])]
    duplicates = [
        (2, 1, [1.0, 1.0]),
        (2, 1, [1.0, 1.0]),
        (None, 1, [3.0, 3.0]),
        (4, 1, [1e300, 1e300]),
    ]
    result_df = find_embedding_duplicates(
        with_conflicting_columns(make_df(spark, rows + duplicates, VECTOR_SCHEMA))
    )
    expected = [(n, 0, n, True) for n, _, _ in rows] + [
        (n, 3, 2, n == 2) for n, _, _ in duplicates
    ]
    assert_same_rows(result_df, expected)


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(make_df(spark, [], VECTOR_SCHEMA)).collect() == []
