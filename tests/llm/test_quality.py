import random

import numpy as np
import pytest

from countyscope.llm.byte_network import (
    CHUNK_BYTES,
    FILTER_BYTES,
    ByteNetwork,
    chunk_layout,
)
from countyscope.llm.quality import fit_quality_network, with_quality_score
from tests.llm.corpus import make_documents_df, make_df, with_conflicting_columns, words
from tests.support import get_physical_plan

LABELS_SCHEMA = "doc_id long, quality int"


def generate_text(rng: random.Random, is_good: bool, num_words: int = 80) -> str:
    return (" " if is_good else "#! ").join(words(rng, num_words))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(11)
    rows = [(n, generate_text(rng, n % 3 > 0)) for n in range(90)] + [
        (None, "x"),
        (90, None),
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(90)] + [
        (None, 0),
        (1, None),
        (2, 7),
        (999, 1),
    ]
    return with_conflicting_columns(make_documents_df(spark, rows * 2)), make_df(
        spark, labels * 2, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def network(labelled) -> ByteNetwork:
    return fit_quality_network(*labelled, sample_texts=60, steps=80)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {
        name: weights.shape
        for name, weights in vars(ByteNetwork.untrained(rng)).items()
    }
    network = ByteNetwork(
        **{name: rng.normal(0, 0.2, shape) for name, shape in shapes.items()}
    )
    chunks = rng.integers(256, size=(3, CHUNK_BYTES))
    labels = np.array([1, 0, 1])

    def compute_loss() -> float:
        probabilities = network.probabilities(
            chunks.ravel(), np.arange(4) * CHUNK_BYTES
        )
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in network.gradients(chunks, labels).items():
        loss_before = compute_loss()
        delta = rng.normal(0, 1e-7, gradient.shape)
        getattr(network, name)[:] += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_chunks_cover_every_filter_window():
    for length in (0, 1, CHUNK_BYTES, CHUNK_BYTES + 1, 1000, 54_321):
        _, starts = chunk_layout(np.array([0, length]))
        assert starts[0] == 0 and starts[-1] + CHUNK_BYTES >= length
        assert (np.diff(starts) <= CHUNK_BYTES - FILTER_BYTES).all()


def test_scores_unseen_and_edge_case_documents_from_full_text(spark, network):
    rng = random.Random(12)
    good, bad = (generate_text(rng, is_good) for is_good in (True, False))
    rows = [
        (1, good),
        (1, good),
        (2, bad),
        (3, good + bad * 2000),
        (4, bad + good * 2000),
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, [*rows, (5, ""), (None, None)])
    )
    scored_df = with_quality_score(documents_df, network)
    scores = dict(scored_df.select("doc_id", "score").collect())
    assert min(scores[1], scores[4]) > 0.9 and max(scores[2], scores[3]) < 0.1
    assert 0 <= scores[5] == scores[None] <= 1
    assert scored_df.count() == 7 and scored_df.columns == documents_df.columns
    assert (
        get_physical_plan(scored_df.filter("score > 0.5")).count("ArrowEvalPython") == 1
    )


def test_training_is_independent_of_partitioning(labelled, network):
    retrained = fit_quality_network(
        *(df.coalesce(1) for df in labelled), sample_texts=60, steps=80
    )
    assert np.array_equal(retrained.filters, network.filters)


def test_defaults_to_high_quality_without_labels(spark):
    network = fit_quality_network(
        make_documents_df(spark, []), make_df(spark, [], LABELS_SCHEMA)
    )
    scored_df = with_quality_score(make_documents_df(spark, [(1, "any")]), network)
    assert scored_df.first().score == pytest.approx(0.88, abs=0.001)
    assert with_quality_score(make_documents_df(spark, []), network).collect() == []
