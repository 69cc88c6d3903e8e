import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from countyscope.llm.mixing import (
    assign_schedules_round_robin,
    schedule_documents,
    training_order,
)
from tests.llm.corpus import make_df, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan, session_settings

DOCUMENT_SCHEMA = "doc_id long, source string, text string"
SCHEDULES = {"B": [7, 5, 3], "a": [2], "é": [0, 0, 4], None: [7, 5, 3]}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(2)
    sources = rng.choices(list(SCHEDULES), [1, 3, 3, 6], k=400)
    base_rows = [
        (n, source, "word " * rng.randint(1, 30)) for n, source in enumerate(sources)
    ]
    edge_cases = [
        (None, "a", "one two"),
        (500, "a", None),
        (501, None, ""),
        (502, "B", "long " * 300),
    ]
    return base_rows + base_rows[:20] + edge_cases


@pytest.fixture(scope="module")
def documents(spark, rows):
    return with_conflicting_columns(make_df(spark, rows, DOCUMENT_SCHEMA))


@pytest.fixture(scope="module")
def schedules(documents):
    return assign_schedules_round_robin(documents, list(SCHEDULES.values())[:3])


@pytest.fixture(scope="module")
def planned(documents, schedules) -> list:
    return schedule_documents(documents, schedules).collect()


def test_schedules_are_assigned_round_robin_by_code_point_with_nulls_last(schedules):
    assert dict(schedules.collect()) == SCHEDULES


def test_excess_budget_of_capped_sources_is_redistributed(spark):
    sizes = {"a": 10, "b": 30, "c": 160, "unscheduled": 0}
    documents_df = make_df(
        spark, [(1, name, "w " * size) for name, size in sizes.items()], DOCUMENT_SCHEMA
    )
    weights = [
        ("a", [5.0]),
        ("b", [0.4, None, 0.4]),
        ("c", [-1.0, 0.2]),
        ("absent", [9.0]),
    ]
    schedules_df = make_df(spark, weights, "source string, weights array<double>")
    targets = dict(
        schedule_documents(documents_df, schedules_df)
        .select("source", "target")
        .collect()
    )
    assert targets == pytest.approx({"a": 20, "b": 60, "c": 220, "unscheduled": 0})


def test_source_totals_are_within_half_a_document_of_target(rows, planned):
    assert_same_rows([(row.doc_id, row.source, row.text) for row in planned], rows)
    assert all(row["size"] == len((row.text or "").split()) for row in planned)
    assert all(row.taken in (0, row["size"], 2 * row["size"]) for row in planned)
    targets = {row.source: row.target for row in planned}
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row["size"] for row in planned)
    )
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in planned if row.source == source) - target)
            <= 15
        )
    assert {row["lot"] for row in planned} == {"theirs"}


def test_cumulative_tokens_follow_integrated_schedule(planned):
    samples_by_source = defaultdict(list)
    for row in planned:
        samples_by_source[row.source, row.target] += [
            (position, row["size"]) for position in row.positions
        ]
    progress = np.linspace(0, 1, 200_001)
    for (source, target), samples in samples_by_source.items():
        knots = SCHEDULES[source]
        integral = np.cumsum(np.interp(progress, np.linspace(0, 1, len(knots)), knots))
        positions, sizes = np.array(sorted(samples)).T
        scheduled_tokens = np.interp(
            positions, progress, integral / integral[-1] * target
        )
        assert scheduled_tokens == pytest.approx(np.cumsum(sizes) - sizes / 2, abs=0.1)


def test_training_order_is_by_position_on_any_partitioning(
    spark, documents, schedules, planned
):
    with session_settings(spark, {"spark.countyscope.broadcastBytes": 0}):
        ordered_df = training_order(documents.repartition(5, "doc_id"), schedules)
        doc_ids = [row.doc_id for row in ordered_df.collect()]
    by_position = sorted(
        (pos, n) for n, row in enumerate(planned) for pos in row.positions
    )
    assert doc_ids == [planned[n].doc_id for _, n in by_position]
    assert Counter(doc_ids)[502] == 2 and ordered_df.columns == documents.columns
    assert not any(
        name in get_physical_plan(ordered_df) for name in ("Python", "Pandas", "Arrow")
    )


def test_heavily_duplicated_row_is_spread_evenly_across_curriculum(spark):
    rows = [(None, "a", "same words")] * 1_500 + [
        (n, "a", "own words") for n in range(3_000)
    ]
    documents_df = with_conflicting_columns(make_df(spark, rows, DOCUMENT_SCHEMA))
    constant_schedule_df = assign_schedules_round_robin(documents_df, [[1]])
    doc_ids, repartitioned_ids = (
        [
            row.doc_id
            for row in training_order(df, constant_schedule_df, budget=1)
            .select("doc_id")
            .collect()
        ]
        for df in (documents_df, documents_df.repartition(5))
    )
    assert doc_ids == repartitioned_ids and Counter(doc_ids) == Counter(
        row[0] for row in rows
    )
    assert all(
        400 < doc_ids[start : start + 1_500].count(None) < 600
        for start in (0, 1_500, 3_000)
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_df(spark, [], DOCUMENT_SCHEMA)
    assert (
        training_order(
            empty_df, assign_schedules_round_robin(empty_df, [[1]])
        ).collect()
        == []
    )
