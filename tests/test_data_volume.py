"""Shuffle volume, sorting and task skew of the jobs, measured on synthetic data."""

import json
import random
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyscope.analyses import approximate, distributions, geography
from countyscope.domain import ALL_MEASURES
from countyscope.operators import dealing, joins, packing
from countyscope.operators.levels import with_group_tiles
from countyscope.operators.packing import LabelEncoder
from countyscope.plans import history, incremental
from countyscope.quality.audits import run_quarantine_estimates
from countyscope.quality.consistency import run_check_fact_consistency
from countyscope.sources.tables import create_small_dataframe, read_table
from tests.made_up import (
    EDGE_CASE_STRINGS,
    make_estimate,
    generate_dirty_tables,
    write_tables,
)
from tests.support import assert_same_rows, run_spec, session_settings

COUNTIES = [f"48{number:09d}" for number in range(1, 61)]
ESTIMATE_COUNT = len(COUNTIES) * len(ALL_MEASURES)
LABEL_BYTES = 4_000


@pytest.fixture(scope="module")
def wordy_dir(tmp_path_factory) -> str:
    """Write a ring of counties with 20 neighbours each and very long labels for all measures."""
    rng = random.Random(3)
    labels = {
        measure: rng.randbytes(LABEL_BYTES // 2).hex() for measure in ALL_MEASURES
    }
    county_measures = [(key, measure) for key in COUNTIES for measure in ALL_MEASURES]
    estimates = [
        make_estimate(
            row_id, key, rng.randrange(3), measureid=measure, measure=labels[measure]
        )
        for row_id, (key, measure) in enumerate(county_measures)
    ]
    adjacency = [
        dict(
            pair_id=10 * index + step,
            county_fips=key,
            neighbour_fips=COUNTIES[index - step],
        )
        for index, key in enumerate(COUNTIES)
        for step in range(1, 11)
    ]
    dirty_tables = generate_dirty_tables(seed=7)
    return write_tables(
        tmp_path_factory.mktemp("wordy"),
        places_county=estimates,
        acs_county=[dict(fips=key, state="48", county=key[2:]) for key in COUNTIES],
        county_adjacency=adjacency,
        places_pages=dirty_tables["places_pages"],
        acs_responses=dirty_tables["acs_responses"],
    )


@dataclass
class ExecutionMetrics:
    shuffled_bytes: int
    shuffled_rows: int
    most_rows_dealt_to_a_task: int
    rows_sorted_before_a_shuffle: int


def parse_execution_metrics(events: list[dict]) -> ExecutionMetrics:
    """Aggregate event log metrics. Pre-shuffle sort counts come from partial WindowGroupLimits."""

    def find_partial_limit_ids(node: dict) -> list[int]:
        is_partial = (
            node["nodeName"] == "WindowGroupLimit" and "Partial" in node["simpleString"]
        )
        ids = [metric["accumulatorId"] for metric in node["metrics"] if is_partial]
        return ids + [
            acc_id
            for child in node["children"]
            for acc_id in find_partial_limit_ids(child)
        ]

    plans = (event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event)
    partial_limit_ids = {
        acc_id for plan in plans for acc_id in find_partial_limit_ids(plan)
    }
    tasks = [event for event in events if event.get("Task Metrics")]
    writes = [task["Task Metrics"]["Shuffle Write Metrics"] for task in tasks]
    reads = [task["Task Metrics"]["Shuffle Read Metrics"] for task in tasks]
    updates = (update for task in tasks for update in task["Task Info"]["Accumulables"])
    return ExecutionMetrics(
        sum(write["Shuffle Bytes Written"] for write in writes),
        sum(write["Shuffle Records Written"] for write in writes),
        max(read["Total Records Read"] for read in reads),
        sum(
            int(update["Update"])
            for update in updates
            if update["ID"] in partial_limit_ids
        ),
    )


@pytest.fixture
def effort_of(spark, wordy_dir, tmp_path) -> Callable[..., ExecutionMetrics]:
    """Return a function that fully executes a job and reads metrics from a dedicated event log."""
    jvm = spark.sparkContext._jvm
    context = spark.sparkContext._jsc.sc()

    def profile_job(job: Callable[..., DataFrame], **options) -> ExecutionMetrics:
        conf = context.getConf().set("spark.eventLog.compress", "false")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "job",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(tmp_path.as_uri()),
            conf.set("spark.eventLog.rolling.enabled", "false"),
        )
        listener.start()
        context.addSparkListener(listener)
        try:
            with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
                job(spark, wordy_dir, **options).write.format("noop").mode(
                    "overwrite"
                ).save()
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        metrics = parse_execution_metrics(
            list(map(json.loads, (tmp_path / "job").read_text().splitlines()))
        )
        assert metrics.shuffled_rows >= ESTIMATE_COUNT
        return metrics

    return profile_job


@pytest.fixture
def small_tasks(monkeypatch) -> None:
    """Lower the rows per task so the tables outgrow the session's three shuffle partitions."""
    monkeypatch.setattr(dealing, "TASK_ROWS", 60)


def assert_no_task_skew(metrics: ExecutionMetrics) -> None:
    assert metrics.most_rows_dealt_to_a_task < ESTIMATE_COUNT / 4


def assert_labels_not_shuffled(metrics: ExecutionMetrics) -> None:
    assert metrics.shuffled_bytes < ESTIMATE_COUNT * LABEL_BYTES / 4


def assert_no_sort_before_shuffle(metrics: ExecutionMetrics) -> None:
    assert metrics.rows_sorted_before_a_shuffle < ESTIMATE_COUNT / 2


@pytest.mark.parametrize("numbered", [0, 3, 256])
def test_encoded_and_unencoded_labels_round_trip(spark, monkeypatch, numbered):
    monkeypatch.setattr(packing, "NUMBERED_LABELS", numbered)
    rows = [
        (7, first, second)
        for first in EDGE_CASE_STRINGS
        for second in EDGE_CASE_STRINGS
    ] * 2
    df = create_small_dataframe(spark, rows, "figure int, one string, other string")
    encoder = LabelEncoder(
        df.filter("one IS DISTINCT FROM ' '"), ["one", "other", "absent"]
    )
    assert_same_rows(encoder.unpack(encoder.pack(df).repartition(3)), rows)


def test_quarantine_shuffles_each_row_once_without_labels(effort_of):
    metrics = effort_of(run_quarantine_estimates)
    assert_labels_not_shuffled(metrics)
    assert metrics.shuffled_rows < 1.5 * ESTIMATE_COUNT


def test_quarantine_matches_spec_with_skewed_keys(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(joins, "CROWDED_KEY_ROWS", 12)
    expected = run_spec("quarantine_estimates", odd_dir)
    assert_same_rows(run_quarantine_estimates(spark, odd_dir), expected)


@pytest.mark.parametrize("since", ["2025-10-01", "2025-12-01"])
def test_incremental_fact_refresh_does_not_shuffle_labels(effort_of, since):
    assert_labels_not_shuffled(
        effort_of(incremental.run_refresh_fact_incremental, since=since)
    )


def test_release_upsert_does_not_shuffle_labels(effort_of):
    assert_labels_not_shuffled(effort_of(incremental.run_upsert_new_release))


def test_county_gaps_do_not_shuffle_a_row_per_border_and_measure(effort_of):
    assert (
        effort_of(geography.run_neighbouring_county_gaps).shuffled_rows
        < 10 * ESTIMATE_COUNT
    )


def test_clustering_processes_each_border_once(effort_of):
    assert (
        effort_of(geography.run_geographic_clustering).shuffled_rows
        < 3.5 * ESTIMATE_COUNT
    )


def test_map_layer_does_not_sort_before_shuffle(effort_of):
    assert_no_sort_before_shuffle(effort_of(distributions.run_county_map_layer))


def test_consistency_checks_shuffle_estimates_once(effort_of):
    assert effort_of(run_check_fact_consistency).shuffled_rows < 1.5 * ESTIMATE_COUNT


def test_approx_percentiles_do_not_sort_before_shuffle(effort_of):
    assert_no_sort_before_shuffle(effort_of(approximate.run_approx_measure_percentiles))


def test_year_over_year_change_shuffles_once_without_presorting(effort_of):
    metrics = effort_of(history.run_year_over_year_change)
    assert_no_sort_before_shuffle(metrics)
    assert metrics.shuffled_rows < 1.5 * ESTIMATE_COUNT


def test_map_layer_shuffles_only_rows_at_class_boundaries(spark, effort_of):
    fact_df = spark.range(60_000).selectExpr(
        "string(id) AS county_fips",
        "'COPD' AS measure_id",
        "'Made Up' AS county_name",
        "'TX' AS state_abbr",
        "CAST(id % 100 AS decimal(6,2)) AS prevalence_pct",
        "0.0 AS national_pct_rank",
    )
    assert (
        effort_of(lambda *_: distributions.county_map_layer(fact_df)).shuffled_rows
        < 10_000
    )


@pytest.mark.parametrize("tiles", [1, 10])
def test_tiles_from_cut_points_equal_ntile(spark, tiles):
    rng = random.Random(5)
    specs = {
        "one": (1, 1),
        "few": (7, 3),
        "tied": (43, 1),
        "spread": (95, 999),
        None: (64, 5),
    }
    rows = [
        (
            group,
            Decimal(rng.randrange(cardinality)) if n % 9 < 8 else None,
            str(n) if n else None,
        )
        for group, (size, cardinality) in specs.items()
        for n in range(size)
    ]
    df = create_small_dataframe(
        spark, [*rows, ("void", None, "1")], "g string, v decimal(6,2), k string"
    )
    ntile = F.expr(
        f"nvl2(v, ntile({tiles}) OVER (PARTITION BY g, v IS NULL ORDER BY v, k), NULL)"
    )
    tiled_df = with_group_tiles(df, ["g"], "v", "k", tiles, "tile")
    assert_same_rows(tiled_df, df.withColumn("tile", ntile))


def test_consistency_checks_scale_task_count_without_extra_shuffle(
    effort_of, small_tasks
):
    metrics = effort_of(run_check_fact_consistency)
    assert_no_task_skew(metrics)
    assert metrics.shuffled_rows < 1.5 * ESTIMATE_COUNT


def test_approx_percentiles_scale_task_count_with_input_size(effort_of, monkeypatch):
    monkeypatch.setattr(dealing, "TASK_ROWS", ESTIMATE_COUNT // 12)
    assert_no_task_skew(effort_of(approximate.run_approx_measure_percentiles))


@pytest.fixture(params=[3, 200, 400])
def merging_session(spark, request) -> Iterator[None]:
    """Enable AQE partition coalescing with low, default and high shuffle partition counts."""
    settings = {
        "spark.sql.shuffle.partitions": str(request.param),
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)


def test_approx_percentiles_do_not_coalesce_to_one_task(
    effort_of, merging_session, monkeypatch
):
    monkeypatch.setattr(dealing, "TASK_ROWS", ESTIMATE_COUNT // 8)
    metrics = effort_of(approximate.run_approx_measure_percentiles)
    assert metrics.most_rows_dealt_to_a_task < ESTIMATE_COUNT / 3


def test_partition_count_depends_on_row_count_not_session_conf(
    spark, merging_session, monkeypatch
):
    def estimate_partitions(row_count: int) -> int | None:
        df = spark.range(0)
        monkeypatch.setattr(df, "count", lambda: row_count)
        return dealing.estimate_num_partitions(df)

    expected = {
        0: None,
        1_000: None,
        10_000_000: 20,
        300_000_000: 200,
        1_000_000_000: 250,
    }
    assert {
        row_count: estimate_partitions(row_count) for row_count in expected
    } == expected
