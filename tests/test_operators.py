"""Test distributed operators against single-partition windows and brute-force searches."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from countyscope.operators import joins, matrices, neighbours, ordering
from countyscope.operators.components import connected_components
from countyscope.operators.joins import join_lookup, join_within_tolerance
from countyscope.operators.latest import first_per_key, top_n_per_group
from countyscope.operators.levels import (
    summarize_tiles,
    with_descending_rank,
    with_percent_ranks,
)
from countyscope.settings import BROADCAST_BYTES_CONF
from countyscope.sources.tables import create_small_dataframe
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    session_settings,
    to_tuples,
)


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data: about half the rows share one group and about half share one value."""
    rng = random.Random(5)

    def make_row(key: int) -> tuple:
        value = rng.choice([None, Decimal(rng.randrange(-300, 300)) / 100, 1, 1])
        group = rng.choice(["hot", "hot", "cold", None]) if key else "alone"
        return key, group, value, rng.choice([None, rng.randrange(100)])

    schema = "key int, team string, value decimal(6,2), weight int"
    return create_small_dataframe(spark, map(make_row, range(403)), schema).repartition(
        4
    )


@pytest.fixture
def order(spark, monkeypatch):
    monkeypatch.setattr(ordering, "BLOCK_BITS", 4)
    return [F.desc_nulls_first("value"), F.asc("key")]


@pytest.mark.parametrize("groups", [[], ["team"]])
def test_positions_running_sums_tiles_and_moving_means(rows, order, groups):
    ranked_df = ordering.with_position(rows, order, groups, weight="weight")
    tiled_df = ranked_df.withColumn(
        "tile", ordering.tile(F.col("position"), F.col("group_rows"), 7)
    )
    group_window = Window.partitionBy(*groups)
    weight = F.coalesce("weight", F.lit(0))
    ordered_window = group_window.orderBy(*order)
    expected = rows.select(
        "*",
        F.row_number().over(ordered_window),
        F.count("*").over(group_window),
        F.sum(weight).over(ordered_window),
        F.sum(weight).over(group_window),
        F.ntile(7).over(ordered_window),
        F.round(F.avg("value").over(ordered_window.rowsBetween(-2, 2)), 2),
    )
    assert_same_rows(
        ordering.with_moving_mean(tiled_df, "value", "mean", 2, groups), expected
    )


@pytest.mark.parametrize("count", [1, 3, 6, 403])
def test_tiles_from_cut_points(rows, count):
    subset_df = rows.where(F.col("key") < count)
    tile_columns = {"by_value": "value", "by_weight": "weight"}
    windows = [
        Window.orderBy(F.asc_nulls_last(name), "key") for name in tile_columns.values()
    ]
    expected = subset_df.select("*", *map(F.ntile(4).over, windows))
    assert_same_rows(ordering.with_tiles(subset_df, tile_columns, "key", 4), expected)


def test_sort_spreads_repeated_rows_across_partitions(spark, order):
    counts_df = create_small_dataframe(
        spark, [(3, 1), (2, 16 * 20 + 5), (1, 16)], "key int, copies long"
    )
    result = ordering.sort_and_repeat_rows(counts_df, "copies", ["key"])
    actual = to_tuples(result.select("key", F.spark_partition_id()))
    assert [key for key, _ in actual] == [1] * 16 + [2] * 325 + [3]
    assert len({partition for key, partition in actual if key == 2}) == 3


def test_ranks_from_value_counts(rows):
    ranked_df = with_percent_ranks(rows, "value", {"overall": [], "in_team": ["team"]})
    windows = Window.partitionBy(), Window.partitionBy("team")
    percent_ranks = [
        F.percent_rank().over(w.orderBy(F.asc_nulls_last("value"))) for w in windows
    ]
    expected = rows.select(
        "*",
        *(F.round((100 * rank).cast("decimal(24,10)"), 1) for rank in percent_ranks),
        F.rank().over(windows[1].orderBy(F.desc_nulls_first("value"))),
    )
    assert_same_rows(
        with_descending_rank(ranked_df, "value", "place", ["team"]), expected
    )


def test_percent_rank_rounds_half_up(spark):
    ranked_df = with_percent_ranks(spark.range(81), "id", {"rank": []})
    assert ranked_df.where("id = 23").first()["rank"] == Decimal("28.8")


def test_tile_summaries_from_value_counts(rows):
    tile = F.ntile(10).over(
        Window.partitionBy("team").orderBy(F.asc_nulls_last("value"))
    )
    aggregates = (
        F.count("*"),
        F.min("value"),
        F.max("value"),
        F.round(F.avg("value"), 2),
    )
    expected = rows.withColumn("tile", tile).groupBy("team", "tile").agg(*aggregates)
    assert_same_rows(summarize_tiles(rows, ["team"], "value", 10), expected)


def test_top_n_uses_partial_group_limit_or_range_sort(spark, rows, order):
    assert "Partial" in get_physical_plan(first_per_key(rows, ["team"], order))
    group_limited_df = top_n_per_group(rows, ["team"], order, 20)
    with session_settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": 10}):
        range_sorted_df = top_n_per_group(rows, ["team"], order, 20)
    assert "Window" not in get_physical_plan(range_sorted_df)
    assert_same_rows(range_sorted_df, group_limited_df)


def test_lookup_over_size_limit_is_not_broadcast(spark, rows):
    lookup_df = rows.groupBy("team").agg(
        F.array_sort(F.collect_list("key")).alias("keys")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        broadcast_df = join_lookup(rows, lookup_df, ["team"])
        with session_settings(spark, {BROADCAST_BYTES_CONF: 2_000}):
            shuffled_df = join_lookup(rows, lookup_df, ["team"])
        assert "Broadcast" in get_physical_plan(
            broadcast_df
        ) and "Broadcast" not in get_physical_plan(shuffled_df)
        assert_same_rows(shuffled_df, broadcast_df)
    assert broadcast_df.where(F.array_contains("keys", F.col("key"))).count() == 403


@pytest.mark.parametrize("seconds", [0, 2.5, 3_600])
def test_time_range_join_bounds_are_inclusive(spark, seconds):
    # Cover the Unix epoch and the spring DST gap in the session time zone.
    starts = [
        datetime(1969, 12, 31, 23, 59, 55),
        *(datetime(2026, 3, 8, h, 30) for h in (2, 3)),
    ]
    times = [
        start + timedelta(seconds=step / 2) for start in starts for step in range(20)
    ]
    left, right = (
        create_small_dataframe(
            spark, [(1, time) for time in times], f"key int, {name} timestamp_ntz"
        )
        for name in "ab"
    )
    actual = join_within_tolerance(
        left, right, ["key"], ("a", "b"), timedelta(seconds=seconds)
    )
    expected = [
        (1, a, b) for a in times for b in times if abs(a - b).total_seconds() <= seconds
    ]
    assert_same_rows(actual, expected)


def test_correlations_across_multiple_blocks_match_pandas(spark, monkeypatch):
    monkeypatch.setattr(matrices, "BLOCK_ROWS", 20)
    rng = np.random.default_rng(1)
    wide = pd.DataFrame(rng.integers(-(10**6), 10**6, (60, 3)), columns=["b", "Z", "é"])
    wide = wide.assign(constant=7).mask(rng.random((60, 4)) < 0.3)
    long_rows = [
        (entity, name, int(value)) for (entity, name), value in wide.stack().items()
    ]
    df = create_small_dataframe(
        spark, [*long_rows, (1, "rare", 1)], "entity int, name string, value long"
    )
    expected = [
        (
            a,
            b,
            len(wide[[a, b]].dropna()),
            None if "constant" in (a, b) else wide[a].corr(wide[b]),
        )
        for a in wide
        for b in wide
        if a < b
    ]
    actual = matrices.pairwise_correlations(df, "entity", "name", ["value"], 10)
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("count", [1, 4, 900])
def test_knn_is_exact_across_cells_with_duplicates_and_outliers(
    spark, monkeypatch, count
):
    monkeypatch.setattr(neighbours, "CELL_POINTS", 40)
    points = np.random.default_rng(2).standard_cauchy((count, 3)).round(1)
    points[::3] = 0.5
    points[1::3, 0] = 0.5
    schema = "id long, x double, y double, z double"
    df = create_small_dataframe(spark, zip(range(count), *points.T), schema)
    actual = to_tuples(neighbours.nearest_neighbours(df, "id", "xyz", 5))
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    expected = [
        (query, rank, distance)
        for query in range(count)
        for rank, distance in enumerate(np.sort(distances[query])[1:6], start=1)
    ]
    assert_same_rows(
        [(query, rank, distances[query, target]) for query, rank, target, _ in actual],
        expected,
    )
    assert len(
        {(query, target) for query, _, target, _ in actual if query != target}
    ) == len(expected)


def test_knn_splits_oversized_cells_to_bound_search_size(spark, monkeypatch):
    original_search = neighbours._search

    def bounded_search(queries, targets, count):
        if len(targets) > 30 or len(queries) > 60:
            raise MemoryError(f"{len(queries)} queries among {len(targets)} points")
        return original_search(queries, targets, count)

    monkeypatch.setattr(neighbours, "CELL_POINTS", 30)
    monkeypatch.setattr(neighbours, "_search", bounded_search)
    # A dense line of points, plus many distant points that must all search the end of that line.
    df = spark.range(700).selectExpr(
        "id", "if(id < 600, id / 1e6, id) x", "(id > 599)::double y"
    )
    assert neighbours.nearest_neighbours(df, "id", "xy", 40).count() == 700 * 40


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_distributes_hot_key_and_preserves_matches(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 50)
    left = spark.range(0, 600, 1, 12).selectExpr("if(id % 4 = 0, id, NULL) AS key")
    right = create_small_dataframe(
        spark, [(None, "a"), (None, "b"), (4, "c")], "key long, label string"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = joins.salted_join(left, right, ["key"], how)
        actual = to_tuples(joined_df.select("key", "label", F.spark_partition_id()))
    unsalted_df = joins.join_nulls_equal(left, right, ["key"], how)
    assert_same_rows([row[:2] for row in actual], unsalted_df)
    assert len({partition for key, _, partition in actual if key is None}) == 3


def test_join_groups_distributes_hot_key_and_preserves_matches(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 50)
    df = spark.range(0, 600, 1, 12).selectExpr("struct(if(id % 4 = 0, id, -1)) AS key")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = joins.join_groups(df, df.groupBy("key").count(), ["key"], "count")
        actual = to_tuples(joined_df.select("count", F.spark_partition_id()))
    assert sorted(size for size, _ in actual) == [1] * 150 + [450] * 450
    assert len({partition for size, partition in actual if size == 450}) == 3


@pytest.mark.parametrize("block_links", [1, 7, 1_000])
def test_connected_components_of_chain_star_and_ring_graphs(spark, block_links):
    nodes = random.Random(3).sample(range(-50, 500), 90)
    chain = nodes[:40]
    star = nodes[40:80]
    ring = nodes[80:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], n) for n in star),
        *zip(ring, ring[1:] + ring),
    ]
    edges_df = create_small_dataframe(spark, edges * 2, "node long, root long")
    actual = connected_components(edges_df, block_links)
    expected = [
        (n, min(group))
        for group in (chain, star, ring)
        for n in group
        if n != min(group)
    ]
    assert_same_rows(actual, expected)


def test_connected_components_ignore_self_loops_and_null_endpoints(spark):
    edges_df = create_small_dataframe(
        spark, [(1, 1), (2, None), (None, None)], "node long, root long"
    )
    assert connected_components(edges_df).collect() == []


def test_percent_ranks_over_all_two_decimal_values_do_not_shuffle_input(spark):
    df = spark.range(40_000).selectExpr(
        "id % 4 state", "(id div 4 / 100)::decimal(6,2) value"
    )
    # Scale the default broadcast size limit down to 4 of the 40 x 52 (measure, state) groups.
    settings = {
        BROADCAST_BYTES_CONF: 96 * 2**20 * 4 // 2080,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(spark, settings):
        ranked_df = with_percent_ranks(
            df, "value", {"overall": [], "in_state": ["state"]}
        )
        assert "Exchange hash" not in get_physical_plan(ranked_df)
    assert set(to_tuples(ranked_df.where("value = 25").drop("state"))) == {(25, 25, 25)}
