"""Test spatial analyses on county adjacency graphs small enough to verify by hand."""

import random

import pytest

from countyscope.analyses import geography
from countyscope.operators.components import connected_components_colocated
from countyscope.sources.tables import create_small_dataframe
from tests.support import assert_same_rows, make_fact_df, to_tuples


@pytest.fixture(scope="module")
def row_of_four(spark):
    """Return the symmetric adjacency table for the county chain 01a - 01b - 02c - 02d."""
    pairs = [("01a", "01b"), ("01b", "02c"), ("02c", "02d")]
    symmetric_pairs = pairs + [pair[::-1] for pair in pairs]
    return create_small_dataframe(
        spark, symmetric_pairs, "county_fips string, neighbour_fips string"
    )


def counties(spark, **columns):
    keys = ["01a", "01b", "02c", "02d", "02island"]
    rows = zip(keys, *columns.values())
    return make_fact_df(
        spark, [dict(zip(["county_fips", *columns], row)) for row in rows]
    )


def test_neighbour_gaps_tie_breaking_and_contiguous_regions(spark, row_of_four):
    ranks = [90, 75, 0, 80, 99]
    fact_df = counties(
        spark, prevalence_pct=[30, 20, 10, 25, 40], national_pct_rank=ranks
    )
    assert_same_rows(
        geography.neighbouring_county_gaps(fact_df, row_of_four).drop(
            "measure_id", "state_abbr"
        ),
        [
            ("01a", 30, 1, 20, 10, "01b", 10, "01a", 2),
            ("01b", 20, 2, 20, 0, "01a", -10, "01a", 2),
            ("02c", 10, 2, 22.5, -12.5, "02d", -15, None, None),
            ("02d", 25, 1, 10, 15, "02c", 15, "02d", 1),
            ("02island", 40, 0, None, None, None, None, "02island", 1),
        ],
    )


@pytest.mark.parametrize(
    "values, indices",
    [([1, 1, 3, 3, 50], (0.5, None)), ([1, 3, 1, 3, 50], (-1.0, -1.0))],
)
def test_autocorrelation_of_clustered_and_alternating_values(
    spark, row_of_four, values, indices
):
    actual = geography.geographic_clustering(
        counties(spark, prevalence_pct=values), row_of_four
    )
    assert_same_rows(actual, [("DIABETES", 4, 3, *indices)])


@pytest.mark.parametrize(
    "values, deviations, patterns",
    [
        ([3, 3, 1, 1, 2], [1, 0, 0, -1], ["hot spot", None, None, "cold spot"]),
        ([3, 1, 3, 1, 2], [-1, 1, -1, 1], ["high outlier", "low outlier"] * 2),
    ],
)
def test_classifies_hot_spots_cold_spots_and_spatial_outliers(
    spark, row_of_four, values, deviations, patterns
):
    actual = geography.local_hot_spots(
        counties(spark, prevalence_pct=values), row_of_four, min_z=1
    )
    # The five values have a mean of 2 and a variance of 0.8.
    expected = [
        (
            count,
            pytest.approx(deviation * (count / 0.8) ** 0.5),
            pattern or "unremarkable",
        )
        for count, deviation, pattern in zip([1, 2, 2, 1], deviations, patterns)
    ]
    sorted_df = actual.orderBy("county_fips").select(
        "neighbour_count", "neighbour_z", "pattern"
    )
    assert to_tuples(sorted_df) == [*expected, (0, None, "unremarkable")]


def test_constant_prevalence_has_no_hot_spots(spark, row_of_four):
    actual = geography.local_hot_spots(
        counties(spark, prevalence_pct=[7] * 5), row_of_four, 0
    )
    assert set(to_tuples(actual.select("neighbour_z", "pattern"))) == {
        (None, "unremarkable")
    }


def test_border_contrasts_include_only_cross_state_pairs(spark, row_of_four):
    extra_pairs = [("01b", "02d"), ("02d", "01b")]
    adjacency_df = row_of_four.union(
        create_small_dataframe(spark, extra_pairs, "one string, other string")
    )
    fact_df = counties(spark, prevalence_pct=[90, 20, 10, 25, 90])
    actual = geography.state_border_contrasts(fact_df, adjacency_df)
    assert_same_rows(actual, [("DIABETES", "01", "02", 2, 1, 1, 20.0, 17.5, 2.5)])


def test_empty_input_returns_no_outreach_sites(spark, empty_dir):
    assert geography.run_choose_outreach_sites(spark, empty_dir).collect() == []


def test_components_spanning_partitions_use_smallest_node_as_root(spark):
    nodes = random.Random(5).sample(range(1_000), 120)
    chains = [nodes[:70], nodes[70:72], nodes[72:]]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])]
    edges_df = create_small_dataframe(
        spark, edges + edges[:5], "node long, root long"
    ).repartition(3)
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert_same_rows(connected_components_colocated(edges_df), expected)
