"""Tests that sketches, sampling and resampling stay within their stated error bounds."""

import numpy as np
import pandas as pd
import pytest

from countyscope.analyses import approximate
from countyscope.sources.tables import table_path
from tests import brute_force
from tests.support import to_tuples


def test_approx_county_counts_are_within_tolerance_at_every_grain(spark, data_dir):
    raw = pd.read_parquet(table_path(data_dir, "places_county"))
    raw = raw.dropna(subset=["locationid", "stateabbr", "measureid"]).assign(
        everything=0
    )
    ids_by_group = {}
    for keys in ([], ["stateabbr"], ["measureid"], ["stateabbr", "measureid"]):
        for (_, *values), group in raw.groupby(["everything", *keys]):
            dims = dict(zip(keys, values))
            ids_by_group[dims.get("stateabbr"), dims.get("measureid")] = group[
                "locationid"
            ]
    counts = to_tuples(approximate.run_approx_county_counts(spark, data_dir))
    assert len(counts) == len(ids_by_group)
    for grain, state, measure, row_count, county_count in counts:
        dims = [
            name
            for name, key in (("state", state), ("measure", measure))
            if key is not None
        ]
        assert grain == ("_".join(dims) or "all")
        assert row_count == len(ids_by_group[state, measure])
        assert county_count == pytest.approx(
            ids_by_group[state, measure].nunique(), rel=0.05, abs=2
        )


def test_empty_table_returns_zero_grand_total(spark, empty_dir):
    counts = approximate.run_approx_county_counts(spark, empty_dir)
    assert to_tuples(counts) == [("all", None, None, 0, 0)]
