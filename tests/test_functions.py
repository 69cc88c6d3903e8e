"""Test column expressions against hand-computed values and exact Python arithmetic."""

import math
import random
import statistics
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from countyscope.domain import SIZE_LABELS, SIZE_TIERS
from countyscope.functions import exact
from countyscope.functions.keys import (
    pad_or_truncate_key,
    has_valid_state,
    is_wellformed_key,
    zero_fill,
)
from countyscope.functions.labels import tier_label
from countyscope.functions.parsing import parse_number, parse_year
from countyscope.sources.tables import create_small_dataframe
from tests import brute_force
from tests.support import assert_same_rows, round_half_up, to_tuples


def evaluate(spark, expression, values: list, data_type: str = "string") -> list:
    df = create_small_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return [result for (result,) in to_tuples(df.select(expression(F.col("x"))))]


def test_staging_truncates_long_keys_but_ingest_does_not(spark):
    keys = ["1001", "123456", "", None]
    assert evaluate(spark, lambda x: pad_or_truncate_key(x, 5), keys) == [
        "01001",
        "12345",
        "00000",
        None,
    ]
    assert evaluate(spark, lambda x: zero_fill(x, 5), keys) == [
        "01001",
        "123456",
        "00000",
        None,
    ]


def test_key_validation_requires_ascii_digits_and_valid_state_code(spark):
    keys = ["01001", "01001\n", "0100٣", "0300", None]
    assert evaluate(spark, lambda x: is_wellformed_key(x, 5), keys) == [
        True,
        *[False] * 3,
        None,
    ]
    assert evaluate(spark, has_valid_state, ["56", "57", "03", "00", "1"]) == [
        True,
        *[False] * 4,
    ]


@given(st.lists(st.text("0123456789+-.eE d\n", max_size=6), min_size=100, max_size=100))
def test_parse_number_matches_python_decimal_parsing(spark, texts):
    assert evaluate(spark, parse_number, texts) == [
        brute_force.number(text) for text in texts
    ]


def test_parse_year_requires_exactly_four_digits(spark):
    assert evaluate(spark, parse_year, ["0023", " 2023", "2023.0", "+202"]) == [
        23,
        *[None] * 3,
    ]


def test_tier_bounds_are_exclusive_and_null_maps_to_top_tier(spark):
    sizes = [24_999, 25_000, 10**6, None]
    tiers = evaluate(spark, lambda x: tier_label(x, SIZE_TIERS), sizes, "int")
    assert [SIZE_LABELS.index(label) for label in tiers] == [0, 1, 4, 4]


def test_quotients_round_once_with_ties_away_from_zero(spark):
    pairs = [(a, b) for a in range(-9, 10) for b in (-4, -2, 0, 1, 2, 3, 6)]
    pairs += [(10_000, 20_001), (2**61 + 1, 2), (10**18 - 1, 2 * 10**18)]
    df = create_small_dataframe(spark, pairs, "a long, b long")
    expected = [
        (a, b, (Decimal(a) / b).quantize(1, ROUND_HALF_UP) if b else None)
        for a, b in pairs
    ]
    assert_same_rows(
        df.select("*", exact.rounded_quotient(F.col("a"), F.col("b"))), expected
    )


def test_large_numerators_do_not_lose_precision(spark):
    quotients = evaluate(
        spark,
        lambda x: exact.rounded_quotient(exact.to_wide_decimal(x), 2),
        [2**62 + 1],
        "long",
    )
    assert quotients == [2**61 + 1]
    percents = evaluate(
        spark, lambda x: exact.rounded_percent(x, x * 800, 5), [1, 10**15], "long"
    )
    assert percents == [Decimal("0.13")] * 2


def test_sums_are_exact_beyond_bigint_range(spark):
    terms = [2**63 - 1] * 5 + [-3, -(2**40) - 1]
    assert evaluate(spark, exact.exact_sum, terms, "long") == [sum(terms)]


def test_mean_stddev_and_z_score_match_decimal_arithmetic(spark):
    rng = random.Random(3)
    groups = [
        [Decimal(rng.randrange(-6, 6)) / 100 for _ in range(n % 6 + 2)]
        for n in range(300)
    ]
    groups += [
        [Decimal("9999.99"), Decimal("-9999.99")],
        [Decimal("10.1")] * 3 + [Decimal("10.4")],
    ]
    df = create_small_dataframe(
        spark,
        [(n, x) for n, group in enumerate(groups) for x in group],
        "n int, x decimal(6,2)",
    )
    x, stats = F.col("x"), F.col("stats")
    actual = df.join(df.groupBy("n").agg(exact.moments(x).alias("stats")), "n").select(
        "n",
        exact.moments_mean(stats),
        exact.moments_stddev(stats),
        exact.rounded_z_score(x, stats),
        exact.z_score_at_least(x, stats, 1.5),
    )

    def expected_row(n: int, value: Decimal) -> tuple:
        mean = statistics.mean(groups[n])
        stddev = statistics.stdev(groups[n])
        score = round((value - mean) / stddev, 20) if stddev else None
        scores = (
            (None, None)
            if score is None
            else (round_half_up(score), score >= Decimal("1.5"))
        )
        return n, round_half_up(mean), round_half_up(stddev), *scores

    assert_same_rows(
        actual, [expected_row(n, x) for n, group in enumerate(groups) for x in group]
    )


def test_z_scores_fall_back_to_doubles_for_a_trillion_rows(spark):
    count = 10**12
    stats = F.struct(
        F.lit(count).alias("count"),
        F.lit(count * 1_000).alias("total"),
        F.lit(Decimal(count * (count - 1) * 300**2))
        .cast("decimal(38,0)")
        .alias("scatter"),
    )
    score = evaluate(
        spark, lambda x: exact.rounded_z_score(x, stats), [17], "decimal(6,2)"
    )
    assert score == [Decimal("2.33")]
    with pytest.raises(ValueError):
        exact.z_score_at_least(F.lit(1), stats, -math.pi)
