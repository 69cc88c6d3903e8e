"""Rule-based labels for tiers and groups."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(
    rules: Sequence[tuple[Column, str]], default: str | None = None
) -> Column:
    """Return the label of the first matching rule, treating null conditions as false."""
    return F.coalesce(
        *(F.when(condition, label) for condition, label in rules), F.lit(default)
    )


def all_matches(rules: Sequence[tuple[Column, str]]) -> Column:
    """Return the comma-separated labels of all matching rules, or an empty string if none match."""
    return F.concat_ws(",", *(F.when(condition, label) for condition, label in rules))


def tier_label(value: Column, tiers: Sequence[tuple[float | None, str]]) -> Column:
    """Return the label of the first tier whose bound exceeds the value; null gets the last tier."""
    *bounded_tiers, (_, top_label) = tiers
    return first_match(
        [(value < bound, label) for bound, label in bounded_tiers], top_label
    )


def label_order(label: Column | str, labels: Sequence[str]) -> Column:
    """Build a sort key that follows the order of ``labels``, with unlisted values last."""
    return F.nullif(
        F.array_position(F.lit(list(labels)), label), F.lit(0)
    ).asc_nulls_last()
