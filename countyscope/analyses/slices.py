"""Fact table filters and column expressions shared by the analyses."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countyscope.domain import NATION_STATE

COUNTY_COLUMNS = ("county_fips", "county_name", "state_abbr")
STATE_MEASURE_KEYS = ("measure_id", "state_abbr")


def filter_census_matched(fact: DataFrame, *measures: str) -> DataFrame:
    """Keep rows for counties with census data, optionally restricted to the given measures."""
    df = fact.filter("has_acs_data")
    return df.filter(F.col("measure_id").isin(*measures)) if measures else df


def filter_published_values(df: DataFrame) -> DataFrame:
    """Drop rows with a null measure ID or a suppressed (null) value."""
    return df.filter("measure_id IS NOT NULL AND prevalence_pct IS NOT NULL")


def filter_state_rows(df: DataFrame) -> DataFrame:
    """Drop national-level rows and rows with a null state."""
    return df.filter(F.col("state_abbr") != NATION_STATE)


def descending_sort_keys(column: str = "prevalence_pct") -> list[Column]:
    """Return descending sort keys for county lists. Nulls sort first, as in SQL databases."""
    return [F.desc_nulls_first(column), F.asc("county_fips")]


def value_for_measures(*measures: str, column: str = "prevalence_pct") -> Column:
    """Return ``column`` for the given measures and null otherwise, for conditional aggregation."""
    return F.when(F.col("measure_id").isin(*measures), F.col(column))


def max_aggregates(columns: Iterable[str]) -> list[Column]:
    """Build max aggregates to resolve conflicting attribute values across a county's rows."""
    return [F.max(column).alias(column) for column in columns]


def pivot_aggregates(measures: Mapping[str, str]) -> list[Column]:
    """Build aggregates that pivot measures into columns named by the mapping's keys."""
    return [
        F.max(value_for_measures(measure)).alias(name)
        for name, measure in measures.items()
    ]
