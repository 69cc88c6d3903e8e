"""Deduplicate rows by content and select a representative row for each connected component."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyscope.llm.execution import settle
from countyscope.operators.joins import join_groups


def deduplicate_by_content(df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Materialize one row per ``content``, so that exact duplicates are compared only once.

    Each row has a ``node`` id, the row count in ``copies``, the minimum row ``key``, and
    ``passthrough_cols``, which must be functionally dependent on the content.
    """
    distinct_df = df.groupBy("content").agg(
        F.min("key").alias("key"),
        F.count("*").alias("copies"),
        *(F.first(name).alias(name) for name in passthrough_cols),
    )
    return settle(distinct_df.withColumn("node", F.monotonically_increasing_id()))


def with_component_representatives(
    distinct_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Add ``leader`` to deduplicated rows: the minimum row key in their connected component."""
    assigned_df = distinct_df.join(components_df, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    representatives_df = assigned_df.groupBy("root").agg(
        F.min("key").alias("leader"), F.count("*").alias("items")
    )
    return join_groups(assigned_df, representatives_df, ["root"], "items").drop(
        "root", "items"
    )
