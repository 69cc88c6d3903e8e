"""Distributed reachability over chains of nodes, without collecting a chain on one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyscope.storage.workspace import materialize_with_metric


def find_reachable_nodes(edges: DataFrame, group_col: str, node_col: str) -> DataFrame:
    """Return ``group_col`` and ``node_col`` for every node reachable from a start node.

    ``edges`` has one row per group and node. ``leads_to`` is a greater node in the same group, or
    null, and ``reached`` flags the start nodes. Pointer jumping doubles the distance covered by
    each edge on every iteration, so a chain of a million nodes takes twenty iterations.
    """
    state = edges.select(group_col, node_col, "leads_to", "reached")
    is_active = F.col("reached") & F.col("leads_to").isNotNull()
    while True:
        state, num_active = materialize_with_metric(state, F.count_if(is_active))
        if not num_active:
            return state.filter("reached").select(group_col, node_col)
        frontier = state.filter(is_active).select(
            group_col, F.col("leads_to").alias(node_col), F.lit(True).alias("arrived")
        )
        successors = state.select(
            group_col,
            F.col(node_col).alias("leads_to"),
            F.col("leads_to").alias("beyond"),
        )
        state = (
            state.join(frontier.distinct(), [group_col, node_col], "left")
            .withColumn("leads_to", F.coalesce("leads_to", node_col))
            .join(successors, [group_col, "leads_to"], "left")
            .select(
                group_col,
                node_col,
                F.col("beyond").alias("leads_to"),
                (F.col("reached") | F.col("arrived").isNotNull()).alias("reached"),
            )
        )
