"""Deduplication by key and top-N selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countyscope.operators.dealing import repartition_by_key, estimate_num_partitions
from countyscope.operators.joins import split_hot_keys
from countyscope.operators.ordering import with_position


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row by ``order``. Null keys form their own group.

    Spark also applies a ``row_number`` limit before the shuffle, so each input partition sends
    at most one row per key, however many versions or duplicates the key has.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def first_per_stored_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Apply :func:`first_per_key` to a large stored table, repartitioning by the first key only.

    Map-side deduplication sorts a whole input split, which decompresses to many times its size on
    disk, so it is applied only to skewed keys. Rows that share the first key compress well
    together, and later joins and aggregations on that key need no further shuffle.
    """
    non_skewed_df, skewed_df = split_hot_keys(rows, keys[0])
    reduced_df = non_skewed_df.union(first_per_key(skewed_df, keys, order))
    return first_per_key(
        repartition_by_key(reduced_df, keys[0], estimate_num_partitions(rows)),
        keys,
        order,
    )


def top_n_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Keep the first ``limit`` rows of each group and add their 1-based row number as ``position``.

    Spark applies the group limit before the shuffle only up to a configured threshold. Above it,
    rows are numbered with a range-partitioned sort, so no group has to pass through one task.
    """
    group_limit_threshold = rows.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if limit <= int(group_limit_threshold):
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order)
        )
        ranked = rows.withColumn("position", row_number)
    else:
        ranked = with_position(rows, order, group_cols).drop("group_rows")
    position = F.col("position")
    return ranked.filter(position <= limit).withColumn(
        "position", position.cast("long")
    )
