"""Size-aware lookup joins, salted joins for skewed keys, and time-based range joins."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    ByteType,
    DataType,
    MapType,
    ShortType,
    StringType,
    StructType,
)

from countyscope.functions.rowwise import sum_columns
from countyscope.settings import get_broadcast_bytes
from countyscope.storage.workspace import materialize_with_metric

# Keys with more rows than this are salted across several tasks in a shuffle join.
HOT_KEY_ROWS = 1_000_000

# Keys with more rows than this are too skewed to shuffle to one task without reducing them first.
CROWDED_KEY_ROWS = 50_000

_FIELD_BYTES = 16
_PACKED_BYTES = {ByteType(): 1, ShortType(): 2}


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Return a conservative estimate of a value's broadcast size in bytes."""
    if isinstance(data_type, (StringType, BinaryType)):
        data_bytes = F.octet_length(value)
    elif isinstance(data_type, StructType):
        data_bytes = sum_columns(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, MapType):
        key_bytes = _estimate_value_bytes(
            F.map_keys(value), ArrayType(data_type.keyType)
        )
        data_bytes = key_bytes + _estimate_value_bytes(
            F.map_values(value), ArrayType(data_type.valueType)
        )
    elif isinstance(data_type, ArrayType) and data_type.elementType in _PACKED_BYTES:
        data_bytes = F.array_size(value) * _PACKED_BYTES[data_type.elementType]
    elif isinstance(data_type, ArrayType):
        data_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda size, item: size
            + _estimate_value_bytes(item, data_type.elementType),
        )
    else:
        return F.lit(_FIELD_BYTES)
    return F.coalesce(data_bytes, F.lit(0)) + _FIELD_BYTES


def materialize_and_check_size(lookup_df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized lookup and whether it is within the broadcast threshold."""
    row_bytes = sum_columns(
        _estimate_value_bytes(F.col(field.name), field.dataType)
        for field in lookup_df.schema
    )
    materialized_df, size_bytes = materialize_with_metric(lookup_df, F.sum(row_bytes))
    return materialized_df, size_bytes <= get_broadcast_bytes(lookup_df.sparkSession)


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Materialize a lookup and add a broadcast hint if it is within the broadcast threshold.

    Spark cannot tell from its estimates that an aggregate of a large table is small, and would
    shuffle the large side to find out. If the other side can have hot keys, use :class:`Lookup`.
    """
    materialized_df, can_broadcast = materialize_and_check_size(lookup_df)
    return F.broadcast(materialized_df) if can_broadcast else materialized_df


def join_nulls_equal(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. The join keys appear once in the result."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def split_hot_keys(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split materialized ``rows`` into non-skewed and skewed keys without shuffling the rows.

    At most one key per ``CROWDED_KEY_ROWS`` rows is broadcast. If no key is skewed, adaptive query
    execution skips all work on the second DataFrame.
    """
    key_counts = rows.groupBy(key).count()
    skewed_keys = F.broadcast(
        key_counts.filter(F.col("count") > CROWDED_KEY_ROWS).select(key)
    )
    return (
        join_nulls_equal(rows, skewed_keys, [key], "left_anti"),
        join_nulls_equal(rows, skewed_keys, [key], "left_semi"),
    )


def _salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: DataFrame,
) -> DataFrame:
    """Join with each of ``hot_keys`` salted across as many tasks as its row ``count`` requires.

    Only the rows of ``other`` that match a hot key are replicated. The salt comes from the
    partition ID, so it spreads even exact duplicates and is deterministic across task retries.
    """
    hot_keys = broadcast_if_small(
        hot_keys.select(*keys, F.ceil(hot_keys["count"] / HOT_KEY_ROWS).alias("_salts"))
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted = join_nulls_equal(
        rows.withColumn("_salt", F.spark_partition_id()), hot_keys, keys
    )
    salted = salted.withColumn("_salt", F.col("_salt") % num_salts)
    replicated = join_nulls_equal(other, hot_keys, keys)
    replicated = replicated.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    joined = join_nulls_equal(
        salted.drop("_salts"), replicated.drop("_salts"), [*keys, "_salt"], how
    )
    return joined.drop("_salt")


def salted_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run an inner or left shuffle join, first counting ``rows`` by key to salt the hot keys."""
    hot_key_counts = rows.groupBy(*keys).count().filter(F.col("count") > HOT_KEY_ROWS)
    hot_keys, num_hot_keys = materialize_with_metric(hot_key_counts, F.count("*"))
    if not num_hot_keys:
        return join_nulls_equal(rows, other, keys, how)
    return _salted_join(rows, other, keys, how, hot_keys)


def join_groups(
    rows: DataFrame, aggregates: DataFrame, keys: Sequence[str], size: str
) -> DataFrame:
    """Inner-join rows to per-key aggregates, salting hot keys based on the row count in ``size``.

    Use this for aggregates that grow with the input, where a broadcast size check is never useful.
    They are materialized first, which also lets adaptive query execution handle moderate skew.
    """
    aggregates, max_group_size = materialize_with_metric(aggregates, F.max(size))
    if max_group_size <= HOT_KEY_ROWS:
        return join_nulls_equal(rows, aggregates, keys, "inner")
    hot_keys = aggregates.filter(F.col(size) > HOT_KEY_ROWS).select(
        *keys, F.col(size).alias("count")
    )
    return _salted_join(rows, aggregates, keys, "inner", hot_keys)


class Lookup:
    """A lookup table, materialized and sized once: broadcast if small, else joined with salting."""

    def __init__(self, lookup_df: DataFrame, keys: Sequence[str]):
        self._stored, self._fits = materialize_and_check_size(lookup_df)
        self._keys = keys

    def join(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Add the lookup's columns to ``rows`` with a null-safe left or inner join."""
        if self._fits:
            return join_nulls_equal(rows, F.broadcast(self._stored), self._keys, how)
        return salted_join(rows, self._stored, self._keys, how)


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join ``rows`` to a lookup with one row per key, such as group statistics.

    This replaces a window partitioned by the keys, which would send each whole group to one task.
    """
    return Lookup(lookup_df, keys).join(rows)


def join_within_tolerance(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_cols: tuple[str, str],
    tolerance: timedelta,
) -> DataFrame:
    """Inner-join on ``keys`` where the timezone-naive ``time_cols`` differ by at most ``tolerance``.

    A time bucket is added to the join key, so a row is compared only with rows in its own bucket
    and the two adjacent ones. Keys that are hot within a bucket are salted.
    """
    left_time, right_time = map(F.col, time_cols)
    bucket_seconds = math.ceil(tolerance.total_seconds()) + 1

    def to_bucket(timestamp: Column) -> Column:
        return F.floor(
            (timestamp - F.expr("TIMESTAMP_NTZ '1970-01-01'")).cast("long")
            / bucket_seconds
        )

    candidate_buckets = F.explode(
        F.sequence(to_bucket(right_time) - 1, to_bucket(right_time) + 1)
    )
    right_lookup = Lookup(
        right.dropna(subset=keys).withColumn("_slot", candidate_buckets),
        [*keys, "_slot"],
    )
    return (
        right_lookup.join(left.withColumn("_slot", to_bucket(left_time)), "inner")
        .filter(F.abs(left_time - right_time) <= F.lit(tolerance))
        .drop("_slot")
    )
