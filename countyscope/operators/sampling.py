"""Deterministic seeded sampling, independent of row order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countyscope.operators.joins import join_nulls_equal
from countyscope.operators.latest import top_n_per_group


def sampling_hash(keys: Sequence[Column | str], seed: int) -> Column:
    """Hash the keys and seed to a deterministic, uniformly distributed bigint."""
    return F.xxhash64(F.lit(seed), *keys)


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows per stratum without replacement, keeping smaller strata in full.

    ``sample_weight`` is the stratum's row count divided by its sample size.
    """
    sampled = top_n_per_group(
        df, strata, [sampling_hash([key], seed), F.col(key)], size
    )
    weight = F.count("*") / F.least(F.count("*"), F.lit(size))
    weights = df.groupBy(*strata).agg(weight.alias("sample_weight"))
    return join_nulls_equal(sampled.drop("position"), weights, strata, "inner")
