"""Exact ranks, quantiles and ntile summaries computed from value counts.

A percentage with two decimal places has about ten thousand distinct values, and ``decimal(6,2)``
has at most two million, regardless of row count. Counting rows per distinct value (a *level*) is a
map-side aggregation, and only those counts pass through a window.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countyscope.functions.exact import (
    from_hundredths,
    hundredths,
    mean_from_total,
    round_to_long,
    integer_divide,
)
from countyscope.operators.joins import Lookup, join_lookup
from countyscope.operators.ordering import tile, tile_end, with_position
from countyscope.session import run_concurrently


def count_by_value(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Count the rows for each group and distinct value as ``level_rows``."""
    return df.groupBy(*group_cols, value_col).agg(F.count("*").alias("level_rows"))


def _preceding_and_total_counts(
    group_cols: Sequence[str], order: Column
) -> tuple[Column, Column]:
    """Return the strictly preceding and total row counts per group, as windows over value counts."""
    window = Window.partitionBy(*group_cols).orderBy(order)

    def count_rows_between(start: int, end: int) -> Column:
        return F.sum("level_rows").over(window.rangeBetween(start, end))

    cumulative_count = count_rows_between(Window.unboundedPreceding, Window.currentRow)
    tie_count = count_rows_between(Window.currentRow, Window.currentRow)
    return cumulative_count - tie_count, count_rows_between(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def with_percent_ranks(
    df: DataFrame, value_col: str, scopes: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add one ``decimal(4,1)`` percent rank per entry of ``scopes``, within that entry's groups.

    The rank is the percentage of the group's other rows that have a smaller value. Nulls sort
    last, and a single-row group gets 0.

    Each scope's lookup packs 128 consecutive hundredths into a row, at three bytes per distinct
    value. All percentages for 40 measures in 52 states then stay within the default broadcast
    threshold, so ``df`` is not shuffled.
    """
    if not scopes:
        return df
    value_hundredths = hundredths(value_col)
    page = F.shiftright(value_hundredths, 7).alias("_page")
    page_offset = F.coalesce(value_hundredths.bitwiseAND(127), F.lit(0)).cast("tinyint")

    def build_rank_lookup(group_cols: Sequence[str]) -> Lookup:
        preceding, total = _preceding_and_total_counts(
            group_cols, F.asc_nulls_last(value_col)
        )
        rank_tenths = integer_divide(
            F.col("ahead") * 2000 + F.col("others"), F.col("others") * 2
        )
        rank_map = F.map_from_entries(
            F.collect_list(F.struct(page_offset, rank_tenths.cast("smallint")))
        )
        pages = (
            count_by_value(df, group_cols, value_col)
            .withColumns(
                {"ahead": preceding, "others": F.greatest(total - 1, F.lit(1))}
            )
            .groupBy(*group_cols, page)
            .agg(rank_map.alias("_ranks"))
        )
        return Lookup(pages, [*group_cols, "_page"])

    lookups = run_concurrently(
        df.sparkSession, *(partial(build_rank_lookup, cols) for cols in scopes.values())
    )
    ranked = df.select("*", page)
    rank = F.col("_ranks")[page_offset] * F.expr("0.1")
    for output_col, lookup in zip(scopes, lookups):
        ranked = (
            lookup.join(ranked)
            .withColumn(output_col, rank.cast("decimal(4,1)"))
            .drop("_ranks")
        )
    return ranked.drop("_page")


def with_descending_rank(
    df: DataFrame, value_col: str, output_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add SQL's ``rank`` in descending order: ties share a rank and leave a gap after them."""
    preceding, _ = _preceding_and_total_counts(
        group_cols, F.desc_nulls_first(value_col)
    )
    ranks = count_by_value(df, group_cols, value_col).select(
        *group_cols, value_col, (preceding + 1).alias(output_col)
    )
    return join_lookup(df, ranks, [*group_cols, value_col])


def with_group_tiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    tie_breaker: str,
    tiles: int,
    output_col: str,
) -> DataFrame:
    """Add SQL's ``ntile`` over each group's non-null values, in ascending order.

    ``tie_breaker`` must be unique. Only rows whose value falls on a tile boundary are sorted, to
    find each tile's first row. Every row is then compared with those few boundaries in place.
    """
    keys = [*group_cols, value_col]
    sort_key = F.struct(value_col, tie_breaker)
    non_null_df = df.filter(F.col(value_col).isNotNull()).select(*keys, tie_breaker)
    preceding, total = _preceding_and_total_counts(group_cols, F.asc(value_col))
    value_counts = count_by_value(non_null_df, group_cols, value_col).withColumns(
        {"ahead": preceding, "total": total}
    )

    def get_tile_at(position_in_level: Column) -> Column:
        return tile(
            F.greatest(F.col("ahead") + position_in_level, F.lit(1)),
            F.col("total"),
            tiles,
        )

    boundary_values = value_counts.filter(
        get_tile_at(F.col("level_rows")) > get_tile_at(F.lit(0))
    )
    ranked = with_position(
        Lookup(boundary_values, keys).join(non_null_df, "inner"),
        [F.asc(tie_breaker)],
        keys,
    )
    boundaries = (
        ranked.filter(
            get_tile_at(F.col("position")) > get_tile_at(F.col("position") - 1)
        )
        .groupBy(*group_cols)
        .agg(F.collect_list(sort_key).alias("_cuts"))
    )
    tile_index = F.coalesce(
        F.array_size(F.filter("_cuts", lambda boundary: boundary <= sort_key)), F.lit(0)
    )
    tile_number = F.when(F.col(value_col).isNotNull(), tile_index + 1)
    return (
        join_lookup(df, boundaries, group_cols)
        .withColumn(output_col, tile_number)
        .drop("_cuts")
    )


def summarize(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute per-group summary statistics for a column with two decimal places.

    ``row_count`` includes nulls. ``mean``, ``minimum``, ``maximum``, ``spread`` and the named,
    linearly interpolated quantiles ignore them. ``unrounded_mean`` is provided for ranking.
    """
    value_hundredths = hundredths(value_col)
    frequency = F.col("level_rows")
    group_stats = (
        count_by_value(df, group_cols, value_col)
        .groupBy(*group_cols)
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(value_hundredths.isNotNull(), frequency)).alias("count"),
            F.sum(value_hundredths * frequency).alias("total"),
            F.min(value_col).alias("minimum"),
            F.max(value_col).alias("maximum"),
            F.percentile(value_hundredths, list(quantiles.values()), frequency).alias(
                "quantiles"
            ),
        )
    )
    return group_stats.select(
        *group_cols,
        "row_count",
        mean_from_total(F.col("total"), F.col("count")).alias("mean"),
        (F.col("total") / F.col("count")).alias("unrounded_mean"),
        "minimum",
        "maximum",
        (F.col("maximum") - F.col("minimum")).alias("spread"),
        *(
            from_hundredths(round_to_long(F.col("quantiles")[index], 3)).alias(name)
            for index, name in enumerate(quantiles)
        ),
    )


def summarize_tiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, tiles: int
) -> DataFrame:
    """Split each group into equal-frequency tiles, ascending with nulls last, and summarize each.

    Counts for a value that spans several tiles are split arithmetically, so no input row is sorted.
    Returns the group columns, ``tile``, ``row_count``, ``minimum``, ``maximum`` and ``mean``.
    """
    preceding, total = _preceding_and_total_counts(
        group_cols, F.asc_nulls_last(value_col)
    )
    value_counts = count_by_value(df, group_cols, value_col).withColumns(
        {"ahead": preceding, "total": total}
    )
    preceding = F.col("ahead")
    total = F.col("total")
    tile_number = F.col("tile")
    last_position = preceding + F.col("level_rows")
    spanned_tiles = F.sequence(
        tile(preceding + 1, total, tiles), tile(last_position, total, tiles)
    )
    overlap_count = F.least(
        last_position, tile_end(tile_number, total, tiles)
    ) - F.greatest(preceding, tile_end(tile_number - 1, total, tiles))
    overlaps = value_counts.withColumn("tile", F.explode(spanned_tiles)).withColumn(
        "share", overlap_count
    )
    non_null_count = F.sum(F.when(F.col(value_col).isNotNull(), F.col("share")))
    return overlaps.groupBy(*group_cols, "tile").agg(
        F.sum("share").alias("row_count"),
        F.min(value_col).alias("minimum"),
        F.max(value_col).alias("maximum"),
        mean_from_total(
            F.sum(hundredths(value_col) * F.col("share")), non_null_count
        ).alias("mean"),
    )
