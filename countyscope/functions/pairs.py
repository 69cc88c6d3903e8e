"""Correlation and simple linear regression for two integer columns, computed from exact sums.

Exact sums give constant columns exactly zero variance and make results independent of partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from countyscope.functions.exact import exact_sum, hundredths, to_wide_decimal


def to_integer_units(df: DataFrame, column: str) -> Column:
    """Convert a column to a bigint small enough to square, scaling only decimals to hundredths."""
    is_decimal = isinstance(df.schema[column].dataType, DecimalType)
    return hundredths(column) if is_decimal else F.col(column).cast("long")


def scatter(count: Column, sum_x: Column, sum_y: Column, sum_xy: Column) -> Column:
    """Return the count times the centred sum of cross-products, which is always an integer."""
    return to_wide_decimal(sum_xy) * count - to_wide_decimal(sum_x) * sum_y


def co_moments(x: Column, y: Column) -> Column:
    """Aggregate into a struct of ``count``, sums ``x``, ``y`` and scatters ``xx``, ``yy``, ``xy``.

    Rows where either value is null are excluded.
    """
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    count = F.count(x)
    sum_x = F.sum(x)
    sum_y = F.sum(y)
    return F.struct(
        count.alias("count"),
        sum_x.alias("x"),
        sum_y.alias("y"),
        scatter(count, sum_x, sum_x, exact_sum(x * x)).alias("xx"),
        scatter(count, sum_y, sum_y, exact_sum(y * y)).alias("yy"),
        scatter(count, sum_x, sum_y, exact_sum(x * y)).alias("xy"),
    )


def correlation(stats: Column) -> Column:
    """Compute Pearson correlation from :func:`co_moments`; null if either column is constant."""
    xx, yy, xy = (stats[name].cast("double") for name in ("xx", "yy", "xy"))
    clamped = F.greatest(
        F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(xy, F.sqrt(xx * yy)))
    )
    return F.when(xx * yy > 0, clamped)


def slope(stats: Column) -> Column:
    """Compute the least-squares slope of y on x from :func:`co_moments`; null if x is constant."""
    return F.try_divide(stats["xy"].cast("double"), stats["xx"].cast("double"))


def intercept(stats: Column) -> Column:
    """Compute the least-squares intercept, in the units of y."""
    return F.try_divide(stats["y"] - slope(stats) * stats["x"], stats["count"])
