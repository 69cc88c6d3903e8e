"""Exact statistics for decimals of scale 2, rounded once, half away from zero.

Floating-point sums depend on partitioning, and Spark's decimal ``avg`` causes double rounding.
These functions convert values to integer hundredths, sum them as integers and divide once at the
end, so published results are reproducible on any cluster.
"""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOW_BITS = 22


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def to_wide_decimal(value: Column | str) -> Column:
    """A whole number as ``decimal(38,0)``, for products that a bigint could not hold."""
    return _to_column(value).cast("decimal(38,0)")


def integer_divide(numerator: Column, denominator: Column | int) -> Column:
    """Divide and truncate towards zero, returning null where a denominator column is zero."""
    if isinstance(denominator, Column):
        return F.call_function("div", numerator, F.when(denominator != 0, denominator))
    return F.call_function("div", numerator, F.lit(denominator))


def hundredths(value: Column | str) -> Column:
    """Convert an integer, or a decimal of scale 2 or less, to integer hundredths."""
    return (_to_column(value) * F.lit(100).cast("long")).cast("long")


def from_hundredths(scaled_value: Column, precision: int = 6) -> Column:
    """Convert integer hundredths to ``decimal(precision, 2)``, returning null on overflow."""
    return (scaled_value * F.expr("0.01")).try_cast(f"decimal({precision},2)")


def exact_sum(term: Column) -> Column:
    """Aggregate: the sum of bigint terms as ``decimal(38,0)``.

    The high and low bits are summed apart as bigints. That has room for the squares of
    trillions of rows, and spares every row the cost of wide decimal arithmetic.
    """
    high_sum = F.sum(F.shiftright(term, _LOW_BITS))
    low_sum = F.sum(term.bitwiseAND((1 << _LOW_BITS) - 1))
    return to_wide_decimal(high_sum) * (1 << _LOW_BITS) + low_sum


def rounded_quotient(numerator: Column, denominator: Column | int) -> Column:
    """Divide two integers and round to the nearest bigint; null if the denominator is zero.

    A numerator that can reach ``2 ** 62`` must first be cast with :func:`to_wide_decimal`.
    """
    return _halve_away_from_zero(
        integer_divide(numerator * F.lit(2).cast("long"), denominator)
    )


def _halve_away_from_zero(doubled_value: Column) -> Column:
    """Return the integer nearest to ``x``, given ``2 * x`` truncated towards zero."""
    return F.round(doubled_value * F.expr("0.5")).cast("long")


def round_to_long(value: Column, intermediate_scale: int) -> Column:
    """Round a double to ``intermediate_scale`` decimal places, then to a bigint.

    The first step removes floating-point error that could make an exact half round either way.
    """
    return F.round(F.round(value, intermediate_scale)).try_cast("long")


def rounded_percent(part: Column, total: Column, precision: int) -> Column:
    """Compute ``100 * part / total`` for integers, as ``decimal(precision, 2)``.

    Wide decimal division is slow, so it is used only for rows that could overflow a bigint.
    """
    via_bigint = rounded_quotient(part * F.lit(10_000).cast("long"), total)
    via_decimal = rounded_quotient(to_wide_decimal(part) * 10_000, total)
    return from_hundredths(
        F.when(F.abs(part) < 10**14, via_bigint).otherwise(via_decimal), precision
    )


def mean_from_total(total: Column, count: Column | int, precision: int = 6) -> Column:
    """Divide a total in hundredths by a count, returning ``decimal(precision, 2)``."""
    return from_hundredths(rounded_quotient(total, count), precision)


def rounded_mean(value: Column | str, precision: int = 6) -> Column:
    """Aggregate non-null values into their mean, as ``decimal(precision, 2)``."""
    return mean_from_total(F.sum(hundredths(value)), F.count(value), precision)


def rounded_integer_mean(value: Column | str) -> Column:
    """Aggregate non-null integers into their mean, rounded to the nearest bigint."""
    return rounded_quotient(F.sum(value), F.count(value))


def moments(value: Column | str) -> Column:
    """Aggregate non-null values, in hundredths, into a struct of summary statistics.

    The fields are ``count``, ``total`` and ``scatter``. ``scatter`` is the count times the sum of
    squared deviations from the mean, which is always an integer.
    """
    scaled_value = hundredths(value)
    count = F.count(scaled_value)
    total = F.sum(scaled_value)
    scatter = (
        exact_sum(scaled_value * scaled_value) * count - to_wide_decimal(total) * total
    )
    return F.struct(
        count.alias("count"), total.alias("total"), scatter.alias("scatter")
    )


def moments_mean(stats: Column) -> Column:
    """The mean behind :func:`moments` as ``decimal(6,2)``."""
    return mean_from_total(stats["total"], stats["count"])


def _rounded_sqrt(four_times_square: Column) -> Column:
    """Return the integer nearest to ``sqrt(x)``, given ``floor(4 * x)``."""
    return _halve_away_from_zero(F.floor(F.sqrt(four_times_square)))


def moments_stddev(stats: Column) -> Column:
    """Compute the sample stddev from :func:`moments` as ``decimal(7,2)``; null for one value."""
    denominator = to_wide_decimal(stats["count"]) * (stats["count"] - 1)
    return from_hundredths(
        _rounded_sqrt(integer_divide(stats["scatter"] * 4, denominator)), 7
    )


def _scaled_deviation(value: Column, stats: Column) -> Column:
    """Return the count times the deviation from the mean, in hundredths."""
    return hundredths(value) * stats["count"] - stats["total"]


def z_score(value: Column, stats: Column) -> Column:
    """Compute the z-score as a double using the sample stddev; null if the variance is zero."""
    count = stats["count"]
    scaled_variance = F.try_divide(stats["scatter"].cast("double") * count, count - 1)
    return F.try_divide(_scaled_deviation(value, stats), F.sqrt(scaled_variance))


def _floor_of_squared_z(value: Column, stats: Column, factor: int) -> Column:
    """Compute ``floor((factor * z) ** 2)``, falling back to doubles on 38-digit overflow."""
    deviation = to_wide_decimal(_scaled_deviation(value, stats)) * factor
    numerator = F.try_multiply(F.try_multiply(deviation, deviation), stats["count"] - 1)
    denominator = F.try_multiply(stats["scatter"], stats["count"])
    return F.coalesce(
        integer_divide(numerator, denominator),
        F.floor(F.pow(z_score(value, stats) * factor, 2)),
    )


def rounded_z_score(value: Column, stats: Column) -> Column:
    """Compute the z-score as ``decimal(7,2)``."""
    sign = F.signum(_scaled_deviation(value, stats)).cast("long")
    return from_hundredths(
        sign * _rounded_sqrt(_floor_of_squared_z(value, stats, 200)), 7
    )


def z_score_at_least(value: Column, stats: Column, threshold: float) -> Column:
    """Check whether the unrounded z-score is at least ``threshold``, which must be non-negative.

    Scores near the threshold are compared with exact integer arithmetic, the rest as doubles.
    """
    if threshold < 0:
        raise ValueError("the z-score threshold must not be negative")
    ratio = Fraction(str(threshold)).limit_denominator(10_000)
    score = z_score(value, stats)
    exact_comparison = (
        _floor_of_squared_z(value, stats, ratio.denominator) >= ratio.numerator**2
    )
    outside_tolerance = F.abs(score - threshold) > 1e-9
    return F.when(outside_tolerance, score > threshold).otherwise(
        (score >= 0) & exact_comparison
    )
