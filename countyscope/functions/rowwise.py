"""Row-wise arithmetic across columns."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from countyscope.functions.exact import hundredths, mean_from_total
from countyscope.functions.parsing import finite_or_null


def sum_columns(columns: Iterable[Column]) -> Column:
    """Sum the columns, returning null if any of them is null."""
    return reduce(operator.add, columns)


def sum_zero_filled(columns: Iterable[Column | str]) -> Column:
    """Sum the columns, treating null as zero."""
    return sum_columns(F.coalesce(column, F.lit(0)) for column in columns)


def mean_zero_filled(columns: Sequence[Column | str]) -> Column:
    """The exact mean of two-place decimals in which null counts as zero, as ``decimal(6,2)``."""
    return mean_from_total(sum_zero_filled(map(hundredths, columns)), len(columns))


def percent_half_even(part: Column, total: Column) -> Column:
    """Compute ``100 * part / total`` for doubles, rounded half-even to two decimal places.

    Returns null if the result is undefined. Decimal arithmetic keeps the quotient exact for any
    population count; values outside the decimal range fall back to doubles.
    """
    decimal_pct = F.try_divide(
        part.try_cast("decimal(18,6)") * 100, total.try_cast("decimal(18,6)")
    )
    double_pct = F.rint(F.try_divide(part, total) * 10_000) / 100
    return F.coalesce(
        F.bround(decimal_pct, 2).cast("double"), finite_or_null(double_pct)
    )
