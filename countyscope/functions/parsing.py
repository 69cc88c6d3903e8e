"""Strict numeric parsing of raw strings. Unparseable values become null."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructType

from countyscope.domain import WITHHELD_SENTINEL_THRESHOLD

# Spark's built-in cast would also accept "7.5d", "NaN", "Infinity" and hexadecimal floats.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_INTEGER_PATTERN = r"\A *+[+-]?+[0-9]{1,18} *+\z"
_YEAR_PATTERN = r"\A[0-9]{4}\z"


def nan_to_null(value: Column | str) -> Column:
    return F.nanvl(value, F.lit(None).cast("double"))


def finite_or_null(value: Column) -> Column:
    """Replace infinities and NaN (which Spark sorts above infinity) with null."""
    return F.when(F.abs(value) < math.inf, value)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal as a double, allowing a sign, exponent and surrounding spaces."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_year(text: Column) -> Column:
    """Parse a string of exactly four digits as an int."""
    return F.when(text.rlike(_YEAR_PATTERN), text.try_cast("int"))


def is_integer_string(text: Column) -> Column:
    """Check for an optionally signed integer of up to 18 digits, which always fits a bigint."""
    return text.rlike(_INTEGER_PATTERN)


def mask_withheld(value: Column) -> Column:
    """Replace the large negative sentinels for withheld census values with null."""
    return F.when(value >= WITHHELD_SENTINEL_THRESHOLD, value)


def outside_percent_range(value: Column | str) -> Column:
    """Check whether a value is below 0 or above 100; null for null and NaN."""
    return ~nan_to_null(value).between(0, 100)


def parse_columns(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the string columns that ``schema`` declares as doubles (numbers) or ints (years).

    The doubles are parsed in a single array transform. Repeating the parser for each of thirty
    columns would make the generated method too large for the JVM to compile.
    """
    double_columns = [field.name for field in schema if field.dataType == DoubleType()]
    year_columns = [field.name for field in schema if field.dataType == IntegerType()]
    parsed_doubles = {
        name: F.col("_numbers")[index] for index, name in enumerate(double_columns)
    }
    return (
        raw_df.withColumn(
            "_numbers", F.transform(F.array(*double_columns), parse_number)
        )
        .withColumns(
            parsed_doubles | {name: parse_year(F.col(name)) for name in year_columns}
        )
        .drop("_numbers")
    )
