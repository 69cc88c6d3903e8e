"""County FIPS keys: fixed-width digit strings with significant leading zeros."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from countyscope.domain import STATE_CODES, STATE_DIGITS


def pad_or_truncate_key(key: Column, width: int) -> Column:
    """Left-pad with zeros, or truncate on the right, to exactly ``width`` characters."""
    return F.lpad(key.cast("string"), width, "0")


def zero_fill(key: Column, width: int) -> Column:
    """Left-pad with zeros without truncating, so that an overlong key still fails validation."""
    return F.when(F.length(key) >= width, key).otherwise(
        pad_or_truncate_key(key, width)
    )


def county_key(state: Column, county: Column, width: int) -> Column:
    """Concatenate the zero-padded state and county codes into one key."""
    return F.concat(
        zero_fill(state, STATE_DIGITS), zero_fill(county, width - STATE_DIGITS)
    )


def is_wellformed_key(key: Column, width: int) -> Column:
    """Check whether the key is exactly ``width`` ASCII digits; null for a null key."""
    return key.rlike(rf"\A[0-9]{{{width}}}\z")


def state_code(key: Column) -> Column:
    return F.substring(key, 1, STATE_DIGITS)


def has_valid_state(key: Column) -> Column:
    return state_code(key).isin(*STATE_CODES)
