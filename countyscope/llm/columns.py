"""Column expressions shared by the corpus operators."""

import math
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name), F.lit(""))


def extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return F.size(extract_words(text)).cast("long")


def fingerprint(*cols: Column | str) -> Column:
    """Return a 128-bit hash of the columns for use as a compact shuffle or join key."""
    return F.struct(
        F.xxhash64(*cols).alias("high"), F.xxhash64(F.lit(1), *cols).alias("low")
    )


def row_key(id_col: str, content: Column) -> Column:
    """Build a join key for rows whose id may be null or duplicated. Keys sort by id, nulls last.

    Rows share a key only if both id and content match, so duplicate content causes no hot key.
    """
    return F.struct(
        F.col(id_col).isNull().alias("missing"),
        F.col(id_col).alias("id"),
        F.xxhash64(content).alias("mark"),
    )


def all_finite(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, infinite or NaN component."""
    is_finite = F.forall(
        vector, lambda component: F.abs(component.cast("double")) < math.inf
    )
    return F.coalesce(is_finite, F.lit(False))


def packed() -> Column:
    """Pack all input columns into a ``row`` struct to avoid collisions with temporary columns."""
    return F.struct("*").alias("row")


def unpack_columns(df: DataFrame, *added_cols: str) -> DataFrame:
    """Expand the :func:`packed` struct and append ``added_cols``, replacing same-named columns."""
    temp_col = f"added_{uuid.uuid4().hex}"
    return (
        df.select("row.*", F.struct(*added_cols).alias(temp_col))
        .drop(*added_cols)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def block_pairs(block: Column, num_blocks: Column) -> Column:
    """Generate one row per tile, pairing ``block`` with each of the first ``num_blocks`` blocks."""
    return F.inline(
        F.transform(
            F.sequence(F.lit(0), num_blocks - 1),
            lambda other: F.struct(
                F.least(block, other).alias("low"),
                F.greatest(block, other).alias("high"),
            ),
        )
    )
