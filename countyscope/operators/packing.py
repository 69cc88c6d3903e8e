"""Dictionary encoding to keep repeated strings out of shuffles and sorts.

Parquet stores a repeated label once, but a shuffle serializes it in every row. A table that is
mostly labels grows tenfold when shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum dictionary size. The most frequent combinations are encoded; the rest remain strings.
NUMBERED_LABELS = 256


class LabelEncoder:
    """Losslessly dictionary-encodes combinations of string ``columns`` as integer codes.

    Building the dictionary takes an extra pass over ``df``, so it should be materialized. Spark
    skips that pass if the result uses none of the columns. Rows outside ``df`` can also be encoded.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str]):
        self._columns = [name for name in columns if name in df.columns]
        counts = df.groupBy(*self._columns).count()
        most_frequent = counts.orderBy(F.desc("count"), *self._columns).limit(
            NUMBERED_LABELS
        )
        self._listed = most_frequent.agg(
            F.sort_array(F.collect_list(F.struct(*self._columns)))
        )

    def pack(self, df: DataFrame) -> DataFrame:
        if not self._columns:
            return df
        labels = F.struct(*self._columns)
        label_code = F.array_position(self._listed.scalar(), labels).cast("int")
        return (
            df.withColumn("_label_no", label_code)
            .withColumn("_labels", F.when(F.col("_label_no") == 0, labels))
            .drop(*self._columns)
        )

    def unpack(self, encoded_df: DataFrame) -> DataFrame:
        """Decode the string columns and append them after the other columns."""
        if not self._columns:
            return encoded_df
        labels = F.coalesce(
            "_labels", F.get(self._listed.scalar(), F.col("_label_no") - 1)
        )
        decoded_df = encoded_df.withColumn("_labels", labels).select("*", "_labels.*")
        return decoded_df.drop("_label_no", "_labels")
