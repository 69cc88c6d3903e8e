"""Deployment-wide options, read from the Spark session like any other Spark setting."""

from pyspark.sql import SparkSession

KEY_WIDTH_CONF = "spark.countyscope.keyWidth"
BROADCAST_BYTES_CONF = "spark.countyscope.broadcastBytes"


def get_key_width(spark: SparkSession) -> int:
    """Return the county key length, including the two state digits (5 for standard FIPS codes)."""
    return int(spark.conf.get(KEY_WIDTH_CONF, "11"))


def get_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(96 * 1024 * 1024)))
