"""The shared workspace folder for checkpoints and default job output."""

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from countyscope.storage.files import Folder


def get_shared_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, ready to take checkpoints.

    Where it is unset, a scratch folder in Spark's warehouse serves until the application ends.
    Spark removes a checkpoint once nothing refers to it, unless the session says otherwise.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if warehouse.startswith("file:") and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = Folder(spark, warehouse).new_scratch()
    if not (checkpoint_dir or "").startswith(Folder(spark, root).uri()):
        sc.setCheckpointDir(root)
    sc._conf.setIfMissing("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    return root.rstrip("/")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder under the shared root, deleted when the application exits."""
    return Folder(spark, f"{get_shared_root(spark)}/countyscope").new_scratch()


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, prefix: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared root."""
    if output_dir:
        return str(output_dir).rstrip("/")
    return f"{get_shared_root(spark)}/countyscope/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared root so that it survives executor loss."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Materialize ``df`` and compute a count or sum over it in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("metric")))
    return materialized_df, observation.get.get("metric") or 0


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet so that readers of wide rows benefit from column pruning."""
    location = f"{create_scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)
