"""Session helpers: where jobs may put intermediate data."""

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster (``spark.checkpoint.dir``).

    Jobs cut lineage and stage intermediate tables only here, never in a
    machine-local temporary folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/linkstats-{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the reliable checkpoint folder and cut its lineage.

    Used before a job writes to a table it also reads, so that the result no
    longer depends on the table being replaced or appended to.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
