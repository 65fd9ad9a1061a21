"""A table of arrived rows from which a micro-batch reads back only what it touches.

Each micro-batch writes its rows to a folder of its own, in buckets by key. A replayed
micro-batch overwrites that folder, so no row is staged twice. Whoever computes a result for
a key reads all rows of that key again, early or late, instead of keeping them in state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKETS = 16


def staged_rows(spark: SparkSession, staging_path: str, schema: StructType) -> DataFrame:
    """Everything staged so far, with the number of its micro-batch (``epoch``) and its ``bucket``."""
    layout = StructType([*schema]).add("epoch", "long").add("bucket", "integer")
    return spark.read.schema(layout).parquet(staging_path)


def stage_rows(rows: DataFrame, staging_path: str, epoch: int, key: list[str]) -> DataFrame:
    """Stage a micro-batch; returns all rows staged so far of the keys it holds, repeats included."""
    spark, schema = rows.sparkSession, rows.schema
    (rows.withColumn("bucket", F.pmod(F.hash(*key), F.lit(BUCKETS)))
     .write.mode("overwrite").partitionBy("bucket").parquet(f"{staging_path.rstrip('/')}/epoch={epoch}"))
    known = staged_rows(spark, staging_path, schema)
    touched = known.where(F.col("epoch") == epoch).select(*key, "bucket").distinct()
    buckets = [r["bucket"] for r in touched.select("bucket").distinct().collect()]
    own = known.where((F.col("epoch") <= epoch) & F.col("bucket").isin(buckets))
    # Only the keys of this micro-batch are held in memory; everything staged so far need not be sorted.
    return own.join(touched.select(*key).hint("shuffle_hash"), key, "left_semi").select(schema.names)


def newest(table: DataFrame, key: list[str]) -> DataFrame:
    """The last micro-batch (``epoch``) that wrote each key."""
    return table.groupBy(*key).agg(F.max("epoch").alias("epoch"))


def latest(table: DataFrame, key: list[str]) -> DataFrame:
    """The rows that the last micro-batch to write each key wrote for it."""
    return table.join(newest(table, key), [*key, "epoch"]).drop("epoch")
