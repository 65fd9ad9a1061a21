"""The two result stores: create, append, list stored batches, merge repeats.

A store is a Parquet dataset partitioned by ``day`` (UTC date of ``ts``).
Plain Parquet has no transactions, so every write is made safe to repeat:
appends skip batch ids that are already stored, and stored rows are changed
by switching files (see ``replace``), so that a stop loses none.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.functions import utc_day
from linkstats.operators import reports as R
from linkstats.operators import speedtest as ST
from linkstats.plans.replace import change_rows, restate_rows
from linkstats.schemas import TABLE_SCHEMAS
from linkstats.session import materialize
from linkstats.sources import path_exists, read_path

STORE_NAMES = ("speedtest_store", "iperf_store")


def init_store(spark: SparkSession, path: str, name: str) -> bool:
    """Create an empty store at ``path`` if none exists; True when it was created."""
    if path_exists(spark, path, name):
        return False
    empty = spark.createDataFrame([], TABLE_SCHEMAS[name])
    empty.write.mode("append").partitionBy("day").parquet(path)
    return True


def read_store(spark: SparkSession, path: str, name: str) -> DataFrame:
    return read_path(spark, path, name)


def as_stored(rows: DataFrame, name: str) -> DataFrame:
    """Shape batch rows as stored: ``day`` from ``ts``, ``created_at`` set now, store order."""
    cols = [f.name for f in TABLE_SCHEMAS[name].fields]
    if "day" not in rows.columns:
        rows = rows.withColumn("day", utc_day("ts"))
    rows = rows.withColumn("created_at", F.current_timestamp())
    return rows.select(*[F.col(c).cast(TABLE_SCHEMAS[name][c].dataType) for c in cols])


def append_batches(rows: DataFrame, path: str, name: str) -> None:
    """Append batch rows to a store, partitioned by day, with ``created_at`` set on write.

    ``rows`` must not read the store itself (materialise it first).
    """
    as_stored(rows, name).write.mode("append").partitionBy("day").parquet(path)


def new_batches(spark: SparkSession, rows: DataFrame, path: str, name: str) -> DataFrame:
    """The rows whose batch_id is not in the store yet, computed once into the checkpoint folder."""
    if not path_exists(spark, path, name):
        return materialize(rows)
    stored = read_store(spark, path, name).select("batch_id")
    return materialize(rows.join(stored, "batch_id", "left_anti"))


def dedupe_store(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Leave one row per batch in a store, its first stored one; returns the store's new content.

    Only files that hold a repeated batch are written anew, and a stop midway loses no row
    (see ``replace``). Running it again changes nothing.
    """
    repeated = read_store(spark, path, name).groupBy("batch_id").count().where("count > 1")
    change_rows(spark, path, name, materialize(repeated.select("batch_id")), R.dedupe_store)
    return read_store(spark, path, name)


def repair_speedtest_store(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Restate stored speed-test batches from their raw documents; returns the store's new content.

    Mends batches that were stored before all of their runs had arrived, or with a run counted
    twice. Rows are neither added nor dropped: a batch stored twice is restated twice, and a
    batch without accepted documents keeps its values. ``created_at`` stays. Only files with a
    row that differs are written anew, so a second repair changes nothing.
    """
    values = [c for c in TABLE_SCHEMAS["speedtest_store"].fieldNames() if c not in ("batch_id", "created_at")]
    fresh = materialize(ST.collapse_runs(ST.accepted_runs(docs)).withColumn("day", utc_day("ts")).select("batch_id", *values))
    stored = read_store(spark, path, "speedtest_store").select("batch_id", F.struct(*values).alias("stored"))
    wrong = (stored.join(fresh.select("batch_id", F.struct(*values).alias("fresh")), "batch_id")
             .where(~F.col("stored").eqNullSafe(F.col("fresh"))).select("batch_id").distinct())
    restate_rows(spark, path, "speedtest_store", fresh.join(wrong, "batch_id", "left_semi"))
    return read_store(spark, path, "speedtest_store")


def append_quarantine(spark: SparkSession, rejects: DataFrame, path: str, key: list[str]) -> None:
    """Append rejected input to a quarantine dataset, skipping keys already quarantined.

    Nothing is written when there is nothing to append.
    """
    try:
        seen = spark.read.schema(rejects.schema).parquet(path).select(*key)
        rejects = materialize(rejects.join(seen, key, "left_anti"))
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
    if not rejects.isEmpty():
        rejects.write.mode("append").parquet(path)
