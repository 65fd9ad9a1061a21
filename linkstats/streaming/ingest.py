"""Speed-test and iPerf ingest run continuously over arriving raw rows.

Nothing marks a batch as complete, and runs may arrive long after their batch was stored. So
the parsed rows are kept in a staging table (see ``staging``), and each micro-batch
(``foreachBatch``):

1. quarantines what it cannot use and stages the rest;
2. averages the batches it touched again, from all of their staged rows;
3. adds the new batches to the store and restates those it stored before, in one switch of
   files that loses no row if it is stopped.

Batches that were in the store before the stream first started are left as they are. The
query itself keeps no state but its position in the input.
"""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkstats.functions import utc_day
from linkstats.operators import iperf as IP
from linkstats.operators import speedtest as ST
from linkstats.plans.ingest import quarantine_failed_legs
from linkstats.plans.replace import TableFolder, finish_switch, restate_rows
from linkstats.plans.store import append_quarantine, as_stored, init_store, read_store
from linkstats.schemas import IPERF_LEGS, SPEEDTEST_RUN, TABLE_SCHEMAS
from linkstats.session import materialize
from linkstats.streaming.staging import stage_rows, staged_rows

BEGUN = "_begun"


def begun_at(spark: SparkSession, staging_path: str) -> int:
    """When the stream first started, in microseconds; recorded on the first call."""
    folder = TableFolder(spark, staging_path)
    if not folder.holds(BEGUN):
        folder.save(BEGUN, str(time.time_ns() // 1000))
    return int(folder.text(BEGUN))


def put_batches(batches: DataFrame, store_path: str, name: str, since: int) -> None:
    """Add batch rows to a store, or restate those that were stored at ``since`` or later.

    Batches stored earlier are left alone, and so are rows that would not change.
    """
    spark = batches.sparkSession
    init_store(spark, store_path, name)
    finish_switch(spark, store_path)
    values = [c for c in TABLE_SCHEMAS[name].fieldNames() if c not in ("batch_id", "created_at")]
    batches = materialize(batches.withColumn("day", utc_day("ts")).select("batch_id", *values))
    stored = read_store(spark, store_path, name).select(
        "batch_id", F.struct(*values).alias("stored"), (F.unix_micros("created_at") < since).alias("before"))
    met = materialize(batches.select("batch_id", F.struct(*values).alias("new")).join(stored, "batch_id")
                      .groupBy("batch_id").agg(F.bool_or("before").alias("before"),
                                               F.bool_or(~F.col("new").eqNullSafe(F.col("stored"))).alias("differs")))
    added = materialize(as_stored(batches.join(met, "batch_id", "left_anti"), name))
    late = batches.join(met.where("differs and not before"), "batch_id", "left_semi")
    restate_rows(spark, store_path, name, late, None if added.isEmpty() else added)


def take_documents(docs: DataFrame, epoch: int, store_path: str, quarantine_path: str, staging_path: str,
                   since: int) -> None:
    """Ingest one micro-batch of speed-test documents."""
    parsed = materialize(ST.distinct_parsed(docs))
    rejects = parsed.where("reason is not null").select("batch_id", "run_no", "reason", "payload")
    append_quarantine(docs.sparkSession, rejects, quarantine_path, ["batch_id", "run_no"])
    runs = parsed.where("reason is null").select(SPEEDTEST_RUN.fieldNames())
    known = stage_rows(runs, staging_path, epoch, ["batch_id"]).dropDuplicates(["batch_id", "run_no"])
    put_batches(ST.collapse_runs(known), store_path, "speedtest_store", since)


def take_legs(legs: DataFrame, epoch: int, store_path: str, quarantine_path: str, staging_path: str, since: int) -> None:
    """Ingest one micro-batch of iPerf legs."""
    quarantine_failed_legs(legs.sparkSession, legs, quarantine_path)
    known = stage_rows(legs.dropDuplicates(IP.LEG_KEY), staging_path, epoch, ["batch_id"])
    put_batches(IP.collapse_runs(IP.pair_legs(known)), store_path, "iperf_store", since)


def quarantine_unpaired(spark: SparkSession, quarantine_path: str, staging_path: str) -> None:
    """Quarantine the iPerf runs that have no pair of good legs so far.

    A missing leg may still arrive, so this is for the end of a delivery. If the leg comes
    later, its run is stored all the same.
    """
    legs = staged_rows(spark, staging_path, IPERF_LEGS)
    append_quarantine(spark, IP.unpaired_runs(legs), quarantine_path, IP.RUN_KEY)


def _start(rows: DataFrame, take: Callable[..., None], store_path: str, quarantine_path: str, checkpoint_path: str,
           staging_path: str | None, trigger: dict | None) -> StreamingQuery:
    staging_path = staging_path or default_staging(checkpoint_path)
    since = begun_at(rows.sparkSession, staging_path)

    def process(batch: DataFrame, epoch: int) -> None:
        if not batch.isEmpty():
            take(batch, epoch, store_path, quarantine_path, staging_path, since)

    return (rows.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_path)
            .trigger(**(trigger or {"processingTime": "10 seconds"})).start())


def default_staging(checkpoint_path: str) -> str:
    """Where a query stages its rows unless told otherwise: beside its checkpoint."""
    return f"{checkpoint_path.rstrip('/')}-staged"


def start_speedtest_ingest(docs: DataFrame, store_path: str, quarantine_path: str, checkpoint_path: str,
                           staging_path: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Start the speed-test ingest over a stream of documents."""
    return _start(docs, take_documents, store_path, quarantine_path, checkpoint_path, staging_path, trigger)


def start_iperf_ingest(legs: DataFrame, store_path: str, quarantine_path: str, checkpoint_path: str,
                       staging_path: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Start the iPerf ingest over a stream of legs."""
    return _start(legs, take_legs, store_path, quarantine_path, checkpoint_path, staging_path, trigger)
