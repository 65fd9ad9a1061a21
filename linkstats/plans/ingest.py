"""Whole ingest jobs: raw measurements to one averaged stored row per new batch.

Speed test: documents -> accepted runs (rejects quarantined with a reason)
-> one row per batch -> appended to the speed-test store.
iPerf: legs -> paired runs (failed legs and unpaired runs quarantined) ->
one row per batch -> appended to the iPerf store.

Batches already in the store are skipped, so a rerun after a stop appends
no batch twice. Empty input writes nothing.
"""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.functions import utc_day
from linkstats.operators import iperf as IP
from linkstats.operators import speedtest as ST
from linkstats.plans.store import append_batches, append_quarantine, new_batches
from linkstats.sources import read_table, table_path

SPEEDTEST_OUTPUT = ["batch_id", "mode", "ts", "server_id", "server_name", "location", "client_ip",
                    "download_mbps", "upload_mbps", "latency", "idle_jitter", "download_jitter",
                    "upload_jitter", "result_url", "day"]
IPERF_OUTPUT = ["batch_id", "mode", "server_name", "ts", "download_mbps", "upload_mbps",
                "num_streams_dl", "num_streams_ul", "day"]


def ingest_speedtest_docs(spark: SparkSession, docs: DataFrame, store_path: str,
                          quarantine_path: str) -> DataFrame:
    """Ingest speed-test documents into the store at ``store_path``; returns the appended rows."""
    parsed = ST.distinct_parsed(docs).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejects = (parsed.filter(F.col("reason").isNotNull())
                   .select("batch_id", "run_no", "reason", "payload"))
        append_quarantine(spark, rejects, quarantine_path, ["batch_id", "run_no"])
        runs = parsed.filter(F.col("reason").isNull()).select(*ST.RUN_COLUMNS)
        batches = ST.collapse_runs(runs).drop("runs").withColumn("day", utc_day("ts"))
        fresh = new_batches(spark, batches, store_path, "speedtest_store")
    finally:
        parsed.unpersist()
    if not fresh.isEmpty():
        append_batches(fresh, store_path, "speedtest_store")
    return fresh.select(*SPEEDTEST_OUTPUT)


def quarantine_failed_legs(spark: SparkSession, legs: DataFrame, quarantine_path: str) -> None:
    """Keep every failed leg with all its columns in ``<quarantine_path>_legs``."""
    failed = legs.filter(~IP.leg_accepted()).dropDuplicates(IP.LEG_KEY)
    append_quarantine(spark, failed, f"{quarantine_path.rstrip('/')}_legs", IP.LEG_KEY)


def ingest_iperf_legs(spark: SparkSession, legs: DataFrame, store_path: str,
                      quarantine_path: str) -> DataFrame:
    """Ingest iPerf legs into the store at ``store_path``; returns the appended rows.

    Runs that cannot be paired go to ``quarantine_path``, and their failed legs beside it.
    """
    quarantine_failed_legs(spark, legs, quarantine_path)
    append_quarantine(spark, IP.unpaired_runs(legs), quarantine_path, ["batch_id", "run_no"])
    batches = IP.collapse_runs(IP.pair_legs(legs)).drop("runs").withColumn("day", utc_day("ts"))
    fresh = new_batches(spark, batches, store_path, "iperf_store")
    if not fresh.isEmpty():
        append_batches(fresh, store_path, "iperf_store")
    return fresh.select(*IPERF_OUTPUT)


def ingest_speedtest(spark: SparkSession, tables_dir: str, store_path: str | None = None,
                     quarantine_path: str | None = None) -> DataFrame:
    """Ingest ``speedtest_docs`` of a table folder into its speed-test store."""
    store_path = store_path or table_path(tables_dir, "speedtest_store")
    quarantine_path = quarantine_path or table_path(tables_dir, "speedtest_quarantine")
    docs = read_table(spark, tables_dir, "speedtest_docs")
    return ingest_speedtest_docs(spark, docs, store_path, quarantine_path)


def ingest_iperf(spark: SparkSession, tables_dir: str, store_path: str | None = None,
                 quarantine_path: str | None = None) -> DataFrame:
    """Ingest ``iperf_legs`` of a table folder into its iPerf store."""
    store_path = store_path or table_path(tables_dir, "iperf_store")
    quarantine_path = quarantine_path or table_path(tables_dir, "iperf_quarantine")
    return ingest_iperf_legs(spark, read_table(spark, tables_dir, "iperf_legs"), store_path,
                             quarantine_path)
