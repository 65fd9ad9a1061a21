import datetime
import glob
import os

from pyspark.sql import functions as F

from linkstats.plans import ingest, migrate, store
from linkstats.plans import measurements as M
from linkstats.sources import read_path, read_table


def _copy(spark, tables, name, dest):
    read_table(spark, tables, name).write.mode("overwrite").partitionBy("day").parquet(dest)
    return dest


def _rows(df, cols):
    def norm(v):
        return round(v, 9) if isinstance(v, float) else v
    return sorted(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def test_ingest_speedtest_appends_new_batches_once(spark, sf001, scratch):
    st = _copy(spark, sf001, "speedtest_store", f"{scratch}/st")
    before = read_path(spark, st, "speedtest_store").count()
    out = ingest.ingest_speedtest(spark, sf001, st, f"{scratch}/q")
    stored_ids = read_table(spark, sf001, "speedtest_store").select("batch_id")
    want = M.collapse_speedtest(spark, sf001).join(stored_ids, "batch_id", "left_anti")
    assert out.count() == want.count() > 0
    cols = ["batch_id", "server_name", "download_mbps", "latency"]
    assert _rows(out, cols) == _rows(want, cols)
    after = read_path(spark, st, "speedtest_store")
    assert after.count() == before + out.count()
    assert after.filter(F.col("created_at").isNull()).count() == 0
    again = ingest.ingest_speedtest(spark, sf001, st, f"{scratch}/q")
    assert again.count() == 0
    assert read_path(spark, st, "speedtest_store").count() == before + out.count()
    rejects = spark.read.parquet(f"{scratch}/q")
    assert rejects.count() == M.speedtest_rejects(spark, sf001).count()


def test_ingest_iperf_appends_new_batches_once(spark, sf001, scratch):
    ip = _copy(spark, sf001, "iperf_store", f"{scratch}/ip")
    out = ingest.ingest_iperf(spark, sf001, ip, f"{scratch}/q")
    stored_ids = read_table(spark, sf001, "iperf_store").select("batch_id")
    want = M.collapse_iperf(spark, sf001).join(stored_ids, "batch_id", "left_anti")
    cols = ["batch_id", "ts", "download_mbps", "num_streams_dl"]
    assert _rows(out, cols) == _rows(want, cols)
    assert ingest.ingest_iperf(spark, sf001, ip, f"{scratch}/q").count() == 0


def test_migration_runs_once(spark, sf001, scratch):
    st = _copy(spark, sf001, "speedtest_store", f"{scratch}/st")
    ip = _copy(spark, sf001, "iperf_store", f"{scratch}/ip")
    first = {r.path: r.outcome for r in migrate.migrate_legacy_csv(spark, sf001, st, ip).collect()}
    migrated = [p for p, o in first.items() if o == "migrated"]
    assert migrated
    second = {r.path: r.outcome for r in migrate.migrate_legacy_csv(spark, sf001, st, ip).collect()}
    assert all(second[p] == "already_stored" for p in migrated)
    assert {p for p, o in second.items() if o == "migrated"} == set()
    stored = read_path(spark, st, "speedtest_store").unionByName(read_path(spark, ip, "iperf_store"),
                                                                allowMissingColumns=True)
    assert stored.filter(F.col("batch_id").isin(migrated)).count() == len(migrated)


def test_bootstrap_migrates_only_into_empty_stores(spark, sf001, scratch):
    st, ip = f"{scratch}/new_st", f"{scratch}/new_ip"
    row = migrate.bootstrap_store(spark, sf001, st, ip).first()
    assert (row.speedtest_rows, row.iperf_rows, row.migrated) == (0, 0, True)
    n = read_path(spark, st, "speedtest_store").count() + read_path(spark, ip, "iperf_store").count()
    assert n > 0
    row = migrate.bootstrap_store(spark, sf001, st, ip).first()
    assert row.migrated is False and row.speedtest_rows + row.iperf_rows == n


def test_dedupe_is_idempotent(spark, sf001, scratch):
    st = _copy(spark, sf001, "speedtest_store", f"{scratch}/st")
    raw = read_table(spark, sf001, "speedtest_store")
    merged = store.dedupe_store(spark, st, "speedtest_store")
    assert merged.count() == raw.select("batch_id").distinct().count()
    once = _rows(read_path(spark, st, "speedtest_store"), ["batch_id", "created_at"])
    store.dedupe_store(spark, st, "speedtest_store")
    assert _rows(read_path(spark, st, "speedtest_store"), ["batch_id", "created_at"]) == once
    first = raw.groupBy("batch_id").agg(F.min("created_at").alias("created_at"))
    assert once == _rows(first, ["batch_id", "created_at"])
    assert os.path.isdir(st) and any(d.startswith("day=") for d in os.listdir(st))
