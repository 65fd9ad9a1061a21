"""Stored rows are changed without a moment at which one is missing."""

import os

import pytest
from pyspark.sql import functions as F

from linkstats.operators import reports as R
from linkstats.plans import measurements, replace, store
from linkstats.sources import read_path, read_table


def _copy(spark, tables, name, dest):
    read_table(spark, tables, name).write.partitionBy("day").parquet(dest)
    return dest


def _rows(df):
    """All values, with NaN told from null."""
    def shown(v):
        return "NaN" if v != v else round(v, 9) if isinstance(v, float) else v
    return sorted((tuple(map(shown, r)) for r in df.collect()), key=repr)


def test_a_stop_at_any_rename_loses_no_row(spark, sf0001, scratch, monkeypatch):
    name = "iperf_store"
    original = read_table(spark, sf0001, name).where("day < '2026-03-12' or day is null")
    later = F.col("created_at") + F.expr("interval 1 day")
    original = original.union(original.dropDuplicates(["day"]).limit(4).withColumn("created_at", later)).cache()
    want = _rows(R.dedupe_store(original).select(original.columns))
    ids = {r["batch_id"] for r in original.collect()}
    whole_move = replace.TableFolder.move
    allowed, stopped = 0, True
    while stopped:
        path = f"{scratch}/{allowed}"
        original.coalesce(1).write.partitionBy("day").parquet(path)
        left = [allowed]

        def move(self, *names, left=left):
            if not left[0]:
                raise KeyboardInterrupt
            left[0] -= 1
            whole_move(self, *names)

        monkeypatch.setattr(replace.TableFolder, "move", move)
        try:
            store.dedupe_store(spark, path, name)
            stopped = False
        except KeyboardInterrupt:
            pass
        monkeypatch.setattr(replace.TableFolder, "move", whole_move)
        assert {r["batch_id"] for r in read_path(spark, path, name).collect()} == ids
        assert _rows(store.dedupe_store(spark, path, name).select(original.columns)) == want
        allowed += 1 if allowed < 4 else 3
    assert allowed > 4


def test_only_files_with_repeats_are_written_anew(spark, sf0001, scratch):
    path = _copy(spark, sf0001, "speedtest_store", f"{scratch}/s")
    store.dedupe_store(spark, path, "speedtest_store")
    files = {f for _, _, names in os.walk(path) for f in names}
    store.dedupe_store(spark, path, "speedtest_store")
    assert files == {f for _, _, names in os.walk(path) for f in names}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_repair_restates_from_raw_documents(spark, data_root, scratch, tables):
    tables = os.path.join(data_root, tables)
    path = _copy(spark, tables, "speedtest_ingested", f"{scratch}/s")
    before = read_table(spark, tables, "speedtest_ingested")
    got = _rows(store.repair_speedtest_store(spark, read_table(spark, tables, "speedtest_docs"), path).select(before.columns))
    fresh = {r["batch_id"]: r.asDict() for r in measurements.collapse_speedtest(spark, tables).collect()}
    want = []
    for row in before.collect():
        new = fresh.get(row["batch_id"])
        values = row.asDict()
        if new:
            values |= {k: v for k, v in new.items() if k in values}
            values["day"] = new["ts"] and new["ts"].date()
        want.append(tuple("NaN" if v != v else round(v, 9) if isinstance(v, float) else v
                          for v in (values[c] for c in before.columns)))
    assert got == sorted(want, key=repr) and got != _rows(before)
    again = store.repair_speedtest_store(spark, read_table(spark, tables, "speedtest_docs"), path)
    assert _rows(again.select(before.columns)) == got


def test_restated_rows_keep_their_time_of_storage(spark, sf0001, scratch):
    path = _copy(spark, sf0001, "iperf_store", f"{scratch}/s")
    before = {r["batch_id"]: r["created_at"] for r in read_path(spark, path, "iperf_store").collect()}
    some = read_path(spark, path, "iperf_store").dropDuplicates(["batch_id"]).limit(3)
    new = some.withColumn("download_mbps", F.lit(1.25)).drop("created_at")
    ids = [r["batch_id"] for r in new.collect()]
    replace.restate_rows(spark, path, "iperf_store", new.where(F.col("batch_id").isin(ids)))
    after = read_path(spark, path, "iperf_store").collect()
    assert {r["batch_id"]: r["created_at"] for r in after}.keys() == before.keys()
    assert all(r["download_mbps"] == 1.25 for r in after if r["batch_id"] in ids)
