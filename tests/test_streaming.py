"""Streams equal their batch forms across several micro-batches and a restart.

All inputs here are made up for the tests.
"""

import datetime
import json

import pytest

from linkstats.operators import iperf as IP
from linkstats.operators import reports as R
from linkstats.operators import speedtest as ST
from linkstats.plans.ingest import ingest_iperf_legs
from linkstats.schemas import IPERF_LEGS, PING_CAPTURES, SPEEDTEST_DOCS, SPEEDTEST_STORE, IPERF_STORE
from linkstats.sources import read_path
from linkstats.streaming import ingest as SI
from linkstats.streaming import ping as SP
from linkstats.streaming import timeline as STL
from linkstats.streaming.staging import stage_rows

T0 = datetime.datetime(2026, 3, 1, 12, 0, 0)


def _land(spark, rows, schema, landing):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)


def _stream(spark, schema, landing):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)


def _rows(df):
    def norm(v):
        return round(v, 9) if isinstance(v, float) else v
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def _capture(session, seq, latency, minutes=0):
    ts = T0 + datetime.timedelta(seconds=seq, minutes=minutes)
    if latency is None:
        return (session, "h1", seq, ts, 1, "PING h1\n\n--- stats ---\n")
    return (session, "h1", seq, ts, 0, f"PING h1\n64 bytes from 192.0.2.9: time={latency} ms\n")


# Three deliveries: in order, then a gap, then late, repeated and out-of-order samples.
PARTS = [
    [_capture("a", 1, 10.0), _capture("a", 2, None), _capture("a", 3, 12.5), _capture("b", 1, 5.0)],
    [_capture("a", 6, 20.0), _capture("a", 7, None), _capture("b", 3, 7.0)],
    [_capture("a", 4, 11.0, minutes=90), _capture("a", 3, 12.5), _capture("b", 2, None),
     _capture("a", 5, None), _capture("a", 8, 19.0)],
]


def _plan(spark, build):
    """The plan of ``build()`` as for tables too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        return build()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_reading_the_monitor_does_not_sort_all_samples(spark, scratch):
    SP.monitor_batch(spark.createDataFrame(PARTS[0], PING_CAPTURES), scratch, 0)
    plan = _plan(spark, lambda: SP.current_monitor(spark, scratch))
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_a_micro_batch_does_not_sort_all_staged_rows(spark, scratch):
    rows = spark.createDataFrame(PARTS[0], PING_CAPTURES)
    plan = _plan(spark, lambda: stage_rows(rows, scratch, 0, ["session_id"]))
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def _store_row(batch_id, second, server, dl):
    ts = T0 + datetime.timedelta(seconds=second)
    return (batch_id, "SpeedTest", ts, 1, server, "L", "192.0.2.1", dl, dl / 2, 10.0, 1.0, 2.0,
            float("nan"), "u", T0, ts.date())


def test_timeline_stream_equals_batch(spark, scratch):
    st_rows = [[_store_row("s1", 0, "A", 100.0), _store_row("s2", 0, None, 50.0)],
               [_store_row("s3", 0, "B", 30.0), _store_row("s1", 0, "A", 100.0)],
               [_store_row("s4", 5, None, 80.0)]]
    ip_row = ("i1", "iPerf3", "h", T0, 900.0, 20.0, 10, 10, T0, T0.date())
    st_land, ip_land, out = f"{scratch}/st", f"{scratch}/ip", f"{scratch}/out"
    _land(spark, [ip_row], IPERF_STORE, ip_land)
    once = {"availableNow": True}
    for i, part in enumerate(st_rows):
        _land(spark, part, SPEEDTEST_STORE, st_land)
        STL.start_timeline(_stream(spark, SPEEDTEST_STORE, st_land),
                           _stream(spark, IPERF_STORE, ip_land), out, f"{scratch}/c", once).awaitTermination()
    got = STL.current_timeline(spark, out)
    want = R.timeline(spark.createDataFrame([r for p in st_rows for r in p], SPEEDTEST_STORE),
                      spark.createDataFrame([ip_row], IPERF_STORE))
    assert _rows(got) == _rows(want)


def _doc(batch_id, run_no, server, bandwidth, second):
    payload = json.dumps({
        "timestamp": (T0 + datetime.timedelta(seconds=second)).isoformat() + "Z",
        "ping": {"latency": 10.0 + run_no, "jitter": 1.0},
        "download": {"bandwidth": bandwidth, "latency": {"jitter": 2.0}},
        "upload": {"bandwidth": bandwidth // 2, "latency": {"jitter": None}},
        "interface": {"externalIp": "192.0.2.1"},
        "server": {"id": 7, "name": server, "location": "X"},
        "result": {"url": "https://example.invalid/r"}})
    return (batch_id, run_no, payload)


def test_speedtest_ingest_stream_equals_batch(spark, scratch):
    parts = [[_doc("b1", 1, "A", 12500000, 0), _doc("b2", 1, "B", 2500000, 60)],
             [_doc("b1", 2, "A", 11250000, 30), ("b3", 1, "not json")],
             [_doc("b2", 2, "C", 5000000, 90), _doc("b1", 2, "A", 11250000, 30),
              _doc("b0", 1, "A", 1000000, 0)]]
    landing, store, q, ck = (f"{scratch}/in", f"{scratch}/store", f"{scratch}/q", f"{scratch}/ck")
    once = {"availableNow": True}
    _land(spark, parts[0], SPEEDTEST_DOCS, landing)
    SI.start_speedtest_ingest(_stream(spark, SPEEDTEST_DOCS, landing), store, q, ck,
                              trigger=once).awaitTermination()
    _land(spark, parts[1], SPEEDTEST_DOCS, landing)
    _land(spark, parts[2], SPEEDTEST_DOCS, landing)
    SI.start_speedtest_ingest(_stream(spark, SPEEDTEST_DOCS, landing), store, q, ck,
                              trigger=once).awaitTermination()
    got = read_path(spark, store, "speedtest_store").drop("created_at", "day")
    docs = spark.createDataFrame([r for p in parts for r in p], SPEEDTEST_DOCS)
    want = ST.collapse_runs(ST.accepted_runs(docs)).drop("runs")
    assert _rows(got.select(*want.columns)) == _rows(want)
    assert [r.batch_id for r in spark.read.parquet(q).collect()] == ["b3"]


def test_iperf_ingest_stream_equals_batch(spark, scratch):
    def leg(b, run, rev, err=None, bps=1e8):
        return (b, run, "h", rev, err, 1772354765 + run * 20 + (0 if rev else 10), 10, bps, bps)
    parts = [[leg("i1", 1, True), leg("i1", 1, False)],
             [leg("i1", 2, True, bps=2.345e6), leg("i2", 1, True, err="refused")],
             [leg("i1", 2, False), leg("i2", 1, False), leg("i1", 1, True), leg("i3", 1, True)]]
    landing, store, q, ck = (f"{scratch}/in", f"{scratch}/store", f"{scratch}/q", f"{scratch}/ck")
    once = {"availableNow": True}
    for part in parts:
        _land(spark, part, IPERF_LEGS, landing)
        SI.start_iperf_ingest(_stream(spark, IPERF_LEGS, landing), store, q, ck,
                              trigger=once).awaitTermination()
    SI.quarantine_unpaired(spark, q, SI.default_staging(ck))
    got = read_path(spark, store, "iperf_store").drop("created_at", "day")
    legs = spark.createDataFrame([r for p in parts for r in p], IPERF_LEGS)
    want = IP.collapse_runs(IP.pair_legs(legs)).drop("runs")
    assert _rows(got.select(*want.columns)) == _rows(want)
    rejects = {(r.batch_id, r.reason) for r in spark.read.parquet(q).collect()}
    assert rejects == {("i2", "leg_error"), ("i3", "missing_leg")}
    assert [(r.batch_id, r.reverse, r.error) for r in spark.read.parquet(f"{q}_legs").collect()] == [("i2", True, "refused")]


def test_late_runs_restate_their_stored_batch(spark, scratch):
    store, q, staged = f"{scratch}/store", f"{scratch}/q", f"{scratch}/staged"
    old = _store_row("b0", 0, "A", 7.0)
    spark.createDataFrame([old], SPEEDTEST_STORE).write.partitionBy("day").parquet(store)
    since = SI.begun_at(spark, staged)
    assert SI.begun_at(spark, staged) == since

    def take(epoch, *docs):
        SI.take_documents(spark.createDataFrame(docs, SPEEDTEST_DOCS), epoch, store, q, staged, since)
        rows = read_path(spark, store, "speedtest_store").collect()
        assert len({r.batch_id for r in rows}) == len(rows)
        return {r.batch_id: (r.download_mbps, r.server_name) for r in rows}

    assert take(0, _doc("b1", 2, "B", 12_500_000, 30), _doc("b2", 1, "C", 12_500_000, 0)) == {
        "b0": (7.0, "A"), "b1": (100.0, "B"), "b2": (100.0, "C")}
    # A late first run changes mean and attributes; a batch of before the stream stays.
    late = [_doc("b1", 1, "A", 25_000_000, 0), _doc("b0", 1, "Z", 25_000_000, 0), _doc("b1", 2, "B", 12_500_000, 30)]
    want = {"b0": (7.0, "A"), "b1": (150.0, "A"), "b2": (100.0, "C")}
    assert take(1, *late) == want
    assert take(1, *late) == want  # replayed after a stop


def test_both_failed_legs_are_kept(spark, scratch):
    legs = [("i1", 1, "h", rev, err, 1772354765, 10, None, None) for rev, err in ((True, "refused"), (False, "timeout"))]
    ingest_iperf_legs(spark, spark.createDataFrame(legs, IPERF_LEGS), f"{scratch}/store", f"{scratch}/q")
    assert {(r.reverse, r.error) for r in spark.read.parquet(f"{scratch}/q_legs").collect()} == {(True, "refused"), (False, "timeout")}
    assert [r.legs for r in spark.read.parquet(f"{scratch}/q").collect()] == [2]
