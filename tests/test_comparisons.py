"""Comparisons of measurements, on small rows made up for the tests."""

import collections
import datetime as dt
import json
import random

import pytest

from linkstats.operators import comparisons as C
from linkstats.plans import comparisons as plans
from linkstats.plans.measurements import collapse_speedtest
from linkstats.sources import read_table
from tests.rules_speedtest import parse

NOON = dt.datetime(2026, 3, 1, 12)
NAN = float("nan")


def at(hours):
    return NOON + dt.timedelta(hours=hours)


def tuples(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_store_drift_names_changed_columns(spark):
    schema = "batch_id string, server_name string, download_mbps double, upload_mbps double, created_at timestamp"
    store = spark.createDataFrame([
        ("same", "a", 100.0, NAN, NOON), ("close", "a", 100.00001, 1.0, NOON),
        ("partial", "a", 90.0, 1.0, NOON), ("partial", "a", 100.0, 1.0, at(1)),
        ("name", None, 100.0, NAN, NOON), ("gone", "a", 1.0, 1.0, NOON)], schema)
    fresh = spark.createDataFrame([
        ("same", "a", 100.0, None, 2), ("close", "a", 100.0, 1.0, 2), ("partial", "a", 100.0, 1.0, 3),
        ("name", "b", 100.0, 5.0, 1)],
        "batch_id string, server_name string, download_mbps double, upload_mbps double, runs long")
    assert tuples(C.store_drift(store, fresh, "speedtest")) == [
        ("speedtest", "name", NOON, "server_name,upload_mbps", 1, 100.0, 100.0, None, 5.0),
        ("speedtest", "partial", NOON, "download_mbps", 3, 90.0, 100.0, 1.0, 1.0)]


def test_server_switch_weighs_batches_equally(spark):
    runs = spark.createDataFrame([
        ("x", 1, 1, 100.0), ("x", 2, 2, 50.0), ("x", 3, 1, 80.0), ("x", 4, None, 1.0),
        ("y", 1, 1, 30.0), ("y", 2, 2, 40.0), ("y", 3, 2, 60.0), ("y", 4, 3, None),
        ("unknown first", 1, None, 5.0), ("unknown first", 2, 1, 5.0), ("single", 1, 1, 5.0)],
        "batch_id string, run_no long, server_id long, download_mbps double")
    assert tuples(C.server_switch_impact(runs)) == [(1, 2, 2, 60.0, 50.0, -10.0)]


def test_history_is_strictly_earlier(spark):
    rows = [("late", "c", 1, at(2), 30.0), ("a", "c", 1, NOON, 100.0), ("b", "c", 1, NOON, 20.0),
            ("other", "c", 2, at(3), 5.0), ("untimed", "c", 1, None, 5.0)]
    batches = spark.createDataFrame(
        rows, "batch_id string, client_ip string, server_id long, ts timestamp, download_mbps double")
    assert [r[0:1] + r[5:] for r in tuples(C.download_vs_history(batches))] == [
        ("a", 0, None, None), ("b", 0, None, None), ("late", 2, 60.0, 0.5), ("other", 0, None, None)]


def test_history_carries_over_days(spark):
    """Every batch of a long history equals a plain search through all earlier ones."""
    rng = random.Random(5)
    rows = [(str(i), "c", rng.randrange(2), at(rng.randrange(0, 120, 6)), float(rng.randrange(3))) for i in range(80)]
    batches = spark.createDataFrame(
        rows, "batch_id string, client_ip string, server_id long, ts timestamp, download_mbps double")
    got = {r.batch_id: (r.earlier_batches, r.earlier_download_mbps, r.ratio) for r in C.download_vs_history(batches).collect()}
    for batch_id, _, server, ts, mbps in rows:
        past = [r[4] for r in rows if r[2] == server and r[3] < ts]
        usual = sum(past) / len(past) if past else None
        assert got[batch_id] == (len(past), pytest.approx(usual), pytest.approx(mbps / usual) if usual else None)


BATCH = "client_ip string, server_id long, ts timestamp, download_mbps double, upload_mbps double, latency double"


def test_busy_hours_compare_with_the_same_line(spark):
    batches = spark.createDataFrame([
        ("a", 1, at(0), 50.0, None, 0.0), ("a", 1, at(24), 100.0, 8.0, 0.0), ("a", 1, at(1), 150.0, NAN, 0.0),
        ("b", 1, at(0), 3.0, 2.0, None), ("b", 1, at(1), 1.0, 6.0, None), ("a", 2, at(2), 9.0, 9.0, 9.0),
        (None, 1, at(0), 1.0, 1.0, 1.0), ("a", None, at(0), 1.0, 1.0, 1.0), ("a", 1, None, 1.0, 1.0, 1.0)], BATCH)
    # Uploads of "a" rest on one batch, latencies of "a" are all 0, and server 2 has one batch.
    assert tuples(C.busy_hours(batches)) == [
        (12, 3, pytest.approx((0.5 + 1.0 + 1.5) / 3), 0.5, None), (13, 2, pytest.approx((1.5 + 0.5) / 2), 1.5, None)]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_busy_hours_match_plain_means(spark, data_root, table_set):
    tables = f"{data_root}/{table_set}"
    batches = [r for r in collapse_speedtest(spark, tables).collect()
               if None not in (r.ts, r.client_ip, r.server_id)]
    want = collections.defaultdict(lambda: ([], [], [], set()))
    for i, metric in enumerate(("download_mbps", "upload_mbps", "latency")):
        lines = collections.defaultdict(list)
        for r in batches:
            if r[metric] is not None:
                lines[r.client_ip, r.server_id].append(r)
        for rows in lines.values():
            usual = sum(r[metric] for r in rows) / len(rows)
            for r in rows if len(rows) > 1 and usual else []:
                want[r.ts.hour][i].append(r[metric] / usual)
                want[r.ts.hour][3].add(r.batch_id)
    got = {r.hour: r[1:] for r in plans.busy_hours(spark, tables).collect()}
    assert got == {hour: (len(ids), *[pytest.approx(sum(v) / len(v)) if v else None for v in values])
                   for hour, (*values, ids) in want.items()}


def test_latency_under_load_pairs_values_of_one_run(spark):
    runs = spark.createDataFrame([
        ("a", 10.0, 30.0, None), ("a", NAN, 100.0, 5.0), ("a", 20.0, 60.0, 25.0), ("b", None, None, None),
        (None, 1.0, 1.0, 1.0)], "client_ip string, latency double, download_latency double, upload_latency double")
    assert tuples(C.latency_under_load(runs)) == [
        ("a", 3, 15.0, pytest.approx(190 / 3), 15.0, 30.0, 5.0), ("b", 1, None, None, None, None, None)]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_latency_under_load_matches_documents(spark, data_root, table_set):
    tables = f"{data_root}/{table_set}"
    docs = {(r.batch_id, r.run_no): r.payload for r in read_table(spark, tables, "speedtest_docs").collect()}
    clients = collections.defaultdict(lambda: ([], [], [], [], []))
    runs = collections.Counter()
    for payload in docs.values():
        reason, run = parse(payload)
        if reason or run["client_ip"] is None:
            continue
        runs[run["client_ip"]] += 1
        doc = json.loads(payload)
        idle, down, up = (v if isinstance(v, (int, float)) and v == v else None for v in (
            doc["ping"]["latency"], doc["download"]["latency"].get("iqm"), doc["upload"]["latency"].get("iqm")))
        values = (idle, down, up, *[None if None in (v, idle) else v - idle for v in (down, up)])
        for known, value in zip(clients[run["client_ip"]], values, strict=True):
            known.extend([] if value is None else [value])
    got = {r.client_ip: r[1:] for r in plans.latency_under_load(spark, tables).collect()}
    assert got == {ip: (runs[ip], *[pytest.approx(sum(v) / len(v)) if v else None for v in values])
                   for ip, values in clients.items()}


def test_server_picker_takes_latest_complete_name(spark):
    runs = spark.createDataFrame([
        ("a", 1, 7, "Old", "Town", NOON), ("b", 1, 7, "New ", "Town", at(1)), ("c", 1, 7, None, "Town", at(2)),
        ("d", 1, 8, "Untimed", "Port", None), ("e", 1, 9, "Nowhere", None, NOON), ("f", 1, None, "No", "Id", NOON)],
        "batch_id string, run_no long, server_id long, server_name string, location string, ts timestamp")
    assert tuples(C.server_picker(runs)) == [
        ("7", "New  - Town (7)", 3, at(2)), ("8", "Untimed - Port (8)", 1, None)]


def test_daily_report_joins_all_tools(spark):
    stored = "ts timestamp, download_mbps double, upload_mbps double"
    speedtests = spark.createDataFrame([(NOON, 10.0, NAN), (NOON, 20.0, 4.0), (None, 1.0, 1.0)], stored)
    samples = spark.createDataFrame([(NOON, 5.0), (NOON, None), (at(12), 7.0)], "ts timestamp, latency double")
    epoch = NOON.replace(tzinfo=dt.timezone.utc).timestamp()
    transfers = spark.createDataFrame(
        [(epoch, "download", 8.0), (epoch, "upload", None)], "start_s double, direction string, mbps double")
    report = C.daily_network_report(speedtests, speedtests.limit(0), samples, transfers)
    assert tuples(report) == [
        (dt.date(2026, 3, 1), 2, 15.0, 4.0, 0, None, None, 2, 50.0, 5.0, 2, 8.0, None),
        (dt.date(2026, 3, 2), 0, None, None, 0, None, None, 1, 0.0, 7.0, 0, None, None)]


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_whole_tables(spark, data_root, table_set):
    """Every comparison reads whole table folders and keeps its key unique."""
    tables = f"{data_root}/{table_set}"
    keys = {plans.server_switch_impact: ["first_server_id", "other_server_id"],
            plans.download_vs_history: ["batch_id"], plans.server_picker: ["value"],
            plans.daily_network_report: ["day"]}
    for job, key in keys.items():
        rows = job(spark, tables).select(key).collect()
        assert rows and len(rows) == len(set(rows)), job.__name__
    drifted = plans.store_drift_check(spark, tables).select("source").distinct().collect()
    assert {r.source for r in drifted} == {"speedtest", "iperf"}
