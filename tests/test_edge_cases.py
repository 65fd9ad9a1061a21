"""Small made-up inputs at the edges of the library's rules."""

import datetime
import time

import pytest
from pyspark.sql import functions as F

from linkstats.functions import parse_instant
from linkstats.functions.text import cell_is_bad_number, ping_latency_ms
from linkstats.operators import reports, speedtest
from linkstats.plans.ingest import ingest_speedtest_docs
from linkstats.schemas import TABLE_SCHEMAS
from linkstats.sources import path_exists


def column(spark, values, expression):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in rows.orderBy("i").select(expression(F.col("v"))).collect()]


def test_ping_latency_takes_decimal_numbers_only(spark):
    lines = [f"PING\nreply time={t} ms" for t in ("12.5", "12f", "5d", "NAN", "0x1p3", "<1ms")]
    assert column(spark, lines, lambda v: ping_latency_ms(F.lit(0), v)) == [12.5] + [None] * 5


def test_bad_csv_numbers(spark):
    assert column(spark, ["1.5", "-2e3", "12f", "timeout", "NaN", ""], cell_is_bad_number) == [
        False, False, True, True, False, False]


def test_instants_without_seconds_or_time(spark):
    values = ["2026-03-01T10:00Z", "2026-03-01 10:00", "2026-03-01T10:00+02:00", "2026-03-01", "soon"]
    hours = column(spark, values, lambda v: F.unix_seconds(parse_instant(v)))
    base = int(datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc).timestamp())
    assert hours == [base + 36000, base + 36000, base + 28800, base, None]


@pytest.mark.parametrize("payload, object_", [
    ('{"ping": {"latency": NaN}}', True), ('{"ping": 3}', True), ('{"a": 1} tail', False),
    ('{"a": 1}{"b": 2}', False), ('{"a": 1},{"b": 2}', False), ("{'a': 1}", False), ('{"a": 1}]', False),
    ('{"a": 1}] {}', False), ('{"a": 1}],{}', False), ('{"a": 1}] junk }', False), (' {"a": [1]}\n', True),
    ("[1]", False), ("null", False), ("", False)])
def test_documents_are_one_json_object(spark, payload, object_):
    docs = spark.createDataFrame([("b", 1, payload)], "batch_id string, run_no long, payload string")
    reason = speedtest.parse_documents(docs).first()["reason"]
    assert reason == ("missing_field" if object_ else "malformed")


def test_unlimited_latest_results_keep_every_row(spark):
    store = spark.range(0, 200_000, 1, 16).select(
        F.concat(F.lit("b"), "id").alias("batch_id"),
        F.timestamp_seconds(F.pmod(F.xxhash64("id"), F.lit(100_000))).alias("ts"),
        F.current_timestamp().alias("created_at"), F.rand(1).alias("latency"))
    rows = reports.latest_results(store, 0).toPandas()
    assert len(rows) == 200_000 == rows["batch_id"].nunique()
    rows = rows.sort_values("rank")
    assert rows["rank"].tolist() == list(range(1, 200_001)) and rows["ts"].is_monotonic_decreasing


def test_column_filters_are_pushed_and_refuse_nan(spark, scratch):
    path = f"{scratch}/filtered"
    spark.createDataFrame([(1.0,), (float("nan"),), (None,), (50.0,)], "latency double").write.parquet(path)
    rows = spark.read.parquet(path)
    for op, want in ((">", [50.0]), ("<", []), ("!=", [1.0, 50.0])):
        found = reports.filter_results(rows, [reports.column_filter("latency", op, 20.0 if op == ">" else 0.5)])
        assert sorted(r[0] for r in found.collect()) == want
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Not(EqualTo(latency,0.5))" in plan


def test_empty_ingest_writes_nothing(spark, scratch):
    docs = spark.createDataFrame([], TABLE_SCHEMAS["speedtest_docs"])
    assert ingest_speedtest_docs(spark, docs, f"{scratch}/store", f"{scratch}/rejects").count() == 0
    assert not path_exists(spark, f"{scratch}/store", "speedtest_store")
    assert not path_exists(spark, f"{scratch}/rejects", "speedtest_docs")
