import os

import pyarrow.parquet as pq
import pytest

from linkstats.plans import measurements as M
from tests.rules_speedtest import mean, parse


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    return a == b


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def expected(tables):
    rows = pq.read_table(os.path.join(tables, "speedtest_docs.parquet")).to_pylist()
    seen = {}
    for r in rows:
        seen.setdefault((r["batch_id"], r["run_no"]), r["payload"])
    runs, rejects = {}, {}
    for key, payload in seen.items():
        reason, run = parse(payload)
        if reason:
            rejects[key] = (reason, payload)
        else:
            runs[key] = run
    return runs, rejects


def test_parse_speedtest_matches_python(spark, tables, expected):
    runs, _ = expected
    got = {(r.batch_id, r.run_no): r.asDict() for r in M.parse_speedtest(spark, tables).collect()}
    assert set(got) == set(runs)
    for key, want in runs.items():
        for col, v in want.items():
            assert _close(got[key][col], v), (key, col, got[key][col], v)


def test_rejects_partition_the_documents(spark, tables, expected):
    runs, rejects = expected
    got = {(r.batch_id, r.run_no): (r.reason, r.payload) for r in
           M.speedtest_rejects(spark, tables).collect()}
    assert got == rejects
    assert not set(got) & set(runs)


def test_collapse_speedtest_matches_python(spark, tables, expected):
    runs, _ = expected
    batches = {}
    for (b, n), run in sorted(runs.items()):
        batches.setdefault(b, []).append(run)
    got = {r.batch_id: r.asDict() for r in M.collapse_speedtest(spark, tables).collect()}
    assert set(got) == set(batches)
    for b, rs in batches.items():
        g = got[b]
        for col in ["ts", "server_id", "server_name", "location", "client_ip", "result_url"]:
            assert g[col] == rs[0][col], (b, col)
        for col in ["download_mbps", "upload_mbps", "latency", "idle_jitter", "download_jitter",
                    "upload_jitter"]:
            assert _close(g[col], mean([r[col] for r in rs])), (b, col)
        assert g["runs"] == len(rs)


def test_mixed_server_batches(spark, tables, expected):
    runs, _ = expected
    per = {}
    for (b, n), run in sorted(runs.items()):
        per.setdefault(b, []).append(run)
    want = {b: (rs[0]["server_id"], len({r["server_id"] for r in rs if r["server_id"] is not None}), len(rs))
            for b, rs in per.items()}
    want = {b: v for b, v in want.items() if v[1] >= 2}
    got = {r.batch_id: (r.first_server_id, r.servers, r.runs)
           for r in M.mixed_server_batches(spark, tables).collect()}
    assert got == want


def test_batch_report_labels(spark, tables, expected):
    runs, _ = expected
    rows = M.batch_report(spark, tables).collect()
    assert len(rows) == len(runs)
    for r in rows:
        if r.batch_download_mbps is not None:
            assert r.download_label == f"{r.batch_download_mbps:.2f}"


def test_distinct_clients_within_tolerance(spark, tables, expected):
    runs, _ = expected
    exact = {}
    for run in runs.values():
        if run["server_id"] is None:
            continue
        n, s = exact.get(run["server_id"], (0, set()))
        if run["client_ip"] is not None:
            s.add(run["client_ip"])
        exact[run["server_id"]] = (n + 1, s)
    got = {r.server_id: (r.runs, r.clients_est) for r in
           M.approx_distinct_clients_per_server(spark, tables).collect()}
    assert set(got) == set(exact)
    for k, (n, s) in exact.items():
        assert got[k][0] == n
        assert abs(got[k][1] - len(s)) <= 0.05 * len(s)


def test_acceptance_rules_on_made_up_documents(spark):
    from linkstats.operators import speedtest as ST

    # Made-up documents, one per acceptance rule.
    good = ('{"timestamp": "2026-03-01T10:00:00+10:00", "ping": {"latency": NaN, "jitter": 1.0}, '
            '"download": {"bandwidth": 12500000, "latency": {"jitter": 4.0}}, '
            '"upload": {"bandwidth": 2500000, "latency": {"jitter": null}}, '
            '"interface": {"externalIp": "192.0.2.1"}, '
            '"server": {"id": 1, "name": null, "location": " North "}, "result": {"url": "u"}}')
    docs = {
        1: good,
        2: good.replace('"timestamp": "2026-03-01T10:00:00+10:00", ', ""),
        3: good.replace('"bandwidth": 2500000', '"bandwidth": null'),
        4: good.replace('"server": {"id": 1, "name": null, "location": " North "}', '"server": "x"'),
        5: good.replace('"result": {"url": "u"}', '"result": {}'),
        6: good.replace('"latency": {"jitter": 4.0}', '"latency": 4.0'),
        7: "[1, 2]",
        8: "null",
        9: good[:80],
        10: "speedtest: error: timeout",
    }
    df = spark.createDataFrame([("b", k, v) for k, v in docs.items()],
                               "batch_id string, run_no long, payload string")
    got = {r.run_no: r for r in ST.distinct_parsed(df).collect()}
    want = {1: None, 2: None, 3: "missing_field", 4: "missing_field", 5: "missing_field",
            6: "missing_field", 7: "malformed", 8: "malformed", 9: "malformed", 10: "malformed"}
    assert {k: r.reason for k, r in got.items()} == want
    for k in want:
        assert parse(docs[k])[0] == want[k]
    one = got[1]
    assert str(one.ts) == "2026-03-01 00:00:00" and got[2].ts is None
    assert one.latency is None and one.upload_jitter is None and one.server_name is None
    assert one.location == " North " and one.download_mbps == 100.0 and one.upload_mbps == 20.0
