"""Property checks: results ignore chunking, input order and repeated rows."""

import datetime
import random

import numpy as np

from hypothesis import given, settings
from hypothesis import strategies as st

SCHEMA = "session_id string, host string, seq long, ts timestamp, returncode int, stdout string"
T0 = datetime.datetime(2026, 4, 1)


def _model(samples):
    """Running jitter, loss and step of one session, straight from the definitions."""
    out, prev_ok, lost, prev = {}, None, 0, "none"
    for n, (seq, lat) in enumerate(sorted(samples.items()), start=1):
        lost += lat is None
        jitter = None if lat is None else (0.0 if prev_ok is None else abs(lat - prev_ok))
        step = None if prev == "none" or prev is None or lat is None else abs(lat - prev)
        out[seq] = (jitter, 100.0 * lost / n, step)
        prev_ok = lat if lat is not None else prev_ok
        prev = lat
    return out


sessions = st.dictionaries(st.integers(1, 400), st.one_of(st.none(), st.integers(1, 400).map(lambda x: x / 4)),
                           min_size=1, max_size=40)


legs_strategy = st.lists(
    st.tuples(st.sampled_from(["b1", "b2"]), st.integers(1, 3), st.booleans(),
              st.sampled_from([None, "", "refused"]), st.integers(1, 10**9)),
    min_size=1, max_size=16, unique_by=lambda t: (t[0], t[1], t[2]))


@settings(max_examples=6, deadline=None)
@given(legs=legs_strategy, seed=st.integers(0, 1000))
def test_pairing_and_rejects_match_model(spark, legs, seed):
    from linkstats.operators import iperf as IP

    # Legs generated for the test; some repeated in full.
    rows = [(b, r, "h", rev, err, 1700000000 + r * 20 + (0 if rev else 10), 10,
             None if err else float(bps), None if err else float(bps)) for b, r, rev, err, bps in legs]
    rng = random.Random(seed)
    rows += rng.sample(rows, k=min(2, len(rows)))
    df = spark.createDataFrame(rows, "batch_id string, run_no long, server_name string, "
                               "reverse boolean, error string, timesecs long, num_streams int, "
                               "sent_bps double, received_bps double")
    ok = {(b, r, rev): bps for b, r, rev, err, bps in legs if not err}
    runs = {(b, r) for b, r, *_ in legs}
    paired = {k for k in runs if (k[0], k[1], True) in ok and (k[0], k[1], False) in ok}
    got = {(x.batch_id, x.run_no): (x.download_mbps, x.upload_mbps) for x in IP.pair_legs(df).collect()}
    assert set(got) == paired
    for b, r in paired:
        assert got[(b, r)][0] == float(np.rint(ok[(b, r, True)] / 1e6 * 100) / 100)
    rejects = {(x.batch_id, x.run_no): (x.reason, x.error, x.legs) for x in IP.unpaired_runs(df).collect()}
    want = {}
    for b, r in runs - paired:
        mine = [(rev, err) for bb, rr, rev, err, _ in legs if (bb, rr) == (b, r)]
        failed = {rev: err for rev, err in mine if err}
        reason = "leg_error" if failed else "missing_leg"
        error = failed.get(True, failed.get(False)) if failed else None
        want[(b, r)] = (reason, error, len({rev for rev, _ in mine}))
    assert rejects == want


@settings(max_examples=10, deadline=None)
@given(fields=st.lists(st.text(alphabet='ab ,"x', max_size=6), min_size=1, max_size=6))
def test_csv_fields_round_trip(spark, fields):
    import csv
    import io

    from pyspark.sql import functions as F

    from linkstats.functions import csv_fields
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(fields)
    line = buf.getvalue()
    if fields == [""]:
        return  # one empty field is written as an empty line, which holds no data
    got = spark.createDataFrame([(line,)], "l string").select(csv_fields(F.col("l")).alias("f")).first().f
    assert got == fields, line


_BASE_DOC = {
    "timestamp": "2026-03-01T00:54:41Z",
    "ping": {"jitter": 0.5, "latency": 9.0},
    "download": {"bandwidth": 32881821, "latency": {"iqm": 19.0, "jitter": 5.7}},
    "upload": {"bandwidth": 9844116, "latency": {"jitter": 2.1}},
    "interface": {"externalIp": "198.51.100.53"},
    "server": {"id": 23673, "name": " Quokka Link", "location": "Marrow Point"},
    "result": {"url": "https://results.example.invalid/r/1"},
}
_PATHS = [("timestamp",), ("ping",), ("ping", "latency"), ("ping", "jitter"), ("download",),
          ("download", "bandwidth"), ("download", "latency"), ("download", "latency", "jitter"),
          ("upload", "bandwidth"), ("upload", "latency", "jitter"), ("interface", "externalIp"),
          ("server",), ("server", "id"), ("server", "name"), ("result", "url")]
_CHANGES = ["delete", "null", "nan", "text"]


@settings(max_examples=8, deadline=None)
@given(changes=st.lists(st.tuples(st.sampled_from(_PATHS), st.sampled_from(_CHANGES)), max_size=3))
def test_document_acceptance_matches_rules(spark, changes):
    import copy
    import json

    from linkstats.operators import speedtest as ST
    from tests.rules_speedtest import parse
    # Documents made up for the test: a valid result with random keys removed or retyped.
    doc = copy.deepcopy(_BASE_DOC)
    for path, change in changes:
        parent = doc
        for k in path[:-1]:
            parent = parent.get(k) if isinstance(parent, dict) else None
        if not isinstance(parent, dict) or path[-1] not in parent:
            continue
        if change == "delete":
            del parent[path[-1]]
        else:
            parent[path[-1]] = {"null": None, "nan": float("nan"), "text": "x"}[change]
    payload = json.dumps(doc)
    docs = spark.createDataFrame([("b", 1, payload)], "batch_id string, run_no long, payload string")
    row = ST.distinct_parsed(docs).first()
    reason, run = parse(payload)
    assert row.reason == reason, payload
    if run is not None:
        for col in ["server_name", "client_ip", "latency", "download_jitter"]:
            assert row[col] == run[col] or (row[col] is None and run[col] is None), (col, payload)
