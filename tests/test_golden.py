"""Small hand-worked cases for the rules that differ from Spark's defaults.

All rows here are made up for the tests.
"""

import datetime

from linkstats.operators import reports as R
from linkstats.operators import speedtest as ST
from linkstats.schemas import IPERF_STORE, SPEEDTEST_RUN, SPEEDTEST_STORE

T = datetime.datetime(2024, 3, 3, 1, 0, 0)


def test_collapse_keeps_first_run_even_when_null(spark):
    def run(n, secs, server, dl, ul, lat, dj):
        return ("b", n, "SpeedTest", T + datetime.timedelta(seconds=secs), 1, server, "North",
                "192.0.2.1", dl, ul, lat, 1.0, dj, 6.0, "u")
    runs = spark.createDataFrame([run(2, 30, "A", 90.0, 18.0, 12.0, None),
                                  run(1, 0, None, 100.0, 20.0, 10.0, 4.0),
                                  run(3, 60, "A", 110.0, 22.0, 14.0, 8.0)], SPEEDTEST_RUN)
    r = ST.collapse_runs(runs).first()
    assert r.ts == T and r.server_name is None
    assert (r.download_mbps, r.upload_mbps, r.latency, r.download_jitter, r.runs) == (100.0, 20.0, 12.0, 6.0, 3)


def _st(batch, ts, server, dl):
    return (batch, "SpeedTest", ts, 1, server, "L", "ip", dl, 1.0, float("nan"), 1.0, 1.0, 1.0, "u",
            T, None if ts is None else ts.date())


def test_timeline_and_per_server_means(spark):
    ms = datetime.timedelta(milliseconds=1)
    st = spark.createDataFrame([_st("s1", T + 100 * ms, "A", 100.0), _st("s2", T + 500 * ms, "B", 50.0),
                                _st("s3", T + 900 * ms, None, 30.0), _st("s4", None, "A", 10.0)],
                               SPEEDTEST_STORE)
    ip = spark.createDataFrame([("i1", "iPerf3", "H", T, 900.0, 20.0, 10, 10, T, T.date())], IPERF_STORE)
    rows = [tuple(r) for r in R.timeline(st, ip).collect()]
    assert [(r[0], r[1], r[2], r[4], r[6]) for r in rows] == [
        ("iperf", "2024-03-03_01-00-00", 900.0, "H", None),
        ("speedtest", "2024-03-03_01-00-00", 60.0, "B", None)]
    by_server = {r.server_name: r.download_mbps for r in R.speedtest_by_server(st).collect()}
    assert by_server == {"A": 55.0, "B": 50.0, None: 30.0}
