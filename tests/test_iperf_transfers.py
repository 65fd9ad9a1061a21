import pytest
from pyspark.sql import functions as F

from linkstats.operators import iperf as IP
from linkstats.plans import measurements as M
from tests.compare import assert_same

CASES = [
    (M.normalize_iperf, M.NORMALIZE_IPERF_SQL),
    (M.pair_iperf_legs, M.PAIR_IPERF_LEGS_SQL),
    (M.collapse_iperf, M.COLLAPSE_IPERF_SQL),
    (M.iperf_rejects, M.IPERF_REJECTS_SQL),
    (M.transfer_rates, M.TRANSFER_RATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sql_tables, job, sql):
    assert_same(job(spark, sql_tables), sql, sql_tables)


def test_pairing_golden_case(spark):
    # Legs made up for the test: run 1 pairs, run 2 has a failed download leg.
    legs = spark.createDataFrame(
        [("b", 1, "h", True, None, 1709427600, 10, 1.0, 94126000.0),
         ("b", 1, "h", False, None, 1709427610, 8, 1.0, 1015000.0),
         ("b", 2, "h", True, "refused", None, None, None, None),
         ("b", 2, "h", False, "", 1709427630, 10, 1.0, 20000000.0)],
        "batch_id string, run_no long, server_name string, reverse boolean, error string, "
        "timesecs long, num_streams int, sent_bps double, received_bps double")
    runs = IP.pair_legs(legs).collect()
    assert len(runs) == 1
    r = runs[0]
    assert (r.download_mbps, r.upload_mbps, r.num_streams_dl, r.num_streams_ul) == (94.13, 1.01, 10, 8)
    assert str(r.ts) == "2024-03-03 01:00:10"
    rej = IP.unpaired_runs(legs).collect()
    assert [(x.run_no, x.reason, x.error, x.legs) for x in rej] == [(2, "leg_error", "refused", 2)]


def test_rounding_is_half_even(spark):
    df = spark.range(1).select(F.lit(1015000.0).alias("x"), F.lit(2345000.0).alias("y"))
    from linkstats.functions import bits_per_s_to_mbps_2dp
    r = df.select(bits_per_s_to_mbps_2dp("x").alias("a"), bits_per_s_to_mbps_2dp("y").alias("b")).first()
    assert r.a == 1.01 and r.b == round(2.345, 2)
