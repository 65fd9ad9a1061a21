import pytest

from linkstats.plans import reports as P
from tests.compare import assert_same

CASES = [
    (P.timeline, P.TIMELINE_SQL),
    (P.speedtest_by_server, P.SPEEDTEST_BY_SERVER_SQL),
    (P.iperf_by_server, P.IPERF_BY_SERVER_SQL),
    (P.latest_speedtests, P.LATEST_SPEEDTESTS_SQL),
    (P.latest_iperf, P.LATEST_IPERF_SQL),
    (P.page_results, P.PAGE_RESULTS_SQL),
    (P.filter_results, P.FILTER_RESULTS_SQL),
    (P.label_results, P.LABEL_RESULTS_SQL),
    (P.throughput_series, P.THROUGHPUT_SERIES_SQL),
    (P.daily_server_trend, P.DAILY_SERVER_TREND_SQL),
    (P.top_servers_by_download, P.TOP_SERVERS_BY_DOWNLOAD_SQL),
    (P.table_counts, P.TABLE_COUNTS_SQL),
    (P.store_nan_to_null, P.STORE_NAN_TO_NULL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sql_tables, job, sql):
    assert_same(job(spark, sql_tables), sql, sql_tables)


def test_unbounded_latest_numbers_every_row(spark, sf001):
    from pyspark.sql import functions as F

    from linkstats.sources import read_table
    store = read_table(spark, sf001, "speedtest_store").repartition(5)
    from linkstats.operators import reports as R

    ranked = R.latest_results(store, 0)
    rows = ranked.orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, store.count() + 1))
    bounded = R.latest_results(store, 50).orderBy("rank").collect()
    key = ["rank", "batch_id", "created_at"]
    assert [tuple(r[k] for k in key) for r in rows[:50]] == [tuple(r[k] for k in key) for r in bounded]
    assert ranked.filter(F.col("rank").isNull()).count() == 0
