"""Report jobs over the two result stores of a table folder.

Each job takes a session and the folder holding ``speedtest_store.parquet``
and ``iperf_store.parquet`` and returns a DataFrame. The ``*_SQL`` constants
state the same results in plain SQL over tables of those names; the tests
run them in DuckDB and compare.
"""

from pyspark.sql import DataFrame, SparkSession

from linkstats.operators import reports as R
from linkstats.sources import read_table

# Same-second timeline of both stores; NaN and null skipped in means.
TIMELINE_SQL = """
WITH st AS (
  SELECT 'speedtest' AS source, strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d_%H-%M-%S') AS file,
         avg(CASE WHEN (download_mbps::VARCHAR = 'nan') THEN NULL ELSE download_mbps END) AS download_mbps,
         avg(CASE WHEN (upload_mbps::VARCHAR = 'nan') THEN NULL ELSE upload_mbps END) AS upload_mbps,
         arg_max(server_name, (ts, batch_id)) FILTER (WHERE server_name IS NOT NULL) AS server_name,
         avg(CASE WHEN (download_jitter::VARCHAR = 'nan') THEN NULL ELSE download_jitter END) AS download_jitter,
         avg(CASE WHEN (latency::VARCHAR = 'nan') THEN NULL ELSE latency END) AS latency,
         avg(CASE WHEN (upload_jitter::VARCHAR = 'nan') THEN NULL ELSE upload_jitter END) AS upload_jitter
  FROM speedtest_store WHERE ts IS NOT NULL GROUP BY 1, 2),
ip AS (
  SELECT 'iperf' AS source, strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d_%H-%M-%S') AS file,
         avg(CASE WHEN (download_mbps::VARCHAR = 'nan') THEN NULL ELSE download_mbps END) AS download_mbps,
         avg(CASE WHEN (upload_mbps::VARCHAR = 'nan') THEN NULL ELSE upload_mbps END) AS upload_mbps,
         arg_max(server_name, (ts, batch_id)) FILTER (WHERE server_name IS NOT NULL) AS server_name,
         CAST(NULL AS DOUBLE) AS download_jitter, CAST(NULL AS DOUBLE) AS latency,
         CAST(NULL AS DOUBLE) AS upload_jitter
  FROM iperf_store WHERE ts IS NOT NULL GROUP BY 1, 2)
SELECT * FROM st UNION ALL SELECT * FROM ip ORDER BY file, source
"""

# Means of the six speed-test metrics per exact server name.
SPEEDTEST_BY_SERVER_SQL = """
SELECT server_name,
  avg(CASE WHEN (download_mbps::VARCHAR = 'nan') THEN NULL ELSE download_mbps END) AS download_mbps,
  avg(CASE WHEN (upload_mbps::VARCHAR = 'nan') THEN NULL ELSE upload_mbps END) AS upload_mbps,
  avg(CASE WHEN (latency::VARCHAR = 'nan') THEN NULL ELSE latency END) AS latency,
  avg(CASE WHEN (idle_jitter::VARCHAR = 'nan') THEN NULL ELSE idle_jitter END) AS idle_jitter,
  avg(CASE WHEN (download_jitter::VARCHAR = 'nan') THEN NULL ELSE download_jitter END) AS download_jitter,
  avg(CASE WHEN (upload_jitter::VARCHAR = 'nan') THEN NULL ELSE upload_jitter END) AS upload_jitter
FROM speedtest_store GROUP BY server_name
"""

# Mean iPerf download and upload per exact server name.
IPERF_BY_SERVER_SQL = """
SELECT server_name,
  avg(CASE WHEN (download_mbps::VARCHAR = 'nan') THEN NULL ELSE download_mbps END) AS download_mbps,
  avg(CASE WHEN (upload_mbps::VARCHAR = 'nan') THEN NULL ELSE upload_mbps END) AS upload_mbps
FROM iperf_store GROUP BY server_name
"""

# Newest 50 stored speed-test rows.
LATEST_SPEEDTESTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ts DESC NULLS LAST, batch_id DESC, created_at DESC) AS INTEGER) AS rank, *
FROM speedtest_store ORDER BY ts DESC NULLS LAST, batch_id DESC, created_at DESC LIMIT 50
"""

# Newest 50 stored iPerf rows.
LATEST_IPERF_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ts DESC NULLS LAST, batch_id DESC, created_at DESC) AS INTEGER) AS rank, *
FROM iperf_store ORDER BY ts DESC NULLS LAST, batch_id DESC, created_at DESC LIMIT 50
"""

# Fourth 20-row page by download, NaN and null last.
PAGE_RESULTS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY CASE WHEN (download_mbps::VARCHAR = 'nan') THEN NULL ELSE download_mbps END DESC NULLS LAST,
                                 batch_id ASC, created_at ASC) AS INTEGER) AS position,
         batch_id, ts, server_name, download_mbps, upload_mbps, latency, created_at
  FROM speedtest_store)
WHERE position BETWEEN 61 AND 80
"""

# Three column filters combined with AND.
FILTER_RESULTS_SQL = """
SELECT batch_id, ts, server_name, download_mbps, upload_mbps, latency, created_at
FROM speedtest_store
WHERE contains(server_name, 'Fibre')
  AND NOT (download_mbps::VARCHAR = 'nan') AND download_mbps < 100
  AND NOT (latency::VARCHAR = 'nan') AND latency > 20
"""

# Text labels of every stored row.
LABEL_RESULTS_SQL = """
SELECT 'speedtest' AS source, batch_id, created_at,
       strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS datetime,
       strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d_%H-%M-%S') AS file
FROM speedtest_store
UNION ALL
SELECT 'iperf', batch_id, created_at,
       strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'),
       strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d_%H-%M-%S')
FROM iperf_store
"""

# Timeline unpivoted into chart points.
THROUGHPUT_SERIES_SQL = """
WITH t AS (""" + TIMELINE_SQL.replace("ORDER BY file, source", "") + """)
SELECT source, file, metric, value, server_name, printf('%.2f', value) AS label FROM (
  SELECT source, file, 'download_mbps' AS metric, download_mbps AS value, server_name FROM t
  UNION ALL SELECT source, file, 'upload_mbps', upload_mbps, server_name FROM t
  UNION ALL SELECT source, file, 'download_jitter', download_jitter, server_name FROM t
  UNION ALL SELECT source, file, 'latency', latency, server_name FROM t
  UNION ALL SELECT source, file, 'upload_jitter', upload_jitter, server_name FROM t)
WHERE value IS NOT NULL
"""

# Per UTC day and server: batch count and three means.
DAILY_SERVER_TREND_SQL = """
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, server_name, count(*) AS batches,
  avg(CASE WHEN (download_mbps::VARCHAR = 'nan') THEN NULL ELSE download_mbps END) AS download_mbps,
  avg(CASE WHEN (upload_mbps::VARCHAR = 'nan') THEN NULL ELSE upload_mbps END) AS upload_mbps,
  avg(CASE WHEN (latency::VARCHAR = 'nan') THEN NULL ELSE latency END) AS latency
FROM speedtest_store WHERE ts IS NOT NULL GROUP BY 1, 2
"""

# Ten servers with the highest mean download.
TOP_SERVERS_BY_DOWNLOAD_SQL = """
WITH s AS (
  SELECT server_name, avg(download_mbps) AS download_mbps, count(*) AS batches
  FROM speedtest_store
  WHERE server_name IS NOT NULL AND download_mbps IS NOT NULL AND NOT (download_mbps::VARCHAR = 'nan')
  GROUP BY server_name)
SELECT CAST(row_number() OVER (ORDER BY download_mbps DESC, server_name ASC) AS INTEGER) AS rank,
       server_name, download_mbps, batches
FROM s ORDER BY download_mbps DESC, server_name ASC LIMIT 10
"""

# Row counts of both stores.
TABLE_COUNTS_SQL = """
SELECT (SELECT count(*) FROM speedtest_store) AS speedtest_rows,
       (SELECT count(*) FROM iperf_store) AS iperf_rows,
       (SELECT count(*) FROM speedtest_store) + (SELECT count(*) FROM iperf_store) = 0 AS is_empty
"""

# Speed-test store with NaN metrics as null.
STORE_NAN_TO_NULL_SQL = """
SELECT batch_id, mode, ts, server_id, server_name, location, client_ip,
  CASE WHEN (download_mbps::VARCHAR = 'nan') THEN NULL ELSE download_mbps END AS download_mbps,
  CASE WHEN (upload_mbps::VARCHAR = 'nan') THEN NULL ELSE upload_mbps END AS upload_mbps,
  CASE WHEN (latency::VARCHAR = 'nan') THEN NULL ELSE latency END AS latency,
  CASE WHEN (idle_jitter::VARCHAR = 'nan') THEN NULL ELSE idle_jitter END AS idle_jitter,
  CASE WHEN (download_jitter::VARCHAR = 'nan') THEN NULL ELSE download_jitter END AS download_jitter,
  CASE WHEN (upload_jitter::VARCHAR = 'nan') THEN NULL ELSE upload_jitter END AS upload_jitter,
  result_url, created_at, day
FROM speedtest_store
"""


def _stores(spark: SparkSession, tables_dir: str):
    return read_table(spark, tables_dir, "speedtest_store"), read_table(spark, tables_dir, "iperf_store")


def timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship report: per source and second, mean throughput, latency and jitter."""
    st, ip = _stores(spark, tables_dir)
    return R.timeline(st, ip)


def speedtest_by_server(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.speedtest_by_server(read_table(spark, tables_dir, "speedtest_store"))


def iperf_by_server(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.iperf_by_server(read_table(spark, tables_dir, "iperf_store"))


def latest_speedtests(spark: SparkSession, tables_dir: str, n: int | None = 50) -> DataFrame:
    return R.latest_results(read_table(spark, tables_dir, "speedtest_store"), n)


def latest_iperf(spark: SparkSession, tables_dir: str, n: int | None = 50) -> DataFrame:
    return R.latest_results(read_table(spark, tables_dir, "iperf_store"), n)


def page_results(spark: SparkSession, tables_dir: str, sort_column: str = "download_mbps",
                 descending: bool = True, page: int = 3, page_size: int = 20) -> DataFrame:
    """One page of the speed-test results table (default: page 3 by download, descending)."""
    page_df = R.page_results(read_table(spark, tables_dir, "speedtest_store"), sort_column,
                             descending, page, page_size)
    return page_df.select("position", "batch_id", "ts", "server_name", "download_mbps",
                          "upload_mbps", "latency", "created_at")


def filter_results(spark: SparkSession, tables_dir: str, filters=None) -> DataFrame:
    """Speed-test results through column filters (default: a 'Fibre' server,
    download below 100 Mbps, latency above 20 ms)."""
    if filters is None:
        filters = [R.column_filter("server_name", "contains", "Fibre"),
                   R.column_filter("download_mbps", "<", 100.0),
                   R.column_filter("latency", ">", 20.0)]
    out = R.filter_results(read_table(spark, tables_dir, "speedtest_store"), filters)
    return out.select("batch_id", "ts", "server_name", "download_mbps", "upload_mbps", "latency",
                      "created_at")


def label_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    st, ip = _stores(spark, tables_dir)
    return R.label_results(st, ip)


def throughput_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    st, ip = _stores(spark, tables_dir)
    return R.throughput_series(R.timeline_rows(st, ip))


def daily_server_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.daily_server_trend(read_table(spark, tables_dir, "speedtest_store"))


def top_servers_by_download(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return R.top_servers_by_download(read_table(spark, tables_dir, "speedtest_store"), n)


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    st, ip = _stores(spark, tables_dir)
    return R.table_counts(st, ip)


def store_nan_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.store_nan_to_null(read_table(spark, tables_dir, "speedtest_store"))
