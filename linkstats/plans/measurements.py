"""Jobs over raw measurements: speed-test documents, iPerf legs and HTTP transfers.

Each job takes a session and a table folder and returns a DataFrame; none
writes. The ``*_SQL`` constants state the same results in SQL over tables of
the same names, for cross-checking.
"""

from pyspark.sql import DataFrame, SparkSession

from linkstats.operators import iperf as IP
from linkstats.operators import reports as R
from linkstats.operators import speedtest as ST
from linkstats.operators import transfers as TR
from linkstats.sources import read_table


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "speedtest_docs")


def parse_speedtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed run rows of the accepted speed-test documents."""
    return ST.accepted_runs(_docs(spark, tables_dir))


def speedtest_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed-test documents that cannot become runs, with the reason."""
    return ST.rejected_documents(_docs(spark, tables_dir))


def collapse_speedtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One averaged row per speed-test batch, as it would be stored."""
    return ST.collapse_runs(parse_speedtest(spark, tables_dir))


def batch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run beside its batch's means."""
    return ST.batch_report(ST.report_runs(_docs(spark, tables_dir)))


def mixed_server_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.mixed_server_batches(parse_speedtest(spark, tables_dir))


def approx_distinct_clients_per_server(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.distinct_clients_per_server(parse_speedtest(spark, tables_dir))


def normalize_iperf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return IP.normalize_legs(read_table(spark, tables_dir, "iperf_legs"))


def pair_iperf_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return IP.pair_legs(read_table(spark, tables_dir, "iperf_legs"))


def iperf_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return IP.unpaired_runs(read_table(spark, tables_dir, "iperf_legs"))


def collapse_iperf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return IP.collapse_runs(pair_iperf_legs(spark, tables_dir))


def timeline_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-second timeline computed from raw documents and legs instead of the stores."""
    return R.timeline(collapse_speedtest(spark, tables_dir), collapse_iperf(spark, tables_dir))


def transfer_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.transfer_rates(read_table(spark, tables_dir, "transfer_chunks"))


# iPerf legs: accepted, distinct, rates rounded half to even.
NORMALIZE_IPERF_SQL = """
SELECT DISTINCT ON (batch_id, run_no, reverse) batch_id, run_no, reverse, server_name,
  to_timestamp(timesecs) AS ts, num_streams,
  round_even(sent_bps / 1e6 * 100, 0) / 100 AS sent_mbps,
  round_even(received_bps / 1e6 * 100, 0) / 100 AS received_mbps
FROM iperf_legs WHERE error IS NULL OR error = ''
"""

_LEGS = """
legs AS (SELECT DISTINCT ON (batch_id, run_no, reverse) * FROM iperf_legs
         WHERE error IS NULL OR error = ''),
runs AS (
  SELECT d.batch_id, d.run_no, 'iPerf3' AS mode, d.server_name, to_timestamp(u.timesecs) AS ts,
         round_even(d.received_bps / 1e6 * 100, 0) / 100 AS download_mbps,
         round_even(u.received_bps / 1e6 * 100, 0) / 100 AS upload_mbps,
         d.num_streams AS num_streams_dl, u.num_streams AS num_streams_ul
  FROM legs d JOIN legs u ON d.batch_id = u.batch_id AND d.run_no = u.run_no
  WHERE d.reverse AND NOT u.reverse)
"""

# Paired iPerf runs.
PAIR_IPERF_LEGS_SQL = "WITH " + _LEGS + "SELECT * FROM runs"

# One averaged row per iPerf batch.
COLLAPSE_IPERF_SQL = "WITH " + _LEGS + """
SELECT batch_id, 'iPerf3' AS mode,
  arg_min_null(server_name, run_no) AS server_name, arg_min_null(ts, run_no) AS ts,
  avg(CASE WHEN (download_mbps::VARCHAR = 'nan') THEN NULL ELSE download_mbps END) AS download_mbps,
  avg(CASE WHEN (upload_mbps::VARCHAR = 'nan') THEN NULL ELSE upload_mbps END) AS upload_mbps,
  arg_min_null(num_streams_dl, run_no) AS num_streams_dl,
  arg_min_null(num_streams_ul, run_no) AS num_streams_ul, count(*) AS runs
FROM runs GROUP BY batch_id
"""

# Runs that cannot be paired.
IPERF_REJECTS_SQL = """
WITH legs AS (SELECT DISTINCT * FROM iperf_legs),
r AS (
  SELECT batch_id, run_no,
    count(*) FILTER (WHERE reverse AND (error IS NULL OR error = '')) AS ok_down,
    count(*) FILTER (WHERE NOT reverse AND (error IS NULL OR error = '')) AS ok_up,
    count(*) FILTER (WHERE error IS NOT NULL AND error <> '') AS n_failed,
    max(error) FILTER (WHERE reverse AND error IS NOT NULL AND error <> '') AS down_error,
    max(error) FILTER (WHERE NOT reverse AND error IS NOT NULL AND error <> '') AS up_error,
    count(DISTINCT reverse) AS legs
  FROM legs GROUP BY batch_id, run_no)
SELECT batch_id, run_no, CASE WHEN n_failed > 0 THEN 'leg_error' ELSE 'missing_leg' END AS reason,
  CASE WHEN n_failed > 0 THEN coalesce(down_error, up_error) END AS error, legs
FROM r WHERE ok_down = 0 OR ok_up = 0
"""

# Per-transfer bytes, elapsed time, rate and probe latency.
TRANSFER_RATES_SQL = """
WITH c AS (SELECT DISTINCT ON (transfer_id, chunk_no) * FROM transfer_chunks)
SELECT transfer_id, min(direction) AS direction, count(*) AS chunks, sum(bytes)::BIGINT AS bytes,
  max(end_s) - min(start_s) AS elapsed_s,
  CASE WHEN max(end_s) - min(start_s) > 0
       THEN sum(bytes)::BIGINT * 8.0 / ((max(end_s) - min(start_s)) * 1e6) END AS mbps,
  max(rtt_s) * 1000 AS latency_ms
FROM c GROUP BY transfer_id
"""
