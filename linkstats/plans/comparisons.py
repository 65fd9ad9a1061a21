"""Jobs that compare measurements with each other, over a table folder."""

from pyspark.sql import DataFrame, SparkSession

from linkstats.operators import comparisons as C
from linkstats.operators.ping import distinct_samples
from linkstats.operators.speedtest import loaded_runs
from linkstats.operators.transfers import timed_transfer_rates
from linkstats.plans.measurements import collapse_iperf, collapse_speedtest, parse_speedtest
from linkstats.sources import read_table


def store_drift_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored results of both tools that no longer match their raw documents or legs."""
    speedtests = C.store_drift(read_table(spark, tables_dir, "speedtest_ingested"),
                               collapse_speedtest(spark, tables_dir), "speedtest")
    return speedtests.union(C.store_drift(read_table(spark, tables_dir, "iperf_ingested"),
                                          collapse_iperf(spark, tables_dir), "iperf"))


def server_switch_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.server_switch_impact(parse_speedtest(spark, tables_dir))


def download_vs_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.download_vs_history(collapse_speedtest(spark, tables_dir))


def busy_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours of the day at which lines are slower than usual."""
    return C.busy_hours(collapse_speedtest(spark, tables_dir))


def latency_under_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.latency_under_load(loaded_runs(read_table(spark, tables_dir, "speedtest_docs")))


def server_picker(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.server_picker(parse_speedtest(spark, tables_dir))


def daily_network_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed tests, iPerf tests, pings and HTTP transfers of each UTC day side by side."""
    return C.daily_network_report(
        read_table(spark, tables_dir, "speedtest_store"), read_table(spark, tables_dir, "iperf_store"),
        distinct_samples(read_table(spark, tables_dir, "ping_captures")),
        timed_transfer_rates(read_table(spark, tables_dir, "transfer_chunks")))
