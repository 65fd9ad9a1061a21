"""HTTP transfer log: per-transfer throughput and probe latency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkstats.functions import seconds_to_ms, transfer_mbps


def transfer_rates(chunks: DataFrame) -> DataFrame:
    """One row per transfer: distinct chunks, bytes, elapsed seconds, Mbps and latency in ms."""
    return timed_transfer_rates(chunks).drop("start_s")


def timed_transfer_rates(chunks: DataFrame) -> DataFrame:
    """``transfer_rates`` and each transfer's ``start_s``, in epoch seconds.

    A download sums its received chunks; an upload has one row with its
    encoded body length. Zero or negative elapsed time gives a null rate.
    """
    distinct = chunks.dropDuplicates(["transfer_id", "chunk_no"])
    agg = distinct.groupBy("transfer_id").agg(
        F.min("direction").alias("direction"),
        F.count(F.lit(1)).alias("chunks"),
        F.sum("bytes").cast("long").alias("bytes"),
        (F.max("end_s") - F.min("start_s")).alias("elapsed_s"),
        F.min("start_s").alias("start_s"),
        F.max("rtt_s").alias("rtt_s"))
    return agg.select("transfer_id", "direction", "chunks", "bytes", "elapsed_s",
                      transfer_mbps(F.col("bytes"), F.col("elapsed_s")).alias("mbps"),
                      seconds_to_ms("rtt_s").alias("latency_ms"), "start_s")
