"""iPerf legs: normalise, pair into runs, quarantine and collapse into batches.

A run has a download leg (``reverse`` true: the server sends) and an upload
leg. A leg is accepted when ``error`` is null or empty. Both run rates are
the legs' *received* rates; the run's time is the upload leg's start.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkstats.functions import bits_per_s_to_mbps_2dp, epoch_seconds_to_instant, mean_of_present
from linkstats.schemas import IPERF_MODE

RUN_KEY = ["batch_id", "run_no"]
LEG_KEY = [*RUN_KEY, "reverse"]


def leg_accepted() -> Column:
    return F.col("error").isNull() | (F.col("error") == "")


def normalize_legs(legs: DataFrame) -> DataFrame:
    """Accepted legs, one per distinct (batch_id, run_no, reverse), with time and Mbps."""
    return (legs.filter(leg_accepted())
            .select("batch_id", "run_no", "reverse", "server_name",
                    epoch_seconds_to_instant("timesecs").alias("ts"), "num_streams",
                    bits_per_s_to_mbps_2dp("sent_bps").alias("sent_mbps"),
                    bits_per_s_to_mbps_2dp("received_bps").alias("received_mbps"))
            .dropDuplicates(["batch_id", "run_no", "reverse"]))


def pair_legs(legs: DataFrame) -> DataFrame:
    """One run row per (batch_id, run_no) with an accepted download and upload leg.

    Pairing is a single aggregation on the run key instead of a self-join:
    each side is picked with ``max_by`` on a marker that is null for the other
    direction. Repeated legs collapse in the partial aggregate.
    """
    down = F.when(F.col("reverse"), F.lit(1))
    up = F.when(~F.col("reverse"), F.lit(1))
    leg = F.struct(F.col("server_name"), F.col("timesecs"), F.col("num_streams"),
                   F.col("received_bps"))
    runs = (legs.filter(leg_accepted())
            .groupBy(*RUN_KEY)
            .agg(F.max_by(leg, down).alias("dl"), F.max_by(leg, up).alias("ul"),
                 F.count(down).alias("n_down"), F.count(up).alias("n_up")))
    return (runs.filter((F.col("n_down") > 0) & (F.col("n_up") > 0))
            .select(*RUN_KEY, F.lit(IPERF_MODE).alias("mode"),
                    F.col("dl.server_name").alias("server_name"),
                    epoch_seconds_to_instant(F.col("ul.timesecs")).alias("ts"),
                    bits_per_s_to_mbps_2dp(F.col("dl.received_bps")).alias("download_mbps"),
                    bits_per_s_to_mbps_2dp(F.col("ul.received_bps")).alias("upload_mbps"),
                    F.col("dl.num_streams").alias("num_streams_dl"),
                    F.col("ul.num_streams").alias("num_streams_ul")))


def unpaired_runs(legs: DataFrame) -> DataFrame:
    """Runs without both an accepted download and upload leg, with the reason.

    ``leg_error`` when a leg failed (its error text, the download leg's if
    both failed), else ``missing_leg``. ``legs`` counts the run's distinct legs.
    """
    failed = ~leg_accepted()
    runs = legs.groupBy(*RUN_KEY).agg(
        F.count(F.when(F.col("reverse") & ~failed, 1)).alias("ok_down"),
        F.count(F.when(~F.col("reverse") & ~failed, 1)).alias("ok_up"),
        F.max_by("error", F.when(F.col("reverse") & failed, 1)).alias("down_error"),
        F.max_by("error", F.when(~F.col("reverse") & failed, 1)).alias("up_error"),
        F.count(F.when(failed, 1)).alias("n_failed"),
        (F.max(F.col("reverse").cast("int")) - F.min(F.col("reverse").cast("int")) + 1)
        .cast("long").alias("legs"))
    return (runs.filter((F.col("ok_down") == 0) | (F.col("ok_up") == 0))
            .select(*RUN_KEY,
                    F.when(F.col("n_failed") > 0, "leg_error").otherwise("missing_leg")
                    .alias("reason"),
                    F.when(F.col("n_failed") > 0, F.coalesce("down_error", "up_error"))
                    .alias("error"),
                    "legs"))


def collapse_runs(runs: DataFrame) -> DataFrame:
    """One row per batch: first paired run's server, time and stream counts; mean rates."""
    first = F.min_by(F.struct("server_name", "ts", "num_streams_dl", "num_streams_ul"),
                     F.col("run_no"))
    agg = runs.groupBy("batch_id").agg(
        first.alias("first"),
        mean_of_present("download_mbps").alias("download_mbps"),
        mean_of_present("upload_mbps").alias("upload_mbps"),
        F.count(F.lit(1)).alias("runs"))
    return agg.select("batch_id", F.lit(IPERF_MODE).alias("mode"), "first.server_name", "first.ts",
                      "download_mbps", "upload_mbps", "first.num_streams_dl",
                      "first.num_streams_ul", "runs")
