"""The timeline kept current while results are appended to both stores.

Both stores are read as streams. Each micro-batch stages its results and averages again only
the seconds they fall into, from all results staged for those seconds, so a result counts
however late it arrives and the query keeps no state that grows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linkstats.operators import reports as R
from linkstats.streaming.staging import latest, stage_rows

SECOND = ["source", "file"]


def timeline_batch(results: DataFrame, output_path: str, epoch: int) -> None:
    """Take in one micro-batch of ``tagged_results`` rows."""
    known = stage_rows(results, f"{output_path}/results", epoch, SECOND)
    R.average_seconds(known).write.mode("overwrite").parquet(f"{output_path}/seconds/epoch={epoch}")


def start_timeline(speedtest: DataFrame, iperf: DataFrame, output_path: str, checkpoint_path: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Start the timeline over streams of both stores; it keeps its tables in ``output_path``."""
    output_path = output_path.rstrip("/")

    def process(batch: DataFrame, epoch: int) -> None:
        if not batch.isEmpty():
            timeline_batch(batch, output_path, epoch)

    return (R.tagged_results(speedtest, iperf).writeStream.foreachBatch(process)
            .option("checkpointLocation", checkpoint_path).trigger(**(trigger or {"processingTime": "60 seconds"})).start())


def current_timeline(spark: SparkSession, output_path: str) -> DataFrame:
    """The timeline of all results so far."""
    return latest(spark.read.parquet(f"{output_path.rstrip('/')}/seconds"), SECOND).select(R.TIMELINE_COLUMNS)
