"""The ping monitor over captures read as a stream.

Captures may arrive out of seq order, hours late or repeated, and a late sample changes the
running loss of every later sample of its session. To keep that exact without reading a
session again, the monitor stores running values by chunk: counted from the start of the
chunk, beside one summary row that says what the chunk carries over to later ones. Each
micro-batch (``foreachBatch``) stages its samples and scans only the chunks they lie in.

``current_monitor`` adds what earlier chunks carry over and ``current_summaries`` merges the
chunk summaries. Both give the answer of the batch jobs for all captures consumed so far.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkstats.operators import ping as P
from linkstats.session import materialize
from linkstats.streaming.staging import latest, newest, stage_rows

CHUNK = [*P.SESSION, "chunk"]


def monitor_batch(captures: DataFrame, output_path: str, epoch: int, chunk_size: int = P.DEFAULT_CHUNK) -> None:
    """Take in one micro-batch: rewrite the running values and summaries of the chunks it touches."""
    samples = P.parse_captures(captures).withColumn("chunk", F.floor(F.col("seq") / F.lit(chunk_size)))
    known = stage_rows(samples, f"{output_path}/samples", epoch, CHUNK)
    scanned = materialize(P.scan_chunks(P.in_chunks(known, chunk_size)))
    for name, rows in (("rows", scanned), ("chunks", P.summarize_chunks(scanned))):
        rows.write.mode("overwrite").parquet(f"{output_path}/{name}/epoch={epoch}")


def start_monitor(captures: DataFrame, output_path: str, checkpoint_path: str, trigger: dict | None = None,
                  chunk_size: int = P.DEFAULT_CHUNK) -> StreamingQuery:
    """Start the monitor over a stream of captures; it keeps its tables in ``output_path``."""
    output_path = output_path.rstrip("/")

    def process(batch: DataFrame, epoch: int) -> None:
        if not batch.isEmpty():
            monitor_batch(batch, output_path, epoch, chunk_size)

    return (captures.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_path)
            .trigger(**(trigger or {"processingTime": "1 second"})).start())


def current_monitor(spark: SparkSession, output_path: str) -> DataFrame:
    """Latency, running jitter and running loss of every sample so far."""
    rows, chunks = (spark.read.parquet(f"{output_path.rstrip('/')}/{name}") for name in ("rows", "chunks"))
    # Chunks are few beside their samples: hashing them saves sorting all samples for each join.
    last = newest(chunks, CHUNK).hint("shuffle_hash")
    rows, chunks = (table.join(last, [*CHUNK, "epoch"]) for table in (rows, chunks))
    joined = P.join_chunks(rows, chunks.hint("shuffle_hash"))
    return joined.select(*P.SESSION, "seq", "ts", "latency", "jitter", "packet_loss")


def current_summaries(spark: SparkSession, output_path: str) -> DataFrame:
    """Jitter, loss and time span of every session so far; reads one row per chunk."""
    return P.merge_sessions(latest(spark.read.parquet(f"{output_path.rstrip('/')}/chunks"), CHUNK))
