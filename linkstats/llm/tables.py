"""Shared steps of the text operators: reading tables, fold assignment and label samples."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.session import materialize

#: Tables of at most this many bytes in memory are sent to every executor.
BROADCAST_BYTES = 64 << 20
#: Bytes that a row takes beside its values, and an element of an array beside its text.
ROW_BYTES, ELEMENT_BYTES = 32, 48


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``<tables_dir>/<name>.parquet`` with whatever columns it has."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def held_out(doc_id: Column | str, folds: int, fold: int) -> Column:
    """True for documents whose id hashes to the fold kept away from training."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, folds: int, fold: int,
                   limit: int) -> DataFrame:
    """At most ``limit`` labelled texts for training: columns ``text`` and ``y`` (0 or 1).

    Documents of the held-out fold and rows without a 0/1 label take no part. The choice
    is the ``limit`` lowest id hashes, so classes keep their shares and reruns agree. Only
    the chosen ids, a bounded number, are broadcast to the scan of the texts.
    """
    chosen = (labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("y"))
              .where(F.col("_id").isNotNull() & F.col("y").isin(0, 1) & ~held_out("_id", folds, fold))
              .groupBy("_id").agg(F.max("y").alias("y"))
              .orderBy(F.xxhash64("_id"), "_id").limit(limit))
    texts = docs.select(F.col("doc_id").alias("_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "_id").select("text", "y")


def _bytes_in_memory(df: DataFrame) -> Column:
    """About the bytes that a row of ``df`` takes in memory, whatever the length of its values."""
    size = F.lit(ROW_BYTES)
    for name, kind in df.dtypes:
        size += F.lit(8)
        if kind.startswith("array"):
            size += F.coalesce(F.size(name) * ELEMENT_BYTES + F.octet_length(F.col(name).cast("string")), F.lit(0))
        elif kind in ("string", "binary"):
            size += F.coalesce(F.octet_length(name), F.lit(0))
    return size.cast("long")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df`` computed once, and marked for broadcast only if its measured bytes are few.

    A larger table is left to Spark, which shuffles both sides of the join.
    """
    df = materialize(df)
    total = df.agg(F.sum(_bytes_in_memory(df)).alias("bytes")).first()["bytes"]
    return F.broadcast(df) if (total or 0) <= BROADCAST_BYTES else df
