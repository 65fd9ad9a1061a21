"""Exact top-k inner-product search in three phases with a uniform threshold.

A vector's dimensions are dealt into slices, and each slice ranks the candidates by its own
part of the score. First, the best entries of all slice lists are gathered and scored; the
k-th best total is a cutoff that the answer cannot fall below. Then every slice reports the
entries that reach an equal share of the cutoff: a total at or above it needs at least one
such part. Last, the reported entries are scored in full and ranked.

Vectors travel in blocks: every block of queries meets every block of candidates.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkstats.llm.tables import read_corpus
from linkstats.session import materialize

SLICES = 4
BLOCK = 2048
K = 5
BLOCKS = "block string, width int, ids binary, vectors binary"
#: A query row is known by its block and its place there, as ids may repeat.
ENTRIES = "block string, place int, query_id long, vec_id long, score double"


def integer_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and vector, with each component x as floor(256 x).

    Rows whose vector is null or empty or has a null or non-finite component are left out.
    """
    def finite(x: Column) -> Column:
        return F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))

    return (embeddings.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", finite))
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("vector")))


def in_blocks(vectors: DataFrame) -> DataFrame:
    """Vectors of one width packed into rows of at most ``BLOCK``."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, number = TaskContext.get().partitionId(), count()
        for batch in batches:
            for width, rows in batch.groupby(batch["vector"].map(len)):
                for i in range(0, len(rows), BLOCK):
                    ids = rows["vec_id"].to_numpy(np.int64)[i: i + BLOCK]
                    yield pd.DataFrame({"block": [f"{part}:{next(number)}"], "width": [width], "ids": [ids.tobytes()],
                                        "vectors": [np.stack(rows["vector"].iloc[i: i + BLOCK]).tobytes()]})

    return materialize(vectors.mapInPandas(pack, BLOCKS))


def _entries(row, cutoff: np.ndarray | None, k: int) -> pd.DataFrame | None:
    """Scored entries of one pair of blocks: the first phase without a cutoff, else the second."""
    own, ids = np.frombuffer(row.ids, np.int64), np.frombuffer(row.c_ids, np.int64)
    q = np.frombuffer(row.vectors).reshape(len(own), -1)
    c = np.frombuffer(row.c_vectors).reshape(len(ids), -1)
    slices = min(SLICES, row.width)
    total, chosen = np.zeros((len(own), len(ids))), np.zeros((len(own), len(ids)), bool)
    same = own[:, None] == ids
    for dims in np.array_split(np.arange(row.width), slices):
        part = q[:, dims] @ c[:, dims].T
        total += part
        if cutoff is not None:
            chosen |= part >= cutoff[:, None] / slices
        elif len(ids) <= k + 1:
            chosen[:] = True
        else:  # one more than k, as the query itself may be among them
            best = np.argpartition(-part, k, axis=1)[:, : k + 1]
            np.put_along_axis(chosen, best, True, axis=1)
    chosen &= ~same
    if cutoff is not None:
        chosen &= total >= cutoff[:, None]
    i, j = np.nonzero(chosen)
    return pd.DataFrame({"block": row.block, "place": i, "query_id": own[i], "vec_id": ids[j], "score": total[i, j]})


def _ranked(entries: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("block", "place").orderBy(F.desc("score"), "vec_id")
    return entries.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(queries: DataFrame, candidates: DataFrame, k: int = K) -> DataFrame:
    """The ``k`` best candidates of each query: query_id, rank, vec_id and score.

    Both inputs have vec_id and vector. A query never finds its own id, equal scores rank by
    smaller vec_id, and only vectors of equal width are compared. Queries with fewer
    candidates get all of them. Rows that repeat an id count once per row, so a repeated query
    has its whole list once per row.
    """
    asked = in_blocks(queries)
    # Candidates are stored once and meet every block of queries, without a shuffle by key.
    stored = in_blocks(candidates).select(*(F.col(c).alias(f"c_{c}") for c in ("width", "ids", "vectors")))

    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from (_entries(r, None, k) for r in batch.itertuples() if r.width == r.c_width)

    def second(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                if r.width == r.c_width:
                    known = {x["place"]: x["score"] for x in r.cutoffs} if r.cutoffs is not None else {}
                    yield _entries(r, np.array([known.get(i, -np.inf) for i in range(len(r.ids) // 8)]), k)

    gathered = _ranked(asked.crossJoin(stored).mapInPandas(first, ENTRIES), k)
    cutoffs = (gathered.where(F.col("rank") == k).groupBy("block")
               .agg(F.collect_list(F.struct("place", "score")).alias("cutoffs")))
    told = materialize(asked.join(cutoffs, "block", "left"))
    found = _ranked(told.crossJoin(stored).mapInPandas(second, ENTRIES), k)
    return found.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = integer_vectors(read_corpus(spark, tables_dir, "embeddings"))
    return top_k(vectors.where("vec_id % 50 = 0"), vectors)
