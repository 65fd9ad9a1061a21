"""Mixing sources to target weights by entropy balancing.

Each source gets a target number of words. Document rates stay as close as possible to one
copy each, in relative entropy, while every source's expected words meet its target. The
solution tilts the rates exponentially with document size; the tilt of each source is found
by Newton steps on the convex dual, computed as distributed sums over a table of sizes.
Rates are then rounded into whole copies whose words still add up to the target.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from linkstats.llm.tables import read_corpus
from linkstats.session import materialize

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
WORD = r"[^\x20\x09-\x0D]+"
#: Documents of a source that are rounded together, about.
ROUNDED_TOGETHER = 20_000
TOLERANCE = 1e-7


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Per source: source, docs, source_size and target.

    Sources in code-point order, null last, take the weights in turn and divide ``share``
    times all words by them. No target exceeds ``MOST_COPIES`` times its source; what is cut
    off goes to the others by weight. The windows here run over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.count("*").alias("docs"), F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    totals = totals.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(MOST_COPIES))
    # In order of words allowed per unit of weight, the full sources come first. If all
    # before one are full and the rest share by weight, one unit is worth "level" words.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    totals = totals.withColumn("level", level)
    # It rises with every full source and falls from the first one that has room left.
    return (totals.withColumn("level", F.max("level").over(everything))
            .select("source", "docs", "source_size",
                    F.least("most", F.col("level") * F.col("weight")).alias("target")))


def balance(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with each source's ``tilt``: a document of size s has the rate
    ``min(MOST_COPIES, exp(tilt * s / mean size))``.

    Newton steps kept inside a shrinking bracket solve all sources at once. The table of
    sizes has one row per source and distinct size, however many documents there are.
    """
    table = materialize(sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")))
    full = F.col("target") >= F.col("source_size") * (MOST_COPIES - 1e-9)
    state = targets.select(
        F.col("source").alias("s"), "docs", "source_size", "target",
        F.when(full, F.lit(1e6)).otherwise(F.lit(0.0)).alias("tilt"),
        F.lit(-1e6).alias("low"), F.lit(1e6).alias("high"), (full | (F.col("source_size") == 0)).alias("done"))
    state = materialize(state)
    while not state.where("not done").isEmpty():
        x = F.col("size") * F.col("docs") / F.col("source_size")
        rate = F.least(F.lit(float(MOST_COPIES)), F.exp(F.least(F.col("tilt") * x, F.lit(1.0))))
        words = F.col("n") * F.col("size") * rate
        sums = (table.join(state.where("not done"), F.col("source").eqNullSafe(F.col("s")))
                .groupBy("s").agg(F.sum(words).alias("words"),
                                  F.sum(F.when(rate < MOST_COPIES, words * x).otherwise(0.0)).alias("slope"))
                .withColumnRenamed("s", "s2"))
        gap = F.col("target") - F.col("words")
        near = F.abs(gap) <= F.col("target") * TOLERANCE
        low = F.when(gap > 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(gap < 0, F.col("tilt")).otherwise(F.col("high"))
        # The dual is solved in the logarithm of the words, where exponentials are lines.
        newton = F.col("tilt") + F.log(F.col("target") / F.col("words")) * F.col("words") / F.nullif("slope", F.lit(0.0))
        middle = (F.greatest(low, F.lit(-1e3)) + F.least(high, F.lit(1e3))) / 2
        step = F.when((newton > low) & (newton < high), newton).otherwise(middle)
        state = materialize(
            state.join(sums, F.col("s").eqNullSafe(F.col("s2")), "left")
            .select("s", "docs", "source_size", "target",
                    F.when(F.col("done") | near, F.col("tilt")).otherwise(step).alias("tilt"),
                    F.coalesce(low, "low").alias("low"), F.coalesce(high, "high").alias("high"),
                    (F.col("done") | near | (F.col("high") - F.col("low") < 1e-12)).alias("done")))
    return state.select(F.col("s").alias("source"), "docs", "source_size", "target", "tilt")


def round_rates(size: np.ndarray, rate: np.ndarray) -> np.ndarray:
    """Whole copies for documents in falling order of size, keeping their summed words.

    What a document gets too much or too little is made up by the next ones. The small
    documents at the end settle what is left.
    """
    copies, owed = np.zeros(len(size), np.int64), 0.0
    for i, (s, r) in enumerate(zip(size.tolist(), rate.tolist(), strict=True)):
        owed += r * s
        copies[i] = min(max(round(owed / s), int(r)), -int(-r // 1)) if s else round(r)
        owed -= copies[i] * s
    for i, s in enumerate(size.tolist()):
        more = min(max(round(owed / s), -copies[i]), MOST_COPIES - copies[i]) if s else 0
        copies[i] += more
        owed -= more * s
    return copies


def mix_sources(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, size, source_size, target and copies (0 to 2).

    Documents are taken whole, so a source misses its target by up to half its largest
    document if the others can't make up for it. Null texts have size 0 and null sources form one source. Rows of equal size in a source
    are settled in order of id, so reruns agree; repeated rows count as rows. Other columns
    are left out.
    """
    sizes = materialize(docs.select("doc_id", "source", F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size")))
    tilts = balance(sizes, materialize(source_targets(sizes)))
    x = F.col("size") * F.col("docs") / F.greatest("source_size", F.lit(1))
    rated = (sizes.join(tilts.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
             .withColumn("rate", F.least(F.lit(float(MOST_COPIES)), F.exp(F.least(F.col("tilt") * x, F.lit(1.0)))))
             .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("docs") / ROUNDED_TOGETHER))))

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "doc_id"], ascending=[False, True])
        rows["copies"] = round_rates(rows["size"].to_numpy(), rows["rate"].to_numpy())
        return rows[["doc_id", "size", "source_size", "target", "copies"]]

    kinds = (StructType().add("doc_id", docs.schema["doc_id"].dataType).add("size", LongType())
             .add("source_size", LongType()).add("target", DoubleType()).add("copies", LongType()))
    return (rated.select("doc_id", "source", "size", "source_size", "target", "rate", "part")
            .groupBy("source", "part").applyInPandas(settle, kinds))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from every document."""
    mixed = mix_sources(read_corpus(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "copies")


def mixed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` with every document repeated as often as the mix takes it.

    Rows that repeat an id all get the number of copies of the one taken most often.
    """
    copies = (mix_sources(docs).groupBy(F.col("doc_id").alias("mixed_id"))
              .agg(F.max("copies").cast("int").alias("copies")).where("copies > 0"))
    # Rows travel as one column, so that none of theirs can clash with those of the join.
    rows = docs.select("doc_id", F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    return (rows.join(copies, F.col("doc_id").eqNullSafe(F.col("mixed_id")))
            .select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))
