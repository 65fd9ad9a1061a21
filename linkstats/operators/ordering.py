"""Positions over a global sort order, without moving all rows to one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkstats.session import materialize


def top_n_with_position(df: DataFrame, order: list[Column], n: int, name: str,
                        skip: int = 0) -> DataFrame:
    """The rows at positions ``skip + 1 .. skip + n`` of ``order``, with their position.

    Spark plans ``orderBy(...).offset(...).limit(...)`` as a per-partition
    top-k followed by a merge, so only ``skip + n`` rows per task ever move.
    The position is then numbered over that bounded result.
    """
    head = df.orderBy(*order)
    if skip:
        head = head.offset(skip)
    head = head.limit(n)
    w = Window.orderBy(*order)
    return head.withColumn(name, (F.row_number().over(w) + F.lit(skip)).cast("int"))


def with_global_position(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Number every row 1, 2, ... in ``order``, scaling with the data.

    The range-partitioned sort leaves partition ``i`` holding keys below those
    of partition ``i + 1``. Rows are numbered inside their partition, the
    per-partition counts (one row per partition) are turned into offsets, and
    the offsets are joined back; no step gathers the rows in one task.
    """
    tag = "__part"
    local = "__local_pos"
    # Computed once: a second sort could draw other partition bounds than the first.
    ranked = materialize(df.orderBy(*order).withColumn(tag, F.spark_partition_id()))
    ranked = ranked.withColumn(
        local, F.row_number().over(Window.partitionBy(tag).orderBy(*order)))
    counts = ranked.groupBy(tag).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        tag,
        (F.sum("__n").over(Window.orderBy(tag).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"))
    # One row per partition of the sort: bounded by the partition count.
    out = ranked.join(F.broadcast(offsets), tag)
    return out.withColumn(name, (F.coalesce(F.col("__offset"), F.lit(0)) + F.col(local))
                          .cast("int")).drop(tag, local, "__offset")
