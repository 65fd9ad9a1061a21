"""Similar vectors linked by an epsilon grid order join.

Vectors of length one are turned towards their principal dimensions and sorted by the cells
of a grid whose width is the largest distance at which two of them may be linked. The sorted
sequence is cut into stripes. Two stripes meet only if the boxes around them on the leading
dimensions are near enough, and then halve each other recursively, leaving out intervals
that are provably too far apart. What remains is compared by full products. Equal vectors
are folded first, so any number of copies costs no more than one vector.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkstats.llm.components import connected_components
from linkstats.llm.tables import read_corpus
from linkstats.session import materialize

SIMILARITY = 0.93
#: Dimensions of the grid and of the boxes.
LEADING = 8
#: Vectors in a stripe, and in the intervals that are compared in full.
STRIPE, LEAF = 1024, 128
#: The principal dimensions are fitted on so many vectors. They steer what is skipped, not what is found.
SAMPLE = 2000
#: Allowance for rounding when distances between boxes are judged.
SLACK = 1e-6


def unit_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id, label (as text), width and ``unit``, the vector scaled to length one, as doubles.

    Rows without id or label are left out, and so are vectors that are null, empty or zero or
    hold null or non-finite components.
    """
    def finite(x: Column) -> Column:
        return F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))

    def scale(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            units = []
            for vector in batch["vector"]:
                vector = vector / np.abs(vector).max()  # keeps the squares of huge components finite
                units.append((vector / np.linalg.norm(vector)).tobytes())
            yield batch[["vec_id", "label", "width"]].assign(unit=units)

    return (embeddings.where("vec_id is not null and label is not null and size(embedding) > 0")
            .where(F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0))
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                    F.size("embedding").alias("width"), F.col("embedding").cast("array<double>").alias("vector"))
            .mapInPandas(scale, "vec_id long, label string, width int, unit binary"))


def principal_dimensions(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each width among ``SAMPLE`` vectors, the directions in which those differ most."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("width", "unit").toPandas()
    axes = {}
    for width, rows in sample.groupby("width"):
        known = np.stack([np.frombuffer(u) for u in rows["unit"]])
        axes[width] = np.linalg.svd(known - known.mean(axis=0), full_matrices=False)[2][:LEADING].T
    return axes


def in_grid_order(vectors: DataFrame, reach: float) -> DataFrame:
    """Stripes of at most ``STRIPE`` vectors that follow each other in epsilon grid order.

    A stripe has vectors of one label and width: their ids, how many vectors each stands for
    (``copies``), their places on the leading dimensions and the box around those places.
    """
    axes = principal_dimensions(vectors)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, rows in batch.groupby("width"):
                turn = axes.get(width, np.eye(width, min(width, LEADING)))
                places = np.stack([np.frombuffer(u) for u in rows["unit"]]) @ turn
                yield rows.assign(cell=list(np.floor(places / reach).astype(np.int32)), place=list(places))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, number = TaskContext.get().partitionId(), count()
        for batch in batches:
            for (label, width), rows in batch.groupby(["label", "width"], sort=False):
                for i in range(0, len(rows), STRIPE):
                    own = rows.iloc[i: i + STRIPE]
                    places = np.stack(own["place"])
                    yield pd.DataFrame({
                        "stripe": [(part << 32) + next(number)], "label": [label], "width": [width],
                        "ids": [own["vec_id"].to_numpy(np.int64).tobytes()],
                        "copies": [own["copies"].to_numpy(np.int64).tobytes()],
                        "units": [b"".join(own["unit"])], "places": [places.tobytes()],
                        "low": [places.min(axis=0)], "high": [places.max(axis=0)]})

    order = ["label", "width", "cell", "place", "vec_id"]
    placed = vectors.mapInPandas(place, vectors.withColumns(
        {"cell": F.lit(None).cast("array<int>"), "place": F.lit(None).cast("array<double>")}).schema)
    return materialize(placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
        pack, "stripe long, label string, width int, ids binary, copies binary, units binary, places binary, "
              "low array<double>, high array<double>"))


def near_stripes(stripes: DataFrame, reach: float) -> DataFrame:
    """Pairs of stripes, each with itself included, whose boxes are no further apart than ``reach``."""
    key = ["label", "width", "number"]
    numbered = materialize(stripes.select("stripe", "label", "width", "low", "high").withColumn(
        "number", F.row_number().over(Window.partitionBy("label", "width").orderBy("stripe"))))
    met = (numbered.withColumn("number", F.explode(F.sequence(F.lit(1), "number")))
           .join(numbered.select(*key, F.col("stripe").alias("other"), F.col("low").alias("o_low"),
                                 F.col("high").alias("o_high")), key))
    gaps = F.zip_with(F.zip_with("low", "o_high", lambda a, b: a - b), F.zip_with("o_low", "high", lambda a, b: a - b),
                      lambda a, b: F.greatest(a, b, F.lit(0.0)))
    distance = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)
    return met.where(distance <= reach * reach + SLACK).select("stripe", "other")


class Interval:
    """Consecutive vectors of a stripe."""

    def __init__(self, ids: bytes, copies: bytes, units: bytes, places: bytes):
        self.ids, self.copies = np.frombuffer(ids, np.int64), np.frombuffer(copies, np.int64)
        self.units = np.frombuffer(units).reshape(len(self.ids), -1)
        self.places = np.frombuffer(places).reshape(len(self.ids), -1)


def _compare(a: Interval, b: Interval, of_a: slice, of_b: slice, least: float, out: list) -> None:
    """Add to ``out`` the linked places of two intervals, halving the longer one while both may matter."""
    one, other = a.places[of_a], b.places[of_b]
    gap = np.maximum(np.maximum(one.min(0) - other.max(0), other.min(0) - one.max(0)), 0)
    if gap @ gap > 2 - 2 * least + SLACK:
        return
    if len(one) <= LEAF and len(other) <= LEAF:
        i, j = np.nonzero(a.units[of_a] @ b.units[of_b].T >= least)
        out.append((i + of_a.start, j + of_b.start))
    elif len(one) >= len(other):
        middle = (of_a.start + of_a.stop) // 2
        _compare(a, b, slice(of_a.start, middle), of_b, least, out)
        _compare(a, b, slice(middle, of_a.stop), of_b, least, out)
    else:
        middle = (of_b.start + of_b.stop) // 2
        _compare(a, b, of_a, slice(of_b.start, middle), least, out)
        _compare(a, b, of_a, slice(middle, of_b.stop), least, out)


def _lowest_linked(i: np.ndarray, j: np.ndarray, nodes: int) -> np.ndarray:
    """For each node, one number shared by all nodes that the links (i, j) connect with it."""
    own = np.arange(nodes)
    while True:
        low = np.minimum(own[i], own[j])
        new = own.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == own).all():
            return own
        own = new


def stripe_links(a: Interval, b: Interval, same: bool, least: float) -> pd.DataFrame:
    """Linked vectors of two stripes: vec_id, ``n`` (vectors linked, with copies) and ``root``.

    ``root`` is one vector of those that the links of these stripes connect, so the rows
    grow with the vectors and not with the pairs.
    """
    out = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    _compare(a, b, slice(0, len(a.ids)), slice(0, len(b.ids)), least, out)
    i, j = (np.concatenate(side) for side in zip(*out, strict=True))
    if same:
        i, j = i[i != j], j[i != j]
        ids, ends = a.ids, j
        n = np.bincount(i, a.copies[j], len(ids))
    else:
        ids, ends = np.concatenate([a.ids, b.ids]), j + len(a.ids)
        n = np.concatenate([np.bincount(i, b.copies[j], len(a.ids)), np.bincount(j, a.copies[i], len(b.ids))])
    root = _lowest_linked(i, ends, len(ids))
    linked = n > 0
    return pd.DataFrame({"vec_id": ids[linked], "n": n[linked].astype(np.int64), "root": ids[root[linked]]})


def link_vectors(embeddings: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Links of each vector: vec_id, ``n_links`` and ``component_id``.

    Two vectors of equal label and width are linked if their cosine is ``least`` or more.
    ``n_links`` counts the other vectors linked directly and ``component_id`` is the smallest
    id that links reach. There is one row per input row. Vectors that ``unit_vectors`` leaves
    out have no links and are their own component; so has a row without an id. Rows that
    repeat id, label and vector are one vector; an id with several vectors has the sum of
    their links. Other columns are left out.
    """
    reach = float(np.sqrt(2 - 2 * least))
    units = materialize(unit_vectors(embeddings).withColumn("key", F.md5("unit")))
    value = ["label", "width", "key"]
    members = units.select("vec_id", *value).distinct()
    folded = materialize(units.groupBy(*value).agg(F.min("vec_id").alias("vec_id"), F.first("unit").alias("unit"))
                         .join(members.groupBy(*value).agg(F.count("*").alias("copies")), value).drop("key"))
    stripes = in_grid_order(folded, reach)
    sides = [stripes.select(F.col("stripe").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in (
        "ids", "copies", "units", "places"))) for name in ("stripe", "other")]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                yield stripe_links(Interval(r.stripe_ids, r.stripe_copies, r.stripe_units, r.stripe_places),
                                   Interval(r.other_ids, r.other_copies, r.other_units, r.other_places),
                                   r.stripe == r.other, least)

    found = materialize(near_stripes(stripes, reach).join(sides[0], "stripe").join(sides[1], "other")
                        .mapInPandas(compare, "vec_id long, n long, root long"))
    counted = found.groupBy("vec_id").agg(F.sum("n").alias("n"))
    components = connected_components(found.select("vec_id", "root"))
    first = folded.select("label", "width", F.md5("unit").alias("key"), F.col("vec_id").alias("first"), "copies")
    known = (members.join(first, value)
             .join(counted.withColumnRenamed("vec_id", "first"), "first", "left")
             .join(components.withColumnRenamed("node", "first"), "first", "left")
             .groupBy("vec_id").agg(F.sum(F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
                                    F.min(F.coalesce("component", "first")).alias("component_id")))
    return embeddings.select(F.col("vec_id").cast("long").alias("vec_id")).join(known, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))


def vector_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of the embeddings within each label; the smallest id of each is kept."""
    linked = link_vectors(read_corpus(spark, tables_dir, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
