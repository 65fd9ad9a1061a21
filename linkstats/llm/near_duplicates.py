"""Near-duplicate documents by DartMinHash signatures and banded joining.

A document is a weighted set: its runs of five words, each weighing as often as it occurs.
Hashed darts fall at random times into the region of every element, the more the heavier
it is, and each dart aims at one coordinate of the signature. The earliest dart of every
coordinate is kept, so two signatures agree in a coordinate with a probability equal to
the weighted Jaccard similarity of their sets.

Documents that agree in a whole band of coordinates are compared with the band's leader by
their exact similarity, and linked documents form a class. Documents of a band that are then
still in different classes are compared with each other in blocks. Documents with equal
signatures are folded first, so a large group of copies costs no more than one document.
"""

import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructType

from linkstats.llm.components import connected_components
from linkstats.llm.tables import broadcast_if_small, read_corpus
from linkstats.session import materialize

WORDS = 5
SIMILARITY = 0.8
#: Documents of similarity 0.8 share one of 20 bands of 6 coordinates with probability 0.998.
BANDS, ROWS = 20, 6
COORDINATES = BANDS * ROWS
#: Expected darts per set; a coordinate stays empty with probability exp(-7).
DARTS = 7 * COORDINATES
#: Bytes of the word runs that are compared at once, unless one document has more.
BLOCK_BYTES = 4_000_000
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
WORD = re.compile(r"\w+")
#: Words whose darts are thrown at once.
BLOCK_WORDS = 1_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' weighted sets as parallel arrays: text number, element, weight.

    Elements hash ``WORDS`` consecutive words, whatever their case; all words are the only
    element of a shorter text. A text without words has no elements. At most 2**20 texts.
    """
    hashes: list[int] = []
    lengths = []
    for text in texts:
        words = list(map(crc32, map(str.encode, WORD.findall(text.lower()))))
        words += [0] * (WORDS - len(words) if words else 0)
        hashes += words
        lengths.append(len(words))
    owner = np.repeat(np.arange(len(texts)), lengths)
    words = np.array(hashes, np.uint64)
    ends = np.repeat(np.cumsum(lengths), lengths)
    full = np.arange(len(words)) + WORDS <= ends
    run = np.zeros(len(words), np.uint64)
    for i in range(WORDS):
        run = mix(run + np.r_[words[i:], np.zeros(min(i, len(words)), np.uint64)] + np.uint64(i + 1))
    # One sort brings equal elements of a text together: its number is in the high bits.
    low = np.uint64(44)
    packed = np.sort((owner[full].astype(np.uint64) << low) | (run[full] >> (np.uint64(64) - low)))
    first = np.flatnonzero(np.r_[True, packed[1:] != packed[:-1]]) if len(packed) else np.zeros(0, np.int64)
    weights = np.diff(np.r_[first, len(packed)])
    packed = packed[first]
    owner = (packed >> low).astype(np.int64)
    return owner, packed & ((np.uint64(1) << low) - np.uint64(1)), weights.astype(np.float64)


def dart_signatures(sets: int, owner: np.ndarray, elements: np.ndarray, weights: np.ndarray,
                    coordinates: int = COORDINATES, darts: int = DARTS) -> np.ndarray:
    """For each of ``sets`` weighted sets, the earliest dart of every coordinate.

    Element ``x`` owns the cells [0, 1), [1, 2), ... up to its weight. Darts fall into each
    cell as a Poisson process in time, driven by hashes of element and cell alone; a dart
    beyond the weight in the last cell misses. A set's time runs until ``darts`` darts are
    expected in it, so most elements of a large set get none. A row of the result holds the
    darts' times and ids in 64 bits, and the highest value where no dart fell.
    """
    out = np.full(sets * coordinates, np.iinfo(np.uint64).max, np.uint64)
    until = darts / np.maximum(np.bincount(owner, weights, sets), 1e-12)
    cells = np.ceil(weights).astype(np.int64)
    element = np.repeat(np.arange(len(elements)), cells)
    cell = np.arange(len(element)) - np.repeat(np.cumsum(cells) - cells, cells)
    key = mix(elements[element] + GOLDEN * (cell + 1).astype(np.uint64))
    room, owner = weights[element] - cell, owner[element]
    time = np.zeros(len(key))
    while len(key):
        key = mix(key + np.uint64(0xD1B54A32D192ED03))
        time = time - np.log(((key >> np.uint64(11)).astype(np.float64) + 1) / 2.0**53)
        live = time <= until[owner]
        key, time, room, owner = key[live], time[live], room[live], owner[live]
        dart = mix(key ^ np.uint64(0xA0761D6478BD642F))
        hit = (dart >> np.uint64(40)).astype(np.float64) / 2.0**24 < room
        dart = dart[hit]
        # Positive floats sort like their bits, so the minimum is the earliest dart.
        value = (time[hit].astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (
            dart & np.uint64(0xFFFFFFFF))
        aim = ((dart >> np.uint64(32)) % np.uint64(coordinates)).astype(np.int64)
        np.minimum.at(out, owner[hit] * coordinates + aim, value)
    return out.reshape(sets, coordinates)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Signature key and band hashes of each text; both null for a text without words."""
    for batch in batches:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        begin = 0
        while begin < len(texts):
            end, size = begin, 0
            while end < len(texts) and size < 6 * BLOCK_WORDS:
                size += len(texts[end])
                end += 1
            owner, elements, weights = shingle_sets(texts[begin:end])
            signature = dart_signatures(end - begin, owner, elements, weights)
            bands = np.zeros((end - begin, BANDS), np.uint64)
            for i in range(ROWS):
                bands = mix(bands + signature[:, i::ROWS] + np.uint64(i + 1))
            key = np.zeros((end - begin, 2), np.uint64)
            for i in range(BANDS):
                key = mix(key + bands[:, i: i + 1] * np.array([1, 0x9E3779B97F4A7C15], np.uint64))
            empty = np.bincount(owner, minlength=end - begin) == 0
            rows = pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).ravel()), BANDS)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(begin, end - begin),
                 pa.array([k.tobytes() for k in key], pa.binary(), mask=empty),
                 rows.cast(pa.list_(pa.int64()))], ["doc_id", "key", "bands"])
            begin = end


@lru_cache(maxsize=64)
def _text_set(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Elements and weights of one text. Leaders and members come up again in other pairs."""
    return shingle_sets([text])[1:]


@F.arrow_udf(DoubleType())
def similarity(one: pa.Array, other: pa.Array) -> pa.Array:
    """Exact weighted Jaccard similarity of two texts' word runs."""
    out = []
    for a, b in zip(one.to_pylist(), other.to_pylist(), strict=True):
        (first, weight), (second, heft) = _text_set(a or ""), _text_set(b or "")
        _, i, j = np.intersect1d(first, second, assume_unique=True, return_indices=True)
        both = np.minimum(weight[i], heft[j]).sum()
        out.append(float(both / max(weight.sum() + heft.sum() - both, 1e-12)))
    return pa.array(out, pa.float64())


@F.arrow_udf(BinaryType())
def packed_set(texts: pa.Array) -> pa.Array:
    """A text's weighted set as sorted 64-bit values: one for each occurrence of an element.

    Weights are whole numbers, so the plain Jaccard similarity of these sets is the weighted one.
    """
    out = []
    for text in texts.to_pylist():
        _, elements, weights = shingle_sets([text or ""])
        times = weights.astype(np.int64)
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        out.append(np.sort(mix(np.repeat(elements, times) + GOLDEN * (nth + 1).astype(np.uint64))).tobytes())
    return pa.array(out, pa.binary())


def _joined_parts(one: list[dict], other: list[dict], threshold: float) -> Iterator[tuple[int, int]]:
    """Pairs of parts that a link between documents of two blocks connects, as far as they are not yet."""
    sets = [np.frombuffer(row["set"], np.uint64) for row in other]
    sizes = np.array([len(s) for s in sets])
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    names = sorted({row["part"] for row in (*one, *other)})
    number = {name: i for i, name in enumerate(names)}
    joined = np.arange(len(names))  # the part that each part has become
    parts = np.array([number[row["part"]] for row in other])
    for row in one:
        own = joined[number[row["part"]]]
        if (joined[parts] == own).all():
            continue
        mine = np.frombuffer(row["set"], np.uint64)
        begin, end = np.searchsorted(values, mine), np.searchsorted(values, mine, "right")
        met = end - begin
        spot = np.arange(met.sum()) + np.repeat(begin - np.cumsum(met) + met, met)
        both = np.bincount(owner[spot], minlength=len(sets))
        linked = both >= threshold * (len(mine) + sizes - both)
        for part in np.unique(joined[parts[linked]]):
            if part != own:
                yield names[own], names[part]
                joined[joined == part] = own


def compared_in_blocks(waiting: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links between parts that share a bucket: ``part`` and ``leader_part``.

    ``waiting`` has doc, part, band and bucket. A bucket's documents are packed into blocks of
    ``BLOCK_BYTES``, and each block meets every block of its bucket once. Rows grow with the
    documents, however many of them are compared.
    """
    bucket = ["band", "bucket"]
    sets = materialize(texts.join(broadcast_if_small(waiting.select("doc").distinct()), "doc")
                       .select("doc", packed_set("text").alias("set")))
    before = Window.partitionBy(*bucket).orderBy("doc").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = materialize(
        waiting.select("doc", "part", *bucket).join(sets.select("doc", F.length("set").alias("size")), "doc")
        .withColumn("block", F.floor(F.sum("size").over(before) / BLOCK_BYTES)).drop("size"))

    def packed(rows: DataFrame) -> DataFrame:
        return (rows.join(sets, "doc").groupBy(*bucket, "block")
                .agg(F.collect_list(F.struct("part", "set")).alias("rows")))

    # A block meets itself without a join. Only buckets of several blocks are packed once more, to be joined.
    pairs = packed(placed).select("rows", F.lit(None).alias("others"))
    several = placed.where("block > 0").select(*bucket).distinct()
    if not several.isEmpty():
        blocks = materialize(packed(placed.join(several, bucket, "left_semi")))
        # Numbers run up to the last block; a document longer than a block may leave some out.
        met = blocks.where("block > 0").select("*", F.explode(F.sequence(F.lit(0), F.col("block") - 1)).alias("other_block"))
        pairs = pairs.union(met.join(blocks.withColumnsRenamed({"block": "other_block", "rows": "others"}),
                                     [*bucket, "other_block"]).select("rows", "others"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one, other in zip(batch["rows"], batch["others"], strict=True):
                rows = one.as_py()
                links = list(_joined_parts(rows, other.as_py() or rows, threshold))
                kind = batch.schema.field("rows").type.value_type.field("part").type
                yield pa.RecordBatch.from_arrays([pa.array([k[i] for k in links], kind) for i in (0, 1)],
                                                 ["part", "leader_part"])

    kind = waiting.schema["part"].dataType
    return pairs.mapInArrow(compare, StructType().add("part", kind).add("leader_part", kind))


def linked_documents(signed: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """Class of every document that shares a band with another: ``doc`` and ``part``.

    ``signed`` has one row per distinct signature: ``doc`` and its ``bands``. A ``part`` is
    the smallest document of those known to be connected. Each document is first compared
    with the leader of its buckets. Where a bucket's documents are not in one part by then,
    all of them are compared that are still apart, so no link between parts is lost.
    """
    rows = signed.select("doc", F.posexplode("bands").alias("band", "bucket"))
    shared = rows.groupBy("band", "bucket").agg(F.count("*").alias("n")).where("n > 1")
    met = materialize(rows.join(shared, ["band", "bucket"]))
    # The original of many edited copies meets more of them than any copy does, so it leads.
    compared = materialize(met.groupBy("doc").agg(F.sum("n").alias("met")))
    texts = materialize(docs.select(F.col("doc_id").alias("doc"), "text")
                        .join(broadcast_if_small(compared.select("doc")), "doc").dropDuplicates(["doc"]))
    ranked = met.select("doc", "band", "bucket").join(compared, "doc")
    leaders = ranked.groupBy("band", "bucket").agg(F.min_by("doc", F.struct(-F.col("met"), "doc")).alias("leader"))
    pairs = ranked.join(leaders, ["band", "bucket"]).where("doc <> leader").select("doc", "leader").distinct()
    others = texts.select(F.col("doc").alias("leader"), F.col("text").alias("other"))
    links = (texts.join(broadcast_if_small(pairs), "doc").join(others, "leader")
             .where(similarity("text", "other") >= threshold).select("doc", "leader"))

    def renamed(parts: DataFrame, links: DataFrame) -> DataFrame:
        merged = connected_components(links).withColumnRenamed("node", "part")
        return materialize(parts.join(merged, "part", "left").select("doc", F.coalesce("component", "part").alias("part")))

    parts = renamed(compared.select("doc", F.col("doc").alias("part")), links)
    placed = met.select("doc", "band", "bucket").join(parts, "doc")
    open_buckets = placed.groupBy("band", "bucket").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    waiting = materialize(placed.join(open_buckets.select("band", "bucket"), ["band", "bucket"]))
    return renamed(parts, compared_in_blocks(waiting, texts, threshold))


def near_duplicate_classes(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """Class of each document: ``doc_id`` and ``class_id``, the smallest id in its class.

    Two documents are linked if their sets of five-word runs have a weighted Jaccard
    similarity of ``threshold`` or more; a class is everything that links connect. One row
    per input row. Texts without words, null ones included, are alone in their class. Rows
    without an id are not compared and have no class. Other columns are left out.
    """
    kinds = (StructType().add("doc_id", docs.schema["doc_id"].dataType).add("key", BinaryType())
             .add("bands", ArrayType(LongType())))
    signed = materialize(docs.select("doc_id", "text").mapInArrow(_signed, kinds))
    folded = materialize(signed.where("key is not null and doc_id is not null")
                         .groupBy("key").agg(F.min("doc_id").alias("doc"), F.min("bands").alias("bands")))
    named = folded.select("key", "doc").join(linked_documents(folded, docs, threshold), "doc", "left").select(
        "key", F.coalesce("part", "doc").alias("class_id"))
    return signed.join(named, "key", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(read_corpus(spark, tables_dir, "documents"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` with one document of each class: the one of smallest id.

    Rows that repeat an id are one document, of which one row stays. Rows without an id stay.
    """
    classes = materialize(near_duplicate_classes(docs).where("doc_id is not null")
                          .groupBy("doc_id").agg(F.min("class_id").alias("_class"), F.count("*").alias("_rows")))
    dropped = classes.where("doc_id <> _class").select("doc_id")
    repeated = classes.where("doc_id = _class and _rows > 1").select("doc_id")
    once = docs.join(dropped.union(repeated), "doc_id", "left_anti").select(docs.columns)
    return once.union(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns))
