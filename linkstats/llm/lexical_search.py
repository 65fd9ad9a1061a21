"""Ranked word search: items look for their best documents by dense products of term counts and impacts.

Items come in tiles whose vocabulary is small. One scan of the documents keeps the terms that
the tile knows, with the counts that the scores need. A document's impact for a term is a
whole number, and so is an item's count of it. Both are laid out as matrices of doubles, cut
so that no sum of products reaches 2**53; their product is then exact on any machine.
Every tile keeps the best documents of each item, equal scores included, and those are ranked.
"""

from collections import Counter
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkstats.llm.tables import read_corpus
from linkstats.session import materialize

K = 20
#: Bytes of item text in a tile, unless one item is longer.
TILE_BYTES = 1_000_000
#: Sizes of the matrices: items, terms and documents multiplied at once.
ITEMS, TERMS, DOCUMENTS = 64, 1024, 2048
#: Doubles hold every whole number up to here.
EXACT = 2**53
#: A term's impact is below its weight times this.
HIGHEST = 1_000_000
#: Columns of a block of documents that hold 64-bit whole numbers.
PACKED = ["ids", "sizes", "ends", "terms", "counts"]
#: A-Z become a-z, and all other ASCII characters but letters and digits become spaces.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order: runs of ASCII letters and digits and all characters beyond ASCII."""
    return (text or "").encode().translate(FOLDED).split()


class ItemTile:
    """Some items, the terms they hold, and how often."""

    def __init__(self, ids: list[int | None], texts: list[str | None]):
        self.ids = ids
        counts = [Counter(terms_of(text)) for text in texts]
        self.number = {term: i for i, term in enumerate(sorted(set().union(*counts)))}
        self.counts = [{self.number[term]: n for term, n in own.items()} for own in counts]

    def matrices(self, weights: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Blocks of items as first item, term numbers, and counts by item and term.

        Counts are doubles where no sum of their products with impacts can reach ``EXACT``. A
        single term that an item repeats too often for that has a block of whole numbers.
        """
        for begin in range(0, len(self.counts), ITEMS):
            block = self.counts[begin: begin + ITEMS]
            terms = np.array(sorted(set().union(*block)), np.int64)
            column = {t: i for i, t in enumerate(terms.tolist())}
            counts = np.zeros((len(block), len(terms)), np.int64)
            for i, own in enumerate(block):
                counts[i, [column[t] for t in own]] = list(own.values())
            largest = counts.max(axis=0, initial=0).astype(float) * weights[terms] * HIGHEST
            start, total = 0, 0.0
            for end, size in enumerate([*largest, np.inf]):
                if end > start and (total + size >= EXACT or end - start == TERMS):
                    kind = float if total < EXACT else np.int64
                    yield begin, terms[start:end], counts[:, start:end].astype(kind)
                    start, total = end, 0.0
                total += size


def item_tiles(items: DataFrame) -> DataFrame:
    """The items in rows of at most ``TILE_BYTES`` of text: arrays ``ids`` and ``texts``."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            size = batch["text"].str.len().fillna(0).cumsum()
            for _, rows in batch.groupby((size // TILE_BYTES).to_numpy()):
                yield pd.DataFrame({"ids": [rows["item_id"].tolist()], "texts": [rows["text"].tolist()]})

    return (items.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
            .where("item_id is not null").mapInPandas(pack, "ids array<long>, texts array<string>"))


def tile_postings(docs: DataFrame, tile: ItemTile) -> DataFrame:
    """Blocks of documents with the tile's terms in them.

    ``ids``, ``sizes`` (all words) and ``ends`` go by document, ``terms`` and ``counts`` by its
    entries up to that end. ``documents`` and ``words`` total the block, and ``held`` says how
    many of its documents hold which term.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tile.number)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value
        schema = pa.schema([*((name, pa.binary()) for name in PACKED), ("documents", pa.int64()), ("words", pa.int64()),
                            ("held", pa.list_(pa.struct([("term", pa.int32()), ("n", pa.int64())])))])
        for batch in batches:
            for begin in range(0, batch.num_rows, DOCUMENTS):
                part = batch.slice(begin, DOCUMENTS)
                ids, sizes, ends, terms, counts = [], [], [], [], []
                documents, total, held = 0, 0, Counter()
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"], strict=True):
                    words = terms_of(text.as_py())
                    own = Counter(map(number.get, words))
                    own.pop(None, None)
                    documents, total = documents + bool(words), total + len(words)
                    held.update(own.keys())
                    if doc_id is not None:
                        ids.append(doc_id)
                        sizes.append(len(words))
                        terms += own.keys()
                        counts += own.values()
                        ends.append(len(terms))
                yield pa.RecordBatch.from_pylist([{
                    "documents": documents, "words": total, "held": [{"term": t, "n": n} for t, n in held.items()]
                } | {name: np.array(values, np.int64).tobytes() for name, values in zip(
                    PACKED, (ids, sizes, ends, terms, counts), strict=True)}], schema)

    return materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, ", ".join(f"{name} binary" for name in PACKED)
        + ", documents long, words long, held array<struct<term: int, n: long>>"))


def term_weights(postings: DataFrame, terms: int, documents: int) -> np.ndarray:
    """Weight of each term of a tile, higher for terms that fewer documents hold."""
    held = dict(postings.select(F.inline("held")).groupBy("term").agg(F.sum("n")).collect())
    return np.array([floor(1000 * log((2 * documents + 2) / (2 * held.get(t, 0) + 1))) for t in range(terms)], np.int64)


def _best(place: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` highest scores of each place, ties to the smaller id."""
    order = np.lexsort((ids, -scores, place))
    place, ids, scores = place[order], ids[order], scores[order]
    first = np.searchsorted(place, place)
    keep = np.arange(len(place)) - first < k
    return place[keep], ids[keep], scores[keep]


def _rank_tile(docs: DataFrame, tile: ItemTile, k: int) -> DataFrame:
    postings = tile_postings(docs, tile)
    documents, words = postings.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    weights = term_weights(postings, len(tile.number), documents)
    shared = docs.sparkSession.sparkContext.broadcast((tile.ids, list(tile.matrices(weights)), weights))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items, matrices, weights = shared.value
        best = tuple(np.zeros(0, np.int64) for _ in range(3))
        for batch in batches:
            for r in batch.itertuples():
                ids, sizes, ends, terms, counts = (np.frombuffer(getattr(r, name), np.int64) for name in PACKED)
                # Python's whole numbers: this product outgrows 64 bits in a large corpus.
                length = np.array([75 + 25 * n * documents // max(words, 1)
                                   for n in sizes.tolist()], np.int64)
                doc = np.repeat(np.arange(len(ids)), np.diff(ends, prepend=0))
                impact = weights[terms] * ((1_000_000_000 * counts) // (1000 * counts + 12 * length[doc]))
                scores = np.zeros((len(items), len(ids)), np.int64)
                for begin, columns, times in matrices:
                    row = np.full(len(weights), -1)
                    row[columns] = np.arange(len(columns))
                    mine = row[terms] >= 0
                    dense = np.zeros((len(columns), len(ids)), times.dtype)
                    dense[row[terms[mine]], doc[mine]] = impact[mine]
                    scores[begin: begin + len(times)] += (times @ dense).astype(np.int64)
                # Everything as high as the k-th score stays, so equal scores are ranked by id below.
                least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.zeros(len(items), np.int64)
                place, found = np.nonzero((scores > 0) & (scores >= least[:, None]))
                best = _best(*(np.concatenate(both) for both in zip(
                    best, (place, ids[found], scores[place, found]), strict=True)), k)
        place, ids, scores = best
        yield pd.DataFrame({"place": place, "item_id": np.array(items, np.int64)[place], "doc_id": ids, "score": scores})

    found = postings.drop("documents", "words", "held").mapInPandas(search, "place int, item_id long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("place").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = K) -> DataFrame:
    """The ``k`` documents that match each item best: item_id, rank, doc_id and score.

    Terms weigh more the fewer documents hold them, and count less in long documents. Only
    scores above 0 are listed, equal ones by ascending doc_id. Documents without an id count
    in the statistics but are not listed; null and empty texts have no terms; items without
    an id or terms have no rows. A repeated item row has its own list, and a repeated
    document row its own place in the lists. Other columns are left out.

    The documents are scanned once per tile of items, and a tile holds ``TILE_BYTES`` of text.
    """
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for row in item_tiles(items).toLocalIterator():
        found = found.union(_rank_tile(docs, ItemTile(row["ids"], row["texts"]), k))
    return found


def matching_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return rank_documents(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark"))
