"""Benchmark passages in training documents, found by winnowing.

A benchmark item is leaked where ten of its consecutive words occur in a document. Every
window of ten words is represented by the smallest hash among its runs of four words, so
equal windows have equal fingerprints and no shared span of that length can be missed.
Joining the fingerprints of documents and benchmark leaves few windows, whose words are
then compared in full and merged into spans. All steps are DataFrame operations.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.llm.tables import broadcast_if_small, read_corpus

WINDOW, GRAM = 10, 4
#: ASCII letters, ASCII digits and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The words of a text as written; none for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def _pairwise(array: Column, step: int, combine) -> Column:
    """Element i combined with element i + step; past the end, element i with null.

    The outer one-element transform binds the array to a name. Otherwise the optimizer may
    merge projections and compute the whole array again for each of its elements.
    """
    return F.get(F.transform(F.array(array), lambda own: F.transform(
        own, lambda x, i: combine(x, F.get(own, i + step)))), F.lit(0))


def word_hashes(words: Column) -> Column:
    """Hash of each word. Letter case goes word by word, so neighbours have no influence."""
    return F.transform(words, lambda w: F.xxhash64(F.lower(w)))


def gram_hashes(words: Column) -> Column:
    """Hash of the four words from each word on."""
    return _pairwise(_pairwise(word_hashes(words), 1, F.xxhash64), 2, F.xxhash64)


def fingerprints(words: Column) -> Column:
    """Smallest gram hash of the window that starts at each word."""
    pairs = _pairwise(gram_hashes(words), 1, F.least)
    return _pairwise(_pairwise(pairs, 2, F.least), WINDOW - GRAM - 3, F.least)


PRINTS = {"window": fingerprints, "gram": gram_hashes, "word": word_hashes}


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows of the benchmark: ``gram`` (its words), ``length``, ``kind``,
    ``print`` to look for and ``items``, the ids of the items that hold it.

    Items shorter than a window are one window; they are looked for by their first four
    words, or by the first word if they have fewer.
    """
    item = (benchmark.select("item_id", words_of(F.translate("text", UPPER, LOWER)).alias("words"))
            .where(F.size("words") > 0))
    item = item.withColumn("length", F.least(F.size("words"), F.lit(WINDOW)))
    kind = F.when(F.col("length") == WINDOW, "window").when(F.col("length") >= GRAM, "gram").otherwise("word")
    prints = (F.when(F.col("kind") == "window", fingerprints(F.col("words")))
              .when(F.col("kind") == "gram", gram_hashes(F.col("words"))).otherwise(word_hashes(F.col("words"))))
    ends = F.size("words") - F.col("length") + 1
    starts = item.withColumn("kind", kind).select(
        "*", F.posexplode(F.slice(prints, F.lit(1), ends)).alias("start", "print"))
    gram = F.array_join(F.slice("words", F.col("start") + 1, F.col("length")), " ")
    return (starts.select(gram.alias("gram"), "length", "kind", "print", "item_id")
            .groupBy("gram", "length", "kind", "print").agg(F.collect_set("item_id").alias("items")))


def contaminated_texts(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Leaks by text: ``key`` (the text's MD5), ``n_hit`` and ``items``; clean texts have no row."""
    windows = broadcast_if_small(benchmark_windows(benchmark))
    kinds = sorted(r["kind"] for r in windows.select("kind").distinct().collect())
    keyed = docs.where("text is not null").select(F.md5(F.col("text").cast("binary")).alias("key"), "text")
    found = None
    for kind in kinds:
        looked_for = broadcast_if_small(windows.where(F.col("kind") == kind).groupBy("print", "length").agg(F.lit(1).alias("one")))
        hits = (keyed.select("key", F.posexplode(PRINTS[kind](words_of(F.col("text")))).alias("start", "print"))
                .join(looked_for, "print").select("key", "start", "length"))
        found = hits if found is None else found.union(hits)
    if found is None:
        return keyed.limit(0).select("key", F.lit(0).alias("n_hit"), F.array().cast("array<string>").alias("items"))
    # Copies of a text share its key and are looked at once.
    suspects = broadcast_if_small(found.groupBy("key").agg(F.collect_set(F.struct("start", "length")).alias("spots")))
    texts = (keyed.join(suspects, "key").groupBy("key")
             .agg(F.first("text").alias("text"), F.first("spots").alias("spots")))
    spots = (texts.select("key", words_of(F.translate("text", UPPER, LOWER)).alias("words"), "spots")
             .select("key", "words", F.explode("spots").alias("spot"))
             .where("spot.start + spot.length <= size(words)")
             .select("key", F.col("spot.start").alias("start"), F.col("spot.length").alias("length"),
                     F.array_join(F.slice("words", F.col("spot.start") + 1, F.col("spot.length")), " ").alias("gram")))
    matched = spots.join(windows.select("gram", "length", "items"), ["gram", "length"])
    spans = F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end"))))
    nothing = F.struct(F.lit(0).alias("hit"), F.lit(0).alias("reach"))
    covered = F.aggregate("spans", nothing, lambda s, x: F.struct(
        (s["hit"] + F.greatest(F.lit(0), x["end"] - F.greatest(x["start"], s["reach"]))).alias("hit"),
        F.greatest(s["reach"], x["end"]).alias("reach")), lambda s: s["hit"])
    ids = F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.col("items").cast("array<string>")))))
    return (matched.groupBy("key").agg(spans.alias("spans"), ids.alias("items"))
            .select("key", covered.alias("n_hit"), "items"))


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_hit (words inside leaked windows) and items.

    A null or empty text has no words. An item without words leaks nowhere; one without an
    id counts for hits but is not listed. Repeated rows get equal results; an empty
    benchmark leaves all documents clean. Other columns are left out.
    """
    leaks = broadcast_if_small(contaminated_texts(docs, benchmark))
    counted = docs.select("doc_id", F.md5(F.col("text").cast("binary")).alias("key"),
                          F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("n_words"))
    return counted.join(leaks, "key", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark leaks of every document, with a digest of the leaked items."""
    found = find_contamination(read_corpus(spark, tables_dir, "documents"),
                               read_corpus(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def without_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` without the documents that hold a window of the benchmark.

    Null and empty texts stay, and so does every row if the benchmark is empty. Repeated rows
    share their fate.
    """
    leaks = broadcast_if_small(contaminated_texts(docs, read_corpus(spark, tables_dir, "benchmark")).select("key"))
    return docs.join(leaks, F.md5(docs["text"].cast("binary")) == leaks["key"], "left_anti")
