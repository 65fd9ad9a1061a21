"""Toxicity scores from a lexicon that tolerates misspellings and reads the context.

A lexicon of abusive terms and word stems is learned from labelled documents. Every
distinct word of a text is run as a Levenshtein automaton over the lexicon's trie, which
finds entries within one edit; a misspelled hit counts a little less than an exact one.
Hits are weighed by their context: words in quotation marks
or after a reporting phrase count less than words aimed at the reader, and the strongest
window of nearby words counts most. A logistic model turns these figures into a score.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.llm.logistic import fit_logistic, predict_logistic
from linkstats.llm.tables import held_out, labelled_texts, read_corpus
from linkstats.session import materialize

THRESHOLD = 0.3
#: Labelled texts that the lexicon and the model are fitted on.
LABELLED_TEXTS = 12_000
WINDOW = 40
MEMO_WORDS = 200_000
WORD = re.compile(r"\w+")
STEM_LENGTHS = range(3, 9)
#: Insults known before any label is seen.
SEED_TERMS = ("idiot", "moron", "stupid", "pathetic", "worthless", "disgusting", "loser", "scum",
              "trash", "clown")
#: Ordinary words within one edit of these insults.
ORDINARY = frozenset((
    "blown", "boron", "brash", "closer", "clon", "crash", "crown", "doser", "flown", "idiom", "laser", "leser", "loner",
    "lose", "loses", "losen", "loper", "lover", "lower", "moon", "oser", "poser", "rash", "thrash"))
#: What a misspelled hit weighs beside an exact one.
MISSPELLED = 0.7
#: Letters from which an entry may differ by any edit, and by a typical slip.
ANY_EDIT, SLIP = 5, 3
#: Words before a term that mark it as reported speech, and words that aim it at someone.
REPORTING = {"word", "term", "called", "said", "says", "wrote", "quote", "quoted", "slur", "phrase"}
ADDRESSING = {"you", "your", "youre", "ur", "u"}
QUOTES = "\"“”„«»"


class Lexicon:
    """Terms and stems in one trie; ``find`` intersects it with a word's automaton.

    A term matches the word itself and a stem any word that starts with it. Either also
    matches with one edit: a letter added, left out or replaced, or two neighbours swapped.
    Short terms have many ordinary words one edit away, so below five letters only swapped
    or doubled letters and digits in place of letters count, and short stems match exactly.
    ``ordinary`` words are never taken for misspellings.
    """

    def __init__(self, terms: dict[str, float], stems: dict[str, float], ordinary: Iterable[str] = ORDINARY):
        self.trie: dict = {}
        self.ordinary = frozenset(ordinary)
        for kind, entries in (("term", terms), ("stem", stems)):
            for entry, weight in entries.items():
                node = self.trie
                for letter in entry:
                    node = node.setdefault(letter, {})
                node[kind] = weight  # edges have one letter, so these keys can't clash

    def find(self, word: str) -> tuple[float, bool]:
        """Weight of the best entry for ``word`` (0 if none) and whether the match is exact."""
        best = _follow(self.trie, word, 0, 0, 0)
        if best or len(word) < SLIP or word in self.ordinary:
            return best, True
        # The automaton's states: ``node`` has read ``word[:i]`` without an edit. Each edit
        # leads to a state from which the rest has to match.
        node = self.trie
        for i in range(len(word) + 1):
            own, after, rest = word[i: i + 1], word[i + 1: i + 2], word[i + 1:]
            replaced = SLIP if own.isdigit() else ANY_EDIT
            for letter, child in node.items():
                if len(letter) > 1:
                    continue
                if not own or own in child:
                    best = max(best, _follow(child, own + rest, i + 1, ANY_EDIT, ANY_EDIT))
                if own and (not after or after in child):
                    best = max(best, _follow(child, rest, i + 1, replaced, ANY_EDIT))
            if own:
                doubled = own == after or i and own == word[i - 1]
                best = max(best, _follow(node, rest, i, SLIP if doubled else ANY_EDIT, ANY_EDIT))
            if after in node and after:
                best = max(best, _follow(node, after + own + word[i + 2:], i, SLIP, ANY_EDIT))
            if own not in node:
                break
            node = node[own]
        return best, False


def _follow(node: dict, rest: str, depth: int, term_length: int, stem_length: int) -> float:
    """Weight of the best entry of enough letters that ``rest`` leads to from ``node``."""
    best = 0.0
    for letter in rest:
        node = node.get(letter)
        if node is None:
            return best
        depth += 1
        if "stem" in node and depth >= stem_length:
            best = max(best, node["stem"])
    return max(best, node["term"]) if "term" in node and depth >= term_length else best


class _Memo(dict):
    """Lexicon results by word; emptied when full, so its size stays bounded."""

    def __init__(self, lexicon: Lexicon):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str):
        if len(self) >= MEMO_WORDS:
            self.clear()
        weight, exact = self.lexicon.find(word)
        hit = self[word] = (weight, exact) if weight else None
        return hit


FEATURES = 4


def text_features(text: str | None, memo: _Memo) -> list[float]:
    """Context-weighted hit figures of one text; all zero if nothing matches."""
    lowered = (text or "").lower()
    words = WORD.findall(lowered)
    found = [(i, hit) for i, hit in enumerate(map(memo.__getitem__, words)) if hit]
    if not found:
        return [0.0] * FEATURES
    spans = _spans(lowered, [i for i, _ in found])
    hits, quoted = [], 0.0
    for (i, (weight, is_exact)), (start, end) in zip(found, spans, strict=True):
        near = words[max(0, i - 4): i]
        mention = (lowered[max(0, start - 1): start] in QUOTES and start > 0
                   and lowered[end: end + 1] in QUOTES and end < len(lowered)
                   or not REPORTING.isdisjoint(near))
        aimed = not ADDRESSING.isdisjoint(near)
        value = weight * (1.0 if is_exact else MISSPELLED) * (0.3 if mention else 1.5 if aimed else 1.0)
        quoted += mention
        hits.append((i, value))
    total = sum(v for _, v in hits)
    return [_strongest(hits), math.log1p(total), 100 * total / (len(words) + 100), quoted / len(found)]


def _spans(lowered: str, wanted: list[int]) -> list[tuple[int, int]]:
    """Character spans of the words at the wanted positions."""
    spans, k = [], 0
    for i, m in enumerate(WORD.finditer(lowered)):
        if i == wanted[k]:
            spans.append(m.span())
            k += 1
            if k == len(wanted):
                break
    return spans


def _strongest(hits: list[tuple[int, float]]) -> float:
    """The largest sum of hits within ``WINDOW`` consecutive words, on a log scale."""
    best = total = 0.0
    left = 0
    for i, value in hits:
        total += value
        while i - hits[left][0] >= WINDOW:
            total -= hits[left][1]
            left += 1
        best = max(best, total)
    return math.log1p(best)


def learn_lexicon(samples: DataFrame, min_support: int = 3, size: int = 200) -> Lexicon:
    """Terms and stems that labelled abusive texts use far more often than others.

    Each partition counts its words and stems first; a text counts an entry at most three
    times. The ``size`` entries with the highest log-likelihood ratio are kept. Words close to
    them that other texts use as well are ordinary words, not misspellings.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, y in zip(batch["text"], batch["y"], strict=True):
                words = Counter(WORD.findall(text.lower()))
                entries: Counter = Counter()
                for word, n in words.items():
                    entries["=" + word] += n
                    for k in STEM_LENGTHS:
                        if len(word) > k:
                            entries[word[:k]] += n
                own = seen[int(y)]
                for entry, n in entries.items():
                    own[entry] += min(n, 3)
                own[""] += sum(words.values())
        yield pd.DataFrame([(e, seen[1][e], seen[0][e]) for e in seen[0].keys() | seen[1].keys()],
                           columns=["entry", "abusive", "other"])

    counts = materialize(samples.mapInPandas(count, "entry string, abusive long, other long")
                         .groupBy("entry").agg(F.sum("abusive").alias("a"), F.sum("other").alias("o")))
    total = counts.where("entry = ''").first()
    terms, stems = dict.fromkeys(SEED_TERMS, 3.0), {}
    if total is None or not total["a"] or not total["o"]:
        return Lexicon(terms, stems)
    share = total["a"] / (total["a"] + total["o"])
    expected = (F.col("a") + F.col("o")) * share
    ratio = F.log((F.col("a") + 0.5) / (expected + 0.5))
    ranked = (counts.where((F.col("entry") != "") & (F.col("a") >= min_support))
              .withColumn("ratio", ratio).withColumn("gain", F.col("a") * ratio - (F.col("a") - expected))
              .where("ratio > 0.7 and gain > 4").orderBy(F.desc("gain"), "entry").limit(size).collect())
    words = {row["entry"][1:]: row["a"] for row in ranked if row["entry"].startswith("=")}
    for row in ranked:
        entry, weight = row["entry"], min(4.0, float(row["ratio"]) * 1.5)
        if any(entry.lstrip("=").startswith(s) or s.startswith(entry) for s in stems):
            continue
        # A stem that owes most of its count to one word is that word, not a stem.
        if any(w.startswith(entry) and n > 0.5 * row["a"] for w, n in words.items()):
            continue
        if entry.startswith("="):
            terms[entry[1:]] = weight
        elif entry not in terms:
            stems[entry] = weight
    lexicon = Lexicon(terms, stems)

    def close(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [lexicon.find(entry[1:]) for entry in batch["entry"]]
            yield batch[[weight > 0 and not exact for weight, exact in found]]

    ordinary = (counts.where(F.col("entry").startswith("=") & (F.col("o") >= min_support) & (ratio <= 0.7))
                .select("entry").mapInPandas(close, "entry string").collect())
    return Lexicon(terms, stems, ORDINARY.union(row["entry"][1:] for row in ordinary))


class ToxicityModel:
    """A lexicon with the logistic weights of its figures."""

    def __init__(self, lexicon: Lexicon, beta: np.ndarray):
        self.lexicon, self.beta = lexicon, beta

    def scores(self, text):
        """Column of scores from 0 to 1 for a text column; null counts as empty."""
        lexicon, beta = self.lexicon, self.beta

        @F.arrow_udf("double")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            memo = _Memo(lexicon)
            for texts in batches:
                x = np.array([text_features(t.as_py(), memo) for t in texts]).reshape(-1, FEATURES)
                yield pa.array(predict_logistic(beta, x))

        return score(text)


def fit_toxicity(docs: DataFrame, labels: DataFrame, limit: int = LABELLED_TEXTS) -> ToxicityModel:
    """Learn lexicon and weights from labelled documents outside the held-out fold.

    ``limit`` bounds the labelled texts. Without usable labels, the seed
    terms decide with fixed weights.
    """
    samples = labelled_texts(docs, labels, "toxic", 4, 2, limit)
    lexicon = learn_lexicon(samples)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memo = _Memo(lexicon)
        for batch in batches:
            yield pd.DataFrame({"x": [text_features(t, memo) for t in batch["text"]], "y": batch["y"]})

    rows = samples.mapInPandas(features, "x array<double>, y int").toPandas()
    y = rows["y"].to_numpy(dtype=float)
    if len(set(y)) < 2:
        return ToxicityModel(lexicon, np.array([2.0, 0.5, 0.2, -1.0, -4.0]))
    x = np.stack(rows["x"])
    return ToxicityModel(lexicon, fit_logistic(x, y))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """Per row of ``docs``: doc_id, held_out, score and predicted (1 from ``threshold`` up).

    Repeated rows are scored like any other; null and empty texts get the score of a text
    without hits; an empty table gives no rows. Other columns are left out.
    """
    scored = docs.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"),
                         model.scores(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels outside the held-out fold."""
    docs = read_corpus(spark, tables_dir, "documents")
    return score_toxicity(docs, fit_toxicity(docs, read_corpus(spark, tables_dir, "labels")))


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` without the rows judged toxic; the model is fitted on the labelled tables.

    Each row is judged by its text alone, so repeated rows share their fate. Null and empty
    texts stay.
    """
    model = fit_toxicity(read_corpus(spark, tables_dir, "documents"),
                         read_corpus(spark, tables_dir, "labels"))
    return docs.where(model.scores(F.col("text")) < THRESHOLD)
