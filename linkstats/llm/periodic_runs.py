"""Runs of words that repeat with a period, found with suffix trees of a text and its reversal.

Where a stretch of words repeats itself, its smallest repeating unit starts, in one of two
alphabetical orders, with the longest Lyndon word at some place of the stretch. Each place
thus proposes two periods. How far a period holds to the right and to the left is the length
of a longest common extension, which the trees answer in constant time: it is the depth of
the lowest common ancestor of two leaves.

Trees are built only for stretches whose runs of three words recur soon enough. Every run of
four periods and six words lies in such a stretch, so none is missed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: A run holds at least so many words and so many periods.
LENGTH, PERIODS = 6, 4
#: Words whose recurrence marks the stretches to look at.
GRAM = 3
#: Ends every text; lower than any word.
END = -1


class SuffixTree:
    """Ukkonen's suffix tree of a list of word numbers, with constant-time common extensions."""

    def __init__(self, words: list[int]):
        self.size = len(words)
        self._text = [*words, END]
        self._children: list[dict[int, int]] = [{}]
        self._start, self._stop, self._leaf = [0], [0], [-1]
        self._build()
        order, shared = self.leaves()
        self._rank = np.empty(len(order), np.int64)
        self._rank[order] = np.arange(len(order))
        # Level k holds the lowest of 2**k neighbouring depths: the deepest common ancestors of whole ranges.
        self._levels = [np.array(shared, np.int32)]
        while (half := 1 << (len(self._levels) - 1)) * 2 <= len(shared):
            last = self._levels[-1]
            self._levels.append(np.minimum(last[:-half], last[half:]))

    def _add(self, start: int, stop: int, leaf: int) -> int:
        self._children.append({})
        self._start.append(start)
        self._stop.append(stop)
        self._leaf.append(leaf)
        return len(self._start) - 1

    def _build(self) -> None:
        text, children, start, stop = self._text, self._children, self._start, self._stop
        link = {0: 0}
        whole = len(text)
        node = edge = length = 0  # the active point: ``length`` words down the edge that begins with text[edge]
        suffix = 0  # the longest suffix that has no leaf yet
        for at, word in enumerate(text):
            unlinked = 0
            while suffix <= at:
                if not length:
                    edge = at
                child = children[node].get(text[edge])
                if child is None:
                    children[node][text[edge]] = self._add(at, whole, suffix)
                    parent = node
                else:
                    span = stop[child] - start[child]
                    if length >= span:
                        edge, length, node = edge + span, length - span, child
                        continue
                    if text[start[child] + length] == word:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    parent = self._add(start[child], start[child] + length, -1)
                    children[node][text[edge]] = parent
                    start[child] += length
                    children[parent] = {text[start[child]]: child, word: self._add(at, whole, suffix)}
                if unlinked:
                    link[unlinked] = parent
                unlinked = parent
                suffix += 1
                if node:
                    node = link.get(node, 0)
                elif length:
                    length -= 1
                    edge = suffix

    def leaves(self, descending: bool = False) -> tuple[list[int], list[int]]:
        """Suffixes in alphabetical order, and the depth of each one's lowest common ancestor with the one before.

        This is the tree's Euler tour with only the lowest node between leaves kept. With
        ``descending``, words compare the other way round, but an ended suffix still comes first.
        """
        order, shared = [], []
        waiting, depth = [(0, 0, -1)], 0
        while waiting:
            node, above, turn = waiting.pop()
            if turn >= 0:
                depth = turn
            if self._leaf[node] >= 0:
                order.append(self._leaf[node])
                shared.append(depth)
                continue
            below = above + self._stop[node] - self._start[node]
            own = self._children[node]
            words = sorted(own, reverse=not descending)
            if descending and words[0] == END:
                words.append(words.pop(0))
            waiting += [(own[word], below, below) for word in words[:-1]]
            waiting.append((own[words[-1]], below, -1))
        return order, shared

    def extension(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Words that the suffixes at ``i`` and at ``j`` (never the same) have in common."""
        first, last = self._rank[i], self._rank[j]
        first, last = np.minimum(first, last) + 1, np.maximum(first, last)
        level = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), np.int64)
        for k in np.unique(level):
            own = level == k
            row = self._levels[k]
            out[own] = np.minimum(row[first[own]], row[last[own] + 1 - (1 << k)])
        return out


def _lyndon_ends(order: list[int]) -> list[int]:
    """For each place, the end of the longest Lyndon word there: the next suffix that sorts before it."""
    rank = [0] * len(order)
    for i, suffix in enumerate(order):
        rank[suffix] = i
    ends, waiting = [0] * len(order), []
    for i in range(len(order) - 1, -1, -1):
        while waiting and rank[waiting[-1]] > rank[i]:
            waiting.pop()
        ends[i] = waiting[-1] if waiting else len(order)
        waiting.append(i)
    return ends


def runs_of(words: np.ndarray) -> np.ndarray:
    """All runs in a list of word numbers, one row each: start, length and period, in that order."""
    n = len(words)
    ahead, back = SuffixTree(words.tolist()), SuffixTree(words[::-1].tolist())
    begin = np.tile(np.arange(n), 2)
    end = np.concatenate([_lyndon_ends(ahead.leaves(down)[0])[:n] for down in (False, True)])
    period = end - begin
    # The leaf of the end mark stands for the empty suffix, which shares nothing.
    right, left = ahead.extension(begin, end), back.extension(n - begin, n - end)
    length = left + period + right
    found = length >= np.maximum(LENGTH, PERIODS * period)
    return np.unique(np.column_stack([begin - left, length, period])[found], axis=0)


def repeating_stretches(words: np.ndarray) -> list[tuple[int, int]]:
    """Separate intervals, as start and end, that hold every run and the words beside it.

    In a run of period q, each three words come again after q words or fewer, and at least
    3q - 2 places in a row are like that. Places whose distance is too long for the stretch
    they lie in are therefore dropped until none is left to drop.
    """
    places = len(words) - GRAM + 1
    if places < GRAM:
        return []
    kinds = np.uint64(words.max() + 1)
    grams = words.astype(np.uint64)
    grams = (grams[:-2] * kinds + grams[1:-1]) * kinds + grams[2:]
    order = np.argsort(grams, kind="stable")
    again = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
    if len(again) < GRAM:
        return []
    distance = np.full(places, places)
    distance[order[again]] = order[again + 1] - order[again]
    open_ = distance < places
    while True:
        edges = np.flatnonzero(np.diff(np.r_[False, open_, False].astype(np.int8)))
        start, stop = edges[::2], edges[1::2]
        reach = np.where(stop - start >= GRAM, (stop - start + 2) // 3, 0)
        closed = open_.copy()
        closed[open_] = distance[open_] <= np.repeat(reach, stop - start)
        if (closed == open_).all():
            break
        open_ = closed
    out: list[tuple[int, int]] = []
    for a, b, q in zip(start.tolist(), stop.tolist(), reach.tolist(), strict=True):
        end = min(b + q + GRAM, len(words))
        if out and a <= out[-1][1]:
            a, end = out[-1][0], max(out[-1][1], end)
            out.pop()
        out.append((a, end))
    return out


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run in a list of words, by start and then period."""
    numbers: dict[bytes, int] = {}
    coded = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    found = []
    for start, end in repeating_stretches(coded):
        found += [(start + s, length, period) for s, length, period in runs_of(coded[start:end]).tolist()]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of each text: ``doc_id``, ``runs`` and ``collapsed``.

    Words are divided by ASCII white space and numbered from 0. A run is a stretch of at least
    ``LENGTH`` words and ``PERIODS`` periods that no neighbouring word extends; ``runs`` lists
    start, length and period, by start and then period. ``collapsed`` joins the words that are
    left when only the first period of every run stays. Null and empty texts have no words and
    no runs. There is one row per input row, repeated ones included; other columns are left out.
    """
    made = StructType.fromDDL("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_runs, texts = [], []
            for text in batch["text"]:
                words = (text.as_py() or "").encode().split()
                runs = find_runs(words)
                if runs:
                    gone = np.zeros(len(words), bool)
                    for start, length, period in runs:
                        gone[start + period: start + length] = True
                    words = [words[i] for i in np.flatnonzero(~gone).tolist()]
                all_runs.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                texts.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(all_runs, kind), pa.array(texts, pa.string())],
                                             ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(scan, StructType([docs.schema["doc_id"], *made]))


def summarize_runs(docs: DataFrame) -> DataFrame:
    """One row per text: how many runs it has, the one with most periods, and digests.

    ``start``, ``length`` and ``period`` describe the run of greatest length per period, ties to
    the first and then to the shorter period; ``exponent_milli`` is that ratio in thousandths.
    All four are null without a run. ``runs_sha256`` covers the list of runs, one per line, and
    ``collapsed_sha256`` the text that ``collapse_runs`` leaves.
    """
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda a, b: F.when(
        b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return collapse_runs(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
