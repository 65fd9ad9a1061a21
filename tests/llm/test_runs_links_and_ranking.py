"""Periodic runs, vector links and word search on small made-up rows, against brute-force versions."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from linkstats.llm import lexical_search, periodic_runs, vector_links


def slow_runs(words):
    """Every run by trying all periods."""
    n, out = len(words), []
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            own = words[start: start + length]
            if length >= max(6, 4 * q) and not any(own[r:] == own[:-r] for r in range(1, q)):
                out.append((start, length, q))
            i += i == start
    return sorted(out, key=lambda run: (run[0], run[2]))


def test_runs_equal_brute_force():
    rng = random.Random(3)
    for kinds in (1, 2, 3, 5):
        for _ in range(700):
            around = [b"%d" % rng.randrange(kinds) for _ in range(rng.randrange(25))]
            unit = [b"%d" % rng.randrange(kinds + 1) for _ in range(rng.randint(1, 6))]
            words = around + (unit * 9)[: rng.randrange(45)] + around
            assert periodic_runs.find_runs(words) == slow_runs(words)


def test_suffix_tree_extensions():
    words = [1, 2, 1, 2, 1, 3, 1, 2]
    tree = periodic_runs.SuffixTree(words)
    i, j = np.array([(a, b) for a in range(9) for b in range(9) if a != b]).T
    want = [next((k for k in range(9) if max(a, b) + k >= 8 or words[a + k] != words[b + k]), 0) for a, b in zip(i, j)]
    assert tree.extension(i, j).tolist() == want
    assert tree.leaves()[0] == sorted(range(9), key=lambda s: words[s:])


def test_collapse_keeps_one_period(spark):
    texts = {1: "say " + "la li " * 5 + "end", 2: None, 3: "", 4: " \t one word\n", 5: "x " * 40_000, 6: "a b c a b c"}
    docs = spark.createDataFrame([(i, t, "r") for i, t in [*texts.items(), (1, texts[1])]], "doc_id long, text string, runs string")
    rows = {r["doc_id"]: r for r in periodic_runs.collapse_runs(docs).collect()}
    assert [tuple(r) for r in rows[1]["runs"]] == [(1, 10, 2)] and rows[1]["collapsed"] == "say la li end"
    assert rows[2]["collapsed"] == rows[3]["collapsed"] == "" and rows[4]["collapsed"] == "one word"
    assert rows[5]["collapsed"] == "x" and rows[6]["runs"] == []
    short = {r["doc_id"]: r for r in periodic_runs.summarize_runs(docs).collect()}
    assert tuple(short[1])[:6] == (1, 1, 1, 10, 2, 5000)
    assert tuple(short[6])[:6] == (6, 0, None, None, None, None) and short[2]["runs_sha256"] == short[6]["runs_sha256"]
    assert periodic_runs.summarize_runs(docs).count() == 7 and periodic_runs.summarize_runs(docs.limit(0)).count() == 0


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "LEAF", 4)  # so that small stripes are halved, too
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 5))
    made = centres[rng.integers(0, 12, 150)] + rng.normal(size=(150, 5)) * rng.choice([0, 0.05, 0.3], (150, 1))
    rows = [(i, v.tolist(), i % 3, "x") for i, v in enumerate(made)]
    rows += [(200 + i, v, 0, "x") for i, v in enumerate([None, [], [0.0] * 5, [math.nan] * 5, [1.0, None, 0.0, 0.0, 0.0], [1.0, 0.0]])]
    rows += [(300, made[0].tolist(), None, "x"), (0, made[0].tolist(), 0, "x"), (301, [1e300, 1e300], 5, "x"), (302, [3.0, 3.0], 5, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, n string")
    got = sorted(map(tuple, vector_links.link_vectors(table).collect()))

    unit = made / np.linalg.norm(made, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.93) & (np.arange(150)[:, None] % 3 == np.arange(150) % 3) & ~np.eye(150, dtype=bool)
    lowest = np.arange(150)
    for _ in range(150):
        lowest = np.minimum(lowest, np.where(linked, lowest, 150).min(axis=1))
    want = [(i, int(linked[i].sum()), int(lowest[i])) for i in range(150)]
    want += [(0, want[0][1], want[0][2]), (301, 1, 301), (302, 1, 301), *((i, 0, i) for i in (*range(200, 206), 300))]
    assert got == sorted(want) and any(n > 3 for _, n, _ in got)
    assert vector_links.link_vectors(table.limit(0)).count() == 0


def slow_ranking(docs, items, k):
    word = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def terms(text):
        return word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    split = [(i, terms(t)) for i, t in docs]
    n, total = sum(bool(w) for _, w in split), sum(len(w) for _, w in split)
    held = Counter(t for _, w in split for t in set(w))
    out = []
    for item, text in items:
        scores = []
        for i, words in split:
            m, own = 75 + 25 * len(words) * n // max(total, 1), Counter(words)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
                        * (10**9 * own[t] // (1000 * own[t] + 12 * m)) for t in terms(text) if own[t])
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("exact", [lexical_search.EXACT, 10**9, 10**4])
def test_ranking_equals_brute_force(spark, monkeypatch, exact):
    # Lower bounds for exact sums cut the vocabulary into more tiles, or leave the doubles altogether.
    for name, value in (("EXACT", exact), ("DOCUMENTS", 7), ("ITEMS", 2), ("TERMS", 5)):
        monkeypatch.setattr(lexical_search, name, value)
    rng = random.Random(8)
    words = ["Alpha", "be-ta", "GÄRTEN", "中文", "x1", "the", "of", "42", "Z", "é"]
    docs = [(i, " ".join(rng.choices(words, range(1, 11), k=rng.randrange(12)))) for i in range(80)]
    docs += [(100 + i, docs[5][1]) for i in range(9)] + [(200, None), (None, "alpha x1"), (201, "the " * 50_000), (202, ".,!")]
    items = [(1, "alpha the THE beta"), (2, "x1, 42!"), (3, None), (4, "nowhere"), (5, "é z gärten gÄrten"), (6, "the " * 300)]
    documents = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    got = lexical_search.rank_documents(documents, asked, 6)
    assert sorted(map(tuple, got.collect())) == slow_ranking(docs, items, 6)
    if exact == 10**4:
        assert lexical_search.rank_documents(documents.limit(0), asked).count() == 0
        assert lexical_search.rank_documents(documents, asked.limit(0)).count() == 0
