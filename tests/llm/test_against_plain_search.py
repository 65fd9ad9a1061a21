"""Benchmark leaks and mix targets against plain loops, on random rows made up for the tests."""

import random
import re

import pytest

from linkstats.llm import contamination, mixing, tables


def plain_leaks(text, items):
    """Words of a text that lie in any window of ten words of an item, and the items found."""
    def words(value):
        lower = "".join(c.lower() if c.isascii() else c for c in value or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        looked_for = words(item)
        n = min(10, len(looked_for))
        windows = {tuple(looked_for[i:i + n]) for i in range(len(looked_for) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(item_id)
    return len(own), len(hit), sorted(found)


def test_only_few_bytes_are_broadcast(spark):
    """One row may be too large: what counts is the length of its texts and arrays."""
    rows = spark.range(1).selectExpr("id", "cast(null as string) as nothing", "repeat('x', 1000) as text")
    long = spark.range(1).selectExpr(f"repeat('x', {tables.BROADCAST_BYTES}) as text")
    wide = spark.range(1).selectExpr("sequence(1, 2000000) as numbers")

    def hinted(df):
        return "broadcast" in tables.broadcast_if_small(df)._jdf.queryExecution().logical().toString().lower()

    assert [hinted(df) for df in (rows, rows.limit(0), long, wide)] == [True, True, False, False]


@pytest.mark.parametrize("seed,most_bytes", [(0, tables.BROADCAST_BYTES), (1, tables.BROADCAST_BYTES), (1, -1)])
def test_leaks_equal_plain_search(spark, monkeypatch, seed, most_bytes):
    """Few different words, so that windows overlap, repeat and nearly match. Once without broadcasts."""
    monkeypatch.setattr(tables, "BROADCAST_BYTES", most_bytes)
    rng = random.Random(seed)
    # Not all of these change case alike: only ASCII letters may be folded.
    vocabulary = ["a", "B", "É", "é", "7", "ß", "İ"]

    def text(n):
        return "".join(rng.choice(vocabulary[:rng.choice([2, 7])]) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))

    items = [(f"i{i}", text(rng.choice([1, 3, 5, 9, 10, 11, 25]))) for i in range(25)]
    items += [("empty", ""), ("null", None), ("marks", "-- !"), items[0]]
    texts = [text(rng.randrange(40)) for _ in range(60)]
    texts += [f"{text(8)} {items[i][1]} {text(8)}" for i in range(25)]
    texts += [items[3][1].upper(), None, "", "...", texts[0]]
    # Items of one word would hit nearly every text; half of the runs go without short ones.
    items = [i for i in items if seed or len(i[1] or "") > 18 or not i[1]]
    found = contamination.find_contamination(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame(items, "item_id string, text string"))
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}
    assert got == {i: plain_leaks(t, items) for i, t in enumerate(texts)}


def plain_targets(sizes):
    """Targets by handing out the words again until no source is above twice its size."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    left, targets, open_sources = 1.5 * sum(sizes.values()), {}, set(order)
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        above = {s for s in open_sources if unit * weights[s] > 2 * sizes[s]}
        for s in above or open_sources:
            targets[s] = 2 * sizes[s] if above else unit * weights[s]
            left -= targets[s]
        open_sources -= above or open_sources
    return targets


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_repeated_sharing(spark, seed):
    rng = random.Random(seed)
    names = [None, "", "Z", "a", "é", "b", "c"][:rng.randrange(2, 8)]
    rows = [(s, rng.randrange(1, 10 ** rng.randrange(1, 5))) for s in names for _ in range(3)]
    sizes = {s: sum(n for name, n in rows if name == s) for s in names}
    got = mixing.source_targets(spark.createDataFrame(rows, "source string, size long"))
    assert {r.source: r.target for r in got.collect()} == {s: pytest.approx(t) for s, t in plain_targets(sizes).items()}
