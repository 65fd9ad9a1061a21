"""The corpus pipeline and each of its stages on made-up documents, odd rows included."""

import random

import pytest

import corpus_pipeline
from linkstats.llm import near_duplicates

rng = random.Random(11)
WORDS = ["".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(2, 8))) for _ in range(900)]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id int, copies int"


def prose(n):
    return " ".join(rng.choices(WORDS, k=n))


#: All made up for the test: a benchmark passage, insults and an address.
LEAK, INSULTS, MAIL = prose(15), "you idiot, what a moron, stupid scum ", "jane@mail.example.org"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    copied = prose(200)
    texts = [prose(80) for _ in range(60)] + [prose(40) + INSULTS * 2 for _ in range(30)]
    texts += [copied, copied, copied + " end", prose(50) + " " + LEAK, f"write to {MAIL} {prose(60)}", None, "", "two words"]
    rows = [(i, t, None if i % 9 == 0 else "en", None if i % 5 == 0 else f"s{i % 2}", len(t or ""), 1, 2)
            for i, t in enumerate(texts)]
    spark.createDataFrame([*rows, rows[0]], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i >= 60)) for i in range(90)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, LEAK), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def stage_result(spark, tables, name, docs=None):
    docs = spark.read.parquet(f"{tables}/documents.parquet") if docs is None else docs
    made = dict(corpus_pipeline.STAGES)[name](spark, docs, tables)
    assert made.columns == docs.columns
    return made.collect()


def test_each_stage(spark, tables):
    everything = sorted([*range(98), 0])
    assert sorted(r["doc_id"] for r in stage_result(spark, tables, "toxicity")) == [0, *range(60), *range(90, 98)]
    kept = sorted(r["doc_id"] for r in stage_result(spark, tables, "near_duplicates"))
    assert kept == [i for i in range(98) if i not in (91, 92)]
    assert sorted(r["doc_id"] for r in stage_result(spark, tables, "contamination")) == [i for i in everything if i != 93]
    clean = stage_result(spark, tables, "personal_data")
    assert sorted(r["doc_id"] for r in clean) == everything
    row = next(r for r in clean if r["doc_id"] == 94)
    assert MAIL not in row["text"] and "[EMAIL]" in row["text"] and row["n_chars"] == len(row["text"])
    words = sum(len((r["text"] or "").split()) for r in spark.read.parquet(f"{tables}/documents.parquet").collect())
    taken = sum(len((r["text"] or "").split()) for r in stage_result(spark, tables, "mixing"))
    assert abs(taken - 1.5 * words) < 0.05 * words


def test_whole_run(spark, tables):
    ids = {r["doc_id"] for r in corpus_pipeline.run(spark, tables).collect()}
    assert not ids & {*range(60, 90), 91, 92, 93} and len(ids) > 45


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stage_without_documents(spark, tables, name):
    assert stage_result(spark, tables, name, spark.createDataFrame([], SCHEMA)) == []


def test_classes_of_many_edited_copies_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 20_000)  # several blocks per bucket
    original, texts = rng.choices(WORDS, k=150), []
    for i in range(160):
        own = list(original)
        for _ in range(rng.choice([2, 5, 9, 14])):
            own[rng.randrange(150)] = rng.choice(WORDS)
        texts.append(" ".join(own))
    sets = [set(near_duplicates.shingle_sets([t])[1].tolist()) for t in texts]
    lowest = list(range(len(texts)))
    for _ in range(4):
        for i, a in enumerate(sets):
            lowest[i] = min(lowest[j] for j, b in enumerate(sets) if len(a & b) >= 0.8 * len(a | b))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert sum(got[i] != own for i, own in enumerate(lowest)) <= 3 and len(set(lowest)) > 5
