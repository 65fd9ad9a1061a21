"""Personal data in documents, found by weak supervision.

Patterns propose spans. Labelers for shape, known values and context each vote on every
span or abstain. Expectation-maximisation over the counted vote patterns of the whole corpus
estimates how reliable each labeler is, and its verdicts train a logistic span classifier.
Spans that satisfy a strict definition (email, ip, card, phone) are always kept; the
classifier adds looser ones, such as secrets, names and phone numbers without a prefix.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructType

from linkstats.llm.logistic import fit_logistic, predict_logistic
from linkstats.llm.tables import read_corpus
from linkstats.session import materialize

KINDS = ("email", "ip", "card", "phone", "secret", "name", "number")
STRICT = KINDS[:4]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGIT = re.compile(r"[0-9]")
#: No match can start inside a run of digits, so only a run's start is tried.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOOSE_PHONE = re.compile(r"(?<![0-9+)] )(?<![0-9+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])")
SECRET = re.compile(r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}")
NAME = re.compile(r"(?<![A-Za-z])[A-Z][a-z]+ [A-Z][a-z]+(?![a-z])")

#: Common given names.
GIVEN_NAMES = frozenset((
    "Alice", "Anna", "Anthony", "Barbara", "Carlos", "Charles", "Claire", "Daniel", "David", "Elizabeth",
    "Emily", "Emma", "Hans", "James", "Jean", "Jennifer", "John", "Jose", "Joseph", "Juan", "Karen", "Klaus",
    "Laura", "Linda", "Lisa", "Maria", "Marie", "Mark", "Mary", "Michael", "Nancy", "Patricia", "Paul",
    "Peter", "Pierre", "Richard", "Robert", "Sarah", "Susan", "Thomas", "William"))
#: Prefixes of well-known access keys.
KEY_PREFIXES = ("sk_", "sk-", "pk_", "ghp_", "AKIA", "xoxb-", "eyJ")
#: Words before a span that speak for its kind.
CONTEXT = {
    "email": re.compile(r"e-?mail|contact|write to|mailto", re.I), "ip": re.compile(r"\bip\b|address|host|server", re.I),
    "card": re.compile(r"card|visa|credit|payment", re.I), "phone": re.compile(r"phone|call|tel|mobile|fax", re.I),
    "secret": re.compile(r"token|key|secret|passw|pwd|credential", re.I),
    "name": re.compile(r"\b(?:mr|mrs|ms|dr|name|by|dear)\b", re.I), "number": re.compile(r"card|visa|account|iban|ssn", re.I)}
#: Words before a span that speak against personal data.
PUBLIC = re.compile(r"version|licen[sc]e|isbn|issn|doi|commit|sha|checksum", re.I)


def luhn(digits: str) -> bool:
    """The checksum of payment card numbers."""
    own = [int(d) for d in reversed(digits)]
    return (sum(own[::2]) + sum(sum(divmod(2 * d, 10)) for d in own[1::2])) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of ``EMAIL``, found from each @ backwards, as most text has none."""
    done, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > done and text[begin - 1] in LOCAL:
            begin -= 1
        found = EMAIL.match(text, begin)
        if found:
            yield found.span()
            done = found.end()
        at = text.find("@", max(at + 1, done))


def candidates(text: str) -> list[tuple[str, int, int, bool]]:
    """Proposed spans: kind, start, end, and whether the strict definition holds."""
    out = [("email", *span, True) for span in emails(text)]
    out += [("name", *m.span(), False) for m in NAME.finditer(text) if m[0].split(" ")[0] in GIVEN_NAMES]
    if not DIGIT.search(text):
        return out
    out += [("ip", *m.span(), True) for m in IP.finditer(text)
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19:
            strict = luhn(digits)
            out.append(("card" if strict else "number", *m.span(), strict))
    out += [("phone", *m.span(), True) for m in PHONE.finditer(text) if 9 <= len(DIGIT.findall(m[0])) <= 15]
    # Strict spans merged into separate ones in order, so the only one that can overlap is found by bisection.
    taken: list[tuple[int, int]] = []
    for start, end in sorted((s, e) for _, s, e, strict in out if strict):
        if taken and start <= taken[-1][1]:
            start, end = taken[-1][0], max(taken.pop()[1], end)
        taken.append((start, end))
    for kind, pattern in (("phone", LOOSE_PHONE), ("secret", SECRET)):
        for m in pattern.finditer(text):
            before = bisect_left(taken, (m.end(),)) - 1
            if before < 0 or taken[before][1] <= m.start():
                out.append((kind, *m.span(), False))
    return out


def votes(text: str, kind: str, start: int, end: int, strict: bool) -> str:
    """The vote pattern of a span: kind, four votes (+, - or 0) and a length class."""
    value, before = text[start:end], text[max(0, start - 30): start]
    digits = len(DIGIT.findall(value))
    shape = "+" if strict else "-" if kind == "number" else "0"
    if kind == "secret":
        shape = "+" if 0.2 < digits / len(value) < 0.95 else "-"
    known = {"name": value.split(" ")[0] in GIVEN_NAMES, "secret": value.startswith(KEY_PREFIXES),
             "card": value[0] in "3456", "number": value[0] in "3456"}.get(kind)
    return "".join((f"{kind}|", shape, "0" if known is None else "+" if known else "-" if kind != "secret" else "0",
                    "+" if CONTEXT[kind].search(before) else "0", "-" if PUBLIC.search(before) else "0",
                    str(min(len(value) // 8, 5))))


SPANS = ArrayType(StructType().add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType())
                  .add("strict", BooleanType()).add("votes", StringType()))


@F.arrow_udf(SPANS)
def proposed_spans(texts: pa.Array) -> pa.Array:
    """All candidate spans of each text with their vote patterns."""
    rows = []
    for text in texts:
        own = text.as_py() or ""
        rows.append([{"kind": k, "start": s, "end": e, "strict": strict, "votes": votes(own, k, s, e, strict)}
                     for k, s, e, strict in candidates(own)])
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_()),
                      ("votes", pa.string())])
    return pa.array(rows, pa.list_(kind))


def estimate_reliability(vote: np.ndarray, count: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that each vote pattern marks personal data, by expectation-maximisation.

    ``vote`` holds -1, 0 or 1 per pattern and labeler. Each labeler has its own chances of
    voting for, against or not at all on true and on false spans; the start is the majority.
    """
    truth = 1 / (1 + np.exp(-2.0 * vote.sum(axis=1)))
    cast = np.stack([vote == v for v in (-1, 0, 1)], axis=2).astype(float)
    for _ in range(rounds):
        weight = np.stack([truth * count, (1 - truth) * count])
        chance = np.einsum("cp,plv->clv", weight, cast) + 1.0
        chance /= chance.sum(axis=2, keepdims=True)
        logs = np.einsum("plv,clv->cp", cast, np.log(chance)) + np.log(weight.sum(axis=1) + 1)[:, None]
        before, truth = truth, 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -30, 30)))
        if np.abs(truth - before).max() < 1e-6:
            break
    return truth


def fit_classifier(spans: DataFrame) -> dict[str, float]:
    """Probability of personal data by vote pattern; ``spans`` has a column ``spans``.

    The whole corpus is counted. The driver gets one row per pattern, a few hundred at most.
    """
    rows = (spans.select(F.explode("spans").alias("span")).groupBy("span.votes")
            .agg(F.count("*").alias("n")).orderBy("votes").collect())
    if not rows:
        return {}
    patterns = [r["votes"] for r in rows]
    kind, marks = zip(*(p.split("|") for p in patterns), strict=True)
    vote = np.array([["-0+".index(v) - 1 for v in m[:4]] for m in marks])
    count = np.array([r["n"] for r in rows], float)
    truth = estimate_reliability(vote, count)
    x = np.hstack([vote, [[float(m[4]) / 5] + [k == own for own in KINDS] for k, m in zip(kind, marks, strict=True)]])
    # Both answers to each pattern, weighed by the estimated truth. Frequent patterns count
    # more, but by the root of their number, so that rare kinds keep a say.
    share = np.sqrt(count)
    beta = fit_logistic(np.vstack([x, x]), np.r_[np.ones(len(x)), np.zeros(len(x))],
                        np.r_[truth * share, (1 - truth) * share])
    return dict(zip(patterns, predict_logistic(beta, x).tolist(), strict=True))


def kept_spans(classifier: dict[str, float]):
    """Column of the spans that are strict or judged personal, by start and kind."""
    good = [p for p, chance in classifier.items() if chance >= 0.5]
    kept = F.filter("spans", lambda s: s["strict"] | s["votes"].isin(good))
    place = F.create_map(*(F.lit(v) for i, k in enumerate(KINDS) for v in (k, i)))
    return F.transform(F.array_sort(F.transform(kept, lambda s: F.struct(
        s["start"].alias("start"), place[s["kind"]].alias("place"), s["end"].alias("end"),
        s["kind"].alias("kind"), s["strict"].alias("strict")))),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                           s["strict"].alias("strict")))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id and ``spans`` (kind, start, end, strict).

    Offsets count code points, the end is exclusive. Null and empty texts have no spans;
    repeated rows get equal results; an empty table gives no rows. Other columns are left out.
    """
    proposed = materialize(docs.select("doc_id", proposed_spans("text").alias("spans")))
    return proposed.select("doc_id", kept_spans(fit_classifier(proposed)).alias("spans"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by strict kind, their digest, and all spans."""
    found = find_personal_data(read_corpus(spark, tables_dir, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("spans", lambda s: s["strict"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")

    strict = F.filter("spans", lambda s: s["strict"])
    counts = [number(kind) for kind in STRICT]
    return found.select("doc_id", *counts, F.sha2(joined(strict).cast("binary"), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with each span replaced by its kind in brackets; overlapping ones by the first."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_chars`` brought up to date.

    All rows stay, repeated ones included; null and empty texts are left as they are.
    """
    classifier = fit_classifier(docs.select(proposed_spans("text").alias("spans")))
    good = {p for p, chance in classifier.items() if chance >= 0.5}

    @F.arrow_udf(StringType())
    def cleaned(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            own = text.as_py()
            spans = [(k, s, e) for k, s, e, strict in candidates(own or "")
                     if strict or votes(own, k, s, e, strict) in good]
            out.append(redact(own, spans) if spans else own)
        return pa.array(out, pa.string())

    redacted = docs.withColumn("text", cleaned("text"))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else redacted
