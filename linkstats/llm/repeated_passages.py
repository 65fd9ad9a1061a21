"""Removal of passages that already occur in an earlier document, by sorting suffixes.

A byte goes if a string of 50 bytes that covers it also starts in a document of smaller id.
Sorting every suffix of the corpus would take many times its size, so two steps come first:

1. The anchor of a 50-byte window is the 20-byte gram of lowest hash in it. Equal windows
   have equal anchors, and neighbouring windows mostly share one, so only one gram in some
   sixteen is counted. Grams that occur in one document only can't be part of a repeat.
2. Around the other anchors, documents cut out the pieces that hold their windows.

The suffixes that start a window in these pieces are then sorted, deep and shallow: by their
first 16 bytes, and where these are equal by a blind trie, which compares each suffix with
one of its group and branches at the first difference. Equal windows end in one leaf, whose
smallest document id keeps its copy.

All steps are grouped by hash. Rows are packed blocks of numbers and bytes, not single grams.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.llm.near_duplicates import mix
from linkstats.llm.tables import read_corpus

WINDOW, GRAM, SHALLOW = 50, 20, 16
#: Bytes of text in one group of documents.
GROUP_BYTES = 12_000_000
#: Parts in which a group's suffixes are sorted, one after the other.
PARTS = 8
#: Bytes whose anchors are found at once.
BLOCK = 1_500_000
PLACE = np.uint64(26)


def _bytes(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column and the bounds of its values; null is empty."""
    kind = pa.large_binary()
    joined = pa.concat_arrays([c.cast(kind) for c in column.chunks]) if column.num_chunks else pa.array([], kind)
    joined = joined.fill_null(b"")
    _, offsets, data = joined.buffers()
    bounds = np.frombuffer(offsets, np.int64)[joined.offset: joined.offset + len(joined) + 1] if len(joined) else np.zeros(1, int)
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), bounds


def _numbers(column: pa.ChunkedArray, kind) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _window_anchors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows that share an anchor: text number, first window, windows, gram hash."""
    if len(data) < WINDOW:
        return tuple(np.zeros(0, k) for k in (np.int64, np.int64, np.int64, np.uint64))
    grams = {1: mix(data.astype(np.uint64) + np.uint64(1))}
    size = 1
    while size < 16:
        own = grams[size]
        grams[2 * size] = (own[:-size] * np.uint64(0x9E3779B97F4A7C15 + 2 * size)) ^ (own[size:] + (own[size:] >> np.uint64(29)))
        size *= 2
    gram = mix(grams[16][: len(data) - GRAM + 1] * np.uint64(0xD1B54A32D192ED03) + grams[4][16:])
    # The place in the low bits makes the leftmost gram win and tells where it is.
    lowest = (gram >> PLACE << PLACE) | np.arange(len(gram), dtype=np.uint64)
    span, grams_in = 1, WINDOW - GRAM + 1
    while 2 * span <= grams_in:
        lowest = np.minimum(lowest[:-span], lowest[span:])
        span *= 2
    lowest = np.minimum(lowest[: len(data) - WINDOW + 1], lowest[grams_in - span:])
    anchor = (lowest & np.uint64((1 << int(PLACE)) - 1)).astype(np.int64)
    # Windows start at all but the last 49 bytes of a text.
    first, last = bounds[:-1], np.maximum(bounds[:-1], bounds[1:] - WINDOW + 1)
    begins = np.zeros(len(anchor) + 1, bool)
    begins[1:-1] = anchor[1:] != anchor[:-1]
    begins[first[last > first]] = True
    at = np.flatnonzero(begins[:-1])
    text = np.searchsorted(bounds, at, "right") - 1
    count = np.minimum(np.r_[at[1:], len(anchor)], last[text]) - at
    good = count > 0
    return text[good], (at - first[text])[good], count[good], gram[anchor[at[good]]]


def _anchors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """``_window_anchors`` for any number of texts, some at a time."""
    found, begin = [], 0
    while begin < len(bounds) - 1:
        end = max(begin + 1, int(np.searchsorted(bounds, bounds[begin] + BLOCK, "right")) - 1)
        text, *rest = _long_text(data, bounds[begin], bounds[end]) if bounds[end] - bounds[begin] > 1 << 25 else (
            _window_anchors(data[bounds[begin]: bounds[end]], bounds[begin: end + 1] - bounds[begin]))
        found.append((text + begin, *rest))
        begin = end
    return tuple(map(np.concatenate, zip(*found, strict=True))) if found else _window_anchors(data[:0], bounds[:1])


def _long_text(data: np.ndarray, begin: int, end: int) -> tuple[np.ndarray, ...]:
    """``_window_anchors`` of one very long text, in stretches that overlap by 49 bytes."""
    found = []
    for at in range(begin, end - WINDOW + 1, BLOCK):
        part = data[at: min(end, at + BLOCK + WINDOW - 1)]
        text, start, count, gram = _window_anchors(part, np.array([0, len(part)]))
        found.append((text, start + (at - begin), count, gram))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _ranges(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All numbers from each ``begin`` on, as many as its ``size``."""
    return np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())


def _packed(key: str, keys: np.ndarray, columns: dict[str, np.ndarray]) -> pa.Table:
    """One row per distinct key, with the packed values of each column."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, int)
    stop = np.r_[first[1:], len(keys)]
    rows = {n: [v[a:b].tobytes() for a, b in zip(first, stop, strict=True)] for n, v in
            ((n, c[order]) for n, c in columns.items())}
    return pa.table({key: pa.array(keys[first], pa.int32()), **{n: pa.array(v, pa.binary()) for n, v in rows.items()}})


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as a number that sorts like them."""
    return np.ndarray((max(0, len(data) - 7),), ">u8", data, strides=(1,))


def _first_letters(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A part from 0 to ``PARTS`` - 1 for each suffix, by a hash of its first eight bytes."""
    return (mix(_words(data)[at].astype(np.uint64)) % np.uint64(PARTS)).astype(np.uint8)


def equal_windows(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A number per suffix in ``at``, equal for those whose first ``WINDOW`` bytes are equal.

    Numbers are below the count of suffixes.
    """
    words = _words(data)
    leaf = np.empty(len(at), np.int64)
    pending = np.lexsort((words[at + 8], words[at]))
    one, two = words[at[pending]], words[at[pending] + 8]
    new = np.r_[True, (one[1:] != one[:-1]) | (two[1:] != two[:-1])]
    used = 0
    while len(pending):
        group = np.cumsum(new) - 1
        head = at[pending[new]][group]
        own = at[pending]
        # Where a suffix first differs from its group's head, by words of eight bytes.
        differs = np.zeros(len(pending), np.int64)
        edge = np.zeros(len(pending), np.uint64)
        for depth in (WINDOW - 8, *range(WINDOW - 10, SHALLOW - 1, -8)):
            word = words[own + depth]
            other = word != words[head + depth]
            differs[other], edge[other] = depth, word[other]
        same = differs == 0
        # Every group has at least its head here, so numbers stay below the suffixes' count.
        leaf[pending[same]] = group[same] + used
        used += int(new.sum())
        rest = ~same
        pending, group, differs, edge = pending[rest], group[rest], differs[rest], edge[rest]
        order = np.lexsort((edge, differs, group))
        pending, group, differs, edge = pending[order], group[order], differs[order], edge[order]
        if len(pending):
            new = np.r_[True, (group[1:] != group[:-1]) | (differs[1:] != differs[:-1]) | (edge[1:] != edge[:-1])]
    return leaf


def mark_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes, n_removed, n_spans and ``kept``, the bytes left.

    A null text is empty. Texts without an id neither lose bytes nor take them from others.
    Rows that repeat an id must repeat the text, and keep the same bytes. Texts of under 50
    bytes stay whole; an empty table gives no rows. Other columns are left out.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + total // GROUP_BYTES
    part = F.pmod(F.coalesce("doc_id", F.lit(0)), F.lit(groups)).cast("int")
    # All three uses below read this one shuffle of the texts.
    base = docs.select(part.alias("part"), F.col("doc_id").cast("long").alias("doc_id"), "text").repartition(groups, "part")

    def gram_keys(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (gram % np.uint64(groups)).astype(np.int32), (gram >> np.uint64(32)).astype(np.uint32)

    def ids_of(texts: pa.Table) -> tuple[pa.Table, np.ndarray]:
        texts = texts.filter(pa.compute.is_valid(texts["doc_id"]))
        return texts, texts["doc_id"].to_numpy()

    def count_grams(texts: pa.Table) -> pa.Table:
        texts, ids = ids_of(texts)
        text, _, _, gram = _anchors(*_bytes(texts["text"]))
        bucket, key = gram_keys(gram)
        return _packed("bucket", bucket, {"docs": ids[text], "grams": key})

    def shared_grams(rows: pa.Table) -> pa.Table:
        """Grams of more than one document, back to the groups of their documents."""
        ids, gram = _numbers(rows["docs"], np.int64), _numbers(rows["grams"], np.uint32)
        order = np.argsort(gram)
        ids, gram = ids[order], gram[order]
        first = np.flatnonzero(np.r_[True, gram[1:] != gram[:-1]])
        shared = np.minimum.reduceat(ids, first) != np.maximum.reduceat(ids, first)
        shared = np.repeat(shared, np.diff(np.r_[first, len(gram)]))
        ids, gram = ids[shared], gram[shared].astype(np.int64)
        return _packed("part", (ids % groups).astype(np.int32),
                       {"docs": ids, "grams": gram << 32 | rows["bucket"][0].as_py()})

    def cut_pieces(texts: pa.Table, shared: pa.Table) -> pa.Table:
        texts, ids = ids_of(texts)
        data, bounds = _bytes(texts["text"])
        text, start, count, gram = _anchors(data, bounds)
        bucket, key = gram_keys(gram)
        wanted = np.unique(_numbers(shared["grams"], np.int64))
        pick = np.isin(key.astype(np.int64) << 32 | bucket, wanted)
        text, start, count, bucket = text[pick], start[pick], count[pick], bucket[pick]
        order = np.argsort(bucket, kind="stable")
        text, start, count, bucket = text[order], start[order], count[order], bucket[order]
        pieces = _packed("bucket", bucket, {"docs": ids[text], "starts": start, "counts": count.astype(np.uint8)})
        begin, size = bounds[text] + start, count + WINDOW - 1
        first = np.searchsorted(bucket, pieces["bucket"].to_numpy())
        chars = [data[_ranges(begin[i:j], size[i:j])].tobytes() for i, j in zip(first, np.r_[first[1:], len(bucket)], strict=True)]
        return pieces.append_column("bytes", pa.array(chars, pa.binary()))

    def repeated_windows(rows: pa.Table) -> pa.Table:
        """Windows that also start in an earlier document, as first window and count of a run."""
        ids, start = _numbers(rows["docs"], np.int64), _numbers(rows["starts"], np.int64)
        count, data = _numbers(rows["counts"], np.uint8).astype(np.int64), _numbers(rows["bytes"], np.uint8)
        size = count + WINDOW - 1
        piece = np.repeat(np.arange(len(ids), dtype=np.int32), count)
        at = _ranges(np.cumsum(size) - size, count)
        gone = np.zeros(len(at), bool)
        # Equal windows begin alike, so they can be sorted in parts by what they begin with.
        part = _first_letters(data, at)
        for own in range(PARTS):
            some = np.flatnonzero(part == own)
            leaf, doc = equal_windows(data, at[some]), ids[piece[some]]
            earliest = np.full(len(some), np.iinfo(np.int64).max)
            np.minimum.at(earliest, leaf, doc)
            gone[some] = earliest[leaf] < doc
        window = start[piece] + at - (np.cumsum(size) - size)[piece]
        piece, window = piece[gone], window[gone]
        new = np.r_[True, (piece[1:] != piece[:-1]) | (window[1:] != window[:-1] + 1)] if len(piece) else np.zeros(0, bool)
        first = np.flatnonzero(new)
        docs_gone = ids[piece[first]]
        return _packed("part", (docs_gone % groups).astype(np.int32), {
            "docs": docs_gone, "starts": window[first], "counts": np.diff(np.r_[first, len(piece)]).astype(np.uint8)})

    def without_repeats(texts: pa.Table, gone: pa.Table) -> pa.Table:
        data, bounds = _bytes(texts["text"])
        ids = texts["doc_id"].to_pandas().to_numpy(np.float64, na_value=-1) if texts["doc_id"].null_count else texts["doc_id"].to_numpy()
        which, start, count = (_numbers(gone[c], k) for c, k in (("docs", np.int64), ("starts", np.int64), ("counts", np.uint8)))
        order = np.argsort(which, kind="stable")
        which, start, count = which[order], start[order], count[order]
        change = np.zeros(len(data) + 1, np.int32)
        left, right = np.searchsorted(which, ids, "left"), np.searchsorted(which, ids, "right")
        own = np.repeat(np.arange(len(ids)), right - left)
        at = np.arange(len(own)) - np.repeat(np.cumsum(right - left) - right, right - left)
        begin = bounds[own] + start[at]
        np.add.at(change, begin, 1)
        np.add.at(change, begin + count[at].astype(np.int64) + WINDOW - 1, -1)
        removed = np.cumsum(change[:-1]) > 0
        rows = []
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            off = removed[a:b]
            spans = int(off[:1].sum()) + int((off[1:] & ~off[:-1]).sum())
            rows.append((int(b - a), int(off.sum()), spans, data[a:b][~off].tobytes()))
        columns = zip(*rows, strict=True) if rows else ([], [], [], [])
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return pa.table([texts["doc_id"], *(pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True))],
                        ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    grouped = base.groupBy("part")
    grams = grouped.applyInArrow(count_grams, "bucket int, docs binary, grams binary")
    shared = grams.groupBy("bucket").applyInArrow(shared_grams, "part int, docs binary, grams binary")
    pieces = grouped.cogroup(shared.groupBy("part")).applyInArrow(
        cut_pieces, "bucket int, docs binary, starts binary, counts binary, bytes binary")
    gone = pieces.groupBy("bucket").applyInArrow(
        repeated_windows, "part int, docs binary, starts binary, counts binary")
    return grouped.cogroup(gone.groupBy("part")).applyInArrow(
        without_repeats, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses to earlier ones, with a digest of the bytes it keeps."""
    marked = mark_repeats(read_corpus(spark, tables_dir, "documents"))
    return marked.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
