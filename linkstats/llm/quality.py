"""Document quality from a byte-level convolutional network in numpy.

A text's UTF-8 bytes are cut into overlapping chunks that cover all of it. Learned filters
run over each chunk's byte embeddings, the strongest response of every filter is kept, and
a hidden layer turns them into the chunk's logit. The mean, lowest and highest chunk
logits are combined into one probability for the document.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkstats.llm.logistic import fit_logistic, predict_logistic
from linkstats.llm.tables import held_out, labelled_texts, read_corpus

THRESHOLD = 0.3
#: Labelled texts that the network is trained on, and chunks taken from each.
LABELLED_TEXTS = 5_000
CHUNKS_PER_TEXT = 4
CHUNK, STEP = 512, 448
EMBEDDING, WIDTH, STRIDE, FILTERS, HIDDEN = 8, 8, 2, 32, 16
POSITIONS = (CHUNK - WIDTH) // STRIDE + 1
#: Chunks that go through the network at once.
BLOCK = 64


def chunk_starts(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For texts of these byte lengths: the text each chunk belongs to and where it starts.

    Every text has at least one chunk, and consecutive chunks overlap.
    """
    counts = 1 + np.maximum(0, -(-(lengths - CHUNK) // STEP))
    owner = np.repeat(np.arange(len(lengths)), counts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    return owner, number * STEP


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an Arrow string array and the offsets of its texts; null is empty."""
    filled = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64)[filled.offset: filled.offset + len(filled) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), bounds


def cut(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Chunks that begin at ``begin``, padded with zeros from ``end`` on."""
    at = begin[:, None] + np.arange(CHUNK)
    inside = at < end[:, None]
    if not len(data):
        return np.zeros(at.shape, np.uint8)
    return np.where(inside, data[np.minimum(at, len(data) - 1)], 0)


class ByteNetwork:
    """Embedding, convolution, max-pooling, one hidden layer, one logit per chunk."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        scale = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {"embedding": scale(256, EMBEDDING) * 8, "filters": scale(WIDTH * EMBEDDING, FILTERS),
                        "filter_bias": np.zeros(FILTERS, np.float32), "hidden": scale(FILTERS, HIDDEN),
                        "hidden_bias": np.zeros(HIDDEN, np.float32), "out": scale(HIDDEN, 1),
                        "out_bias": np.zeros(1, np.float32)}
        self.combine = np.array([1.0, 0.0, 0.0, 0.0])

    def _responses(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows of embedded bytes, and each filter's response to each of them."""
        embedded = self.weights["embedding"][chunks].reshape(len(chunks), CHUNK * EMBEDDING)
        windows = np.lib.stride_tricks.sliding_window_view(
            embedded, WIDTH * EMBEDDING, axis=1)[:, :: STRIDE * EMBEDDING].reshape(-1, WIDTH * EMBEDDING)
        return windows, (windows @ self.weights["filters"]).reshape(len(chunks), POSITIONS, FILTERS)

    def logits(self, chunks: np.ndarray) -> np.ndarray:
        w, out = self.weights, np.empty(len(chunks), np.float32)
        for i in range(0, len(chunks), BLOCK):
            pooled = np.maximum(self._responses(chunks[i: i + BLOCK])[1].max(axis=1) + w["filter_bias"], 0)
            hidden = np.maximum(pooled @ w["hidden"] + w["hidden_bias"], 0)
            out[i: i + BLOCK] = (hidden @ w["out"] + w["out_bias"])[:, 0]
        return out

    def _gradients(self, chunks: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        windows, responses = self._responses(chunks)
        at = responses.argmax(axis=1)
        pooled = np.maximum(np.take_along_axis(responses, at[:, None], 1)[:, 0] + w["filter_bias"], 0)
        hidden = np.maximum(pooled @ w["hidden"] + w["hidden_bias"], 0)
        logit = (hidden @ w["out"] + w["out_bias"])[:, 0]
        d_logit = ((1 / (1 + np.exp(-logit)) - y) / len(y)).astype(np.float32)[:, None]
        d_hidden = d_logit @ w["out"].T * (hidden > 0)
        d_pooled = d_hidden @ w["hidden"].T * (pooled > 0)
        # Only the window that won the maximum passes its gradient on.
        won = windows.reshape(len(chunks), POSITIONS, -1)[np.arange(len(chunks))[:, None], at]
        d_won = d_pooled[:, :, None] * w["filters"].T[None]
        where = (at * STRIDE)[:, :, None] + np.arange(WIDTH)
        d_embedding = np.zeros_like(w["embedding"])
        np.add.at(d_embedding, chunks[np.arange(len(chunks))[:, None, None], where],
                  d_won.reshape(len(chunks), FILTERS, WIDTH, EMBEDDING))
        return {"embedding": d_embedding, "filters": np.einsum("nf,nfd->df", d_pooled, won),
                "filter_bias": d_pooled.sum(0), "hidden": pooled.T @ d_hidden, "hidden_bias": d_hidden.sum(0),
                "out": hidden.T @ d_logit, "out_bias": d_logit.sum(0)}

    def train(self, chunks: np.ndarray, y: np.ndarray, epochs: int = 6, batch: int = 64,
              rate: float = 3e-3, seed: int = 11) -> None:
        """Adam on the chunks, each carrying its document's label."""
        rng = np.random.default_rng(seed)
        moment = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        step, steps = 0, epochs * -(-len(chunks) // batch)
        for _ in range(epochs):
            order = rng.permutation(len(chunks))
            for i in range(0, len(order), batch):
                step += 1
                pick = order[i: i + batch]
                for k, g in self._gradients(chunks[pick], y[pick]).items():
                    m, v = moment[k]
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    size = rate * (1 - 0.9 * step / steps) / (1 - 0.9**step) * np.sqrt(1 - 0.99**step)
                    self.weights[k] -= size * m / (np.sqrt(v) + 1e-7)

    def text_figures(self, texts: pa.Array) -> np.ndarray:
        """Mean, lowest and highest chunk logit of every text."""
        data, bounds = text_bytes(texts)
        owner, start = chunk_starts(np.diff(bounds))
        logits = np.empty(len(owner), np.float32)
        for i in range(0, len(owner), 16 * BLOCK):
            part = slice(i, i + 16 * BLOCK)
            own = owner[part]
            logits[part] = self.logits(cut(data, bounds[own] + start[part], bounds[own + 1]))
        if not len(owner):
            return np.zeros((0, 3))
        first = np.flatnonzero(np.r_[True, np.diff(owner) > 0])
        return np.stack([np.add.reduceat(logits, first) / np.diff(np.r_[first, len(owner)]),
                         np.minimum.reduceat(logits, first), np.maximum.reduceat(logits, first)], axis=1)


def fit_quality(docs: DataFrame, labels: DataFrame, limit: int = LABELLED_TEXTS) -> ByteNetwork:
    """Train the network on at most ``limit`` labelled texts outside the held-out fold.

    The driver gets ``CHUNKS_PER_TEXT`` evenly spaced chunks of each text, never whole
    texts. With labels of one class only, scores stay near that class's side.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            data, bounds = text_bytes(b.column("text"))
            owner, start = chunk_starts(np.diff(bounds))
            counts = np.bincount(owner, minlength=b.num_rows)
            first = np.cumsum(counts) - counts
            spread = np.linspace(0, 1, CHUNKS_PER_TEXT)
            pick = (first[:, None] + np.rint(spread * (counts[:, None] - 1)).astype(int)).ravel()
            chunks = cut(data, bounds[owner[pick]] + start[pick], bounds[owner[pick] + 1])
            yield pa.RecordBatch.from_arrays(
                [pa.array([c.tobytes() for c in chunks.reshape(-1, CHUNKS_PER_TEXT * CHUNK)], pa.binary()),
                 b.column("y").cast(pa.int32())], ["chunks", "y"])

    rows: pd.DataFrame = (labelled_texts(docs, labels, "quality", 5, 0, limit)
                          .mapInArrow(sample, "chunks binary, y int").toPandas().sort_values("chunks"))
    network = ByteNetwork()
    if not len(rows):
        return network
    chunks = np.frombuffer(b"".join(rows["chunks"]), np.uint8).reshape(-1, CHUNK)
    y = rows["y"].to_numpy(np.float32)
    network.train(chunks, np.repeat(y, CHUNKS_PER_TEXT))
    logits = network.logits(chunks).reshape(-1, CHUNKS_PER_TEXT)
    figures = np.stack([logits.mean(1), logits.min(1), logits.max(1)], axis=1)
    network.combine = fit_logistic(figures, y)
    return network


def score_quality(docs: DataFrame, network: ByteNetwork, threshold: float = THRESHOLD) -> DataFrame:
    """Per row of ``docs``: doc_id, held_out, score and predicted (1 from ``threshold`` up).

    The whole text counts, whatever its length. Null and empty texts get the score of a
    chunk of padding; repeated rows are scored alike; an empty table gives no rows. Other
    columns are left out.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(predict_logistic(network.combine, network.text_figures(texts)))

    scored = docs.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fold."""
    docs = read_corpus(spark, tables_dir, "documents")
    return score_quality(docs, fit_quality(docs, read_corpus(spark, tables_dir, "labels")))
