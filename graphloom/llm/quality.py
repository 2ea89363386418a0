"""A text quality classifier on random-indexing word vectors.

Every word has a fixed sparse random index vector.  A word's vector is the sum
of the index vectors of the words around it in all documents (random
indexing; Sahlgren, "An Introduction to Random Indexing").  A document is the
pool of its word vectors.  A two-layer network on the pool gives a logit, and
a temperature fitted on labelled rows that the network has not seen turns it
into a calibrated probability.

Words are hashed into ``BUCKETS`` buckets, so the vectors take the same memory
for any corpus.  A run of punctuation is a word of its own.

The network takes at most ``max_labels`` labelled rows, chosen by a hash of
their id.  Word vectors and scores cover every row and whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm import shingles as sh

BUCKETS = 1 << 14
DIMS = 32
#: Non-zero places of an index vector.
PLACES = 4
WINDOW = 2
MAX_LABELS = 20_000

_KIND = np.full(256, 1, np.uint8)  # letters, digits and all bytes of other scripts
_KIND[:128] = 2
_KIND[[9, 10, 11, 12, 13, 32]] = 0
for _a, _b in ((48, 58), (65, 91), (97, 123)):
    _KIND[_a:_b] = 1


def word_buckets(bounds: np.ndarray, raw: np.ndarray, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words of rows first to last, and where each row's words start."""
    base = bounds[first]
    text, edges = raw[base : bounds[last]], bounds[first : last + 1] - base
    if not len(text):
        return np.zeros(0, np.int64), np.zeros(last - first + 1, np.int64)
    # A space between two kinds of characters makes each run a word.
    kind = _KIND[text]
    turn = np.zeros(len(text) + 1, np.int64)
    turn[1:-1] = (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)
    shift = np.cumsum(turn)
    spaced = np.full(len(text) + int(shift[-1]), 32, np.uint8)
    spaced[np.arange(len(text)) + shift[:-1]] = text
    moved = edges + shift[edges]
    moved[0] = 0
    hashes, rows = sh.word_hashes(moved, spaced, 0, last - first, lower=False)
    return (hashes >> np.uint64(50)).astype(np.int64), rows


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of every bucket's index vector."""
    rng = np.random.default_rng(7)
    return rng.integers(0, DIMS, (BUCKETS, PLACES)), rng.choice(np.array([-1.0, 1.0]), (BUCKETS, PLACES))


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of the index vectors around each bucket, over the rows of one task."""
    places, signs = index_vectors()
    total = np.zeros(BUCKETS * DIMS)
    for batch in batches:
        bounds, raw = sh.text_buffers(batch.column(0))
        for first, last in sh.blocks(bounds):
            words, rows = word_buckets(bounds, raw, first, last)
            owner = np.repeat(np.arange(last - first), np.diff(rows))
            for step in range(1, WINDOW + 1):
                same = owner[step:] == owner[:-step]
                left, right = words[:-step][same], words[step:][same]
                for word, near in ((left, right), (right, left)):
                    at = (word[:, None] * DIMS + places[near]).ravel()
                    total += np.bincount(at, signs[near].ravel(), BUCKETS * DIMS)
    sums = total.astype(np.int64).reshape(BUCKETS, DIMS)
    used = np.flatnonzero(sums.any(axis=1))
    yield pa.RecordBatch.from_arrays(
        [pa.array(used), *(pa.array(sums[used, i]) for i in range(DIMS))], names=["bucket", *(f"d{i}" for i in range(DIMS))]
    )


def word_vectors(texts: DataFrame) -> np.ndarray:
    """The vector of every bucket, from the contexts in a table of one text column.

    Tasks send at most one row a bucket, and Spark adds them up.  The sums are
    whole numbers, so they don't depend on how the texts are spread over tasks.
    """
    columns = [f"d{i}" for i in range(DIMS)]
    parts = texts.mapInArrow(_contexts, "bucket long, " + ", ".join(f"{c} long" for c in columns))
    sums = parts.groupBy("bucket").agg(*(F.sum(c).alias(c) for c in columns)).toArrow()
    vectors = np.zeros((BUCKETS, DIMS))
    vectors[sums.column("bucket").to_numpy()] = np.column_stack([sums.column(c).to_numpy() for c in columns])
    # Words without a context keep a vector of their own.
    places, signs = index_vectors()
    np.add.at(vectors, (np.arange(BUCKETS)[:, None], places), signs)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-9)).astype(np.float32)


def pool(words: np.ndarray, rows: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Per row: the mean word vector, the mean product of neighbouring words'
    vectors, and a constant that tells texts with words from empty ones."""
    count = np.diff(rows)
    full = count > 0
    out = np.zeros((len(count), 2 * DIMS + 1), np.float32)
    if len(words):
        own = vectors[words]
        starts = rows[:-1][full]
        near = np.zeros_like(own)
        near[:-1] = own[:-1] * own[1:]
        near[rows[1:][full] - 1] = 0
        out[full, :DIMS] = np.add.reduceat(own, starts) / count[full, None]
        out[full, DIMS:-1] = np.add.reduceat(near, starts) / np.maximum(count[full, None] - 1, 1)
        out[full, -1] = 1
    return out


def _pooled(vectors):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds, raw = sh.text_buffers(batch.column(1))
            for first, last in sh.blocks(bounds):
                rows = pool(*word_buckets(bounds, raw, first, last), vectors.value)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array([r.tobytes() for r in rows], pa.binary())],
                    names=["label", "pool"],
                )

    return run


@dataclass
class QualityModel:
    """Word vectors, a network of one hidden layer, and a temperature."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float = 1.0

    def logits(self, pools: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum(((pools - self.centre) / self.scale) @ w1 + b1, 0) @ w2 + b2

    def probabilities(self, pools: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(pools) / self.temperature, -30, 30)))


def _train(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, batch: int = 64):
    """Fit the two layers with Adam on the log loss."""
    rng = np.random.default_rng(11)
    params = [rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], hidden)), np.zeros(hidden),
              rng.normal(0, (2 / hidden) ** 0.5, hidden), np.zeros(1)]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    epochs = max(epochs, min(600, 120_000 // max(len(y), 1)))
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for at in range(0, len(y), batch):
            rows = order[at : at + batch]
            a = x[rows] @ params[0] + params[1]
            h = np.maximum(a, 0)
            p = 1 / (1 + np.exp(-np.clip(h @ params[2] + params[3][0], -30, 30)))
            d = (p - y[rows]) / len(rows)
            back = np.outer(d, params[2]) * (a > 0)
            slopes = [x[rows].T @ back + 1e-4 * params[0], back.sum(0), h.T @ d, np.array([d.sum()])]
            step += 1
            for i, g in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g * g
                params[i] -= 0.003 * (first[i] / (1 - 0.9**step)) / ((second[i] / (1 - 0.999**step)) ** 0.5 + 1e-8)
    return params[0], params[1], params[2], float(params[3][0])


def _temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the logits with the least log loss."""
    best = (np.inf, 1.0)
    for t in np.geomspace(0.25, 20, 80):
        z = np.clip(logits / t, -30, 30)
        best = min(best, (float(np.mean(np.logaddexp(0, z) - y * z)), float(t)))
    return best[1]


def fit_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "quality", max_labels: int = MAX_LABELS,
) -> QualityModel:
    """Fit word vectors on all documents and the network on those with a label of 0 or 1.

    Without both labels there is nothing to tell apart, and every document
    gets the same score: the share of label 1, or 1 without any label.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where(
        "id is not null and label in (0, 1)"
    ).dropDuplicates(["id"])
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(max_labels)
    if known.count() <= max_labels:
        chosen = known
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = texts.join(F.broadcast(chosen), "id").select("label", "text")
    vectors = word_vectors(texts.select("text"))
    shared = docs.sparkSession.sparkContext.broadcast(vectors)
    rows = sample.mapInArrow(_pooled(shared), "label int, pool binary").toArrow()
    # Sorted, so that the fit doesn't depend on the order in which rows arrive.
    pairs = sorted(zip(rows.column("label").to_pylist(), rows.column("pool").to_pylist(), strict=True))
    y = np.array([label for label, _ in pairs], np.float64)
    width = 2 * DIMS + 1
    x = np.array([np.frombuffer(p, np.float32) for _, p in pairs], np.float64).reshape(-1, width)
    if len(set(y.tolist())) < 2:
        share = float(np.clip(y.mean() if len(y) else 1.0, 1e-6, 1 - 1e-6))
        flat = (np.zeros((width, 1)), np.zeros(1), np.zeros(1), float(np.log(share / (1 - share))))
        return QualityModel(vectors, np.zeros(width), np.ones(width), flat)
    centre, scale = x.mean(0), x.std(0) + 1e-4
    kept_out = np.random.default_rng(5).random(len(y)) < 0.2
    scaled = (x - centre) / scale
    model = QualityModel(vectors, centre, scale, _train(scaled[~kept_out], y[~kept_out]))
    if kept_out.any():
        model.temperature = _temperature(model.logits(x[kept_out]), y[kept_out])
    return model


def _scores(shared, text: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            bounds, raw = sh.text_buffers(batch.column(text))
            scores = [np.zeros(0)]
            for first, last in sh.blocks(bounds):
                scores.append(model.probabilities(pool(*word_buckets(bounds, raw, first, last), model.vectors)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate(scores), pa.float64())], names=[*batch.schema.names, "score"])

    return run


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text",
                  keep: tuple[str, ...] = (), score_col: str = "score") -> DataFrame:
    """The id, the columns named in ``keep`` and the score of every row.

    The score is the probability of label 1.  A null text counts as empty, and
    empty texts get the score that the network gives to a document without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = list(dict.fromkeys([id_col, *keep]))
    # The text goes to Python once, whether it is kept or not.
    sent = kept if text_col in kept else [*kept, text_col]
    rows = docs.select(*[F.col(c).alias(f"c{i}") for i, c in enumerate(sent)])
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    scored = rows.mapInArrow(_scores(shared, sent.index(text_col)), f"{schema}, score double")
    return scored.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(kept)], F.col("score").alias(score_col))


def held_out(id_col: str = "doc_id"):
    """Whether a row belongs to the quarter that is never learned from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def document_quality(spark, folder: str) -> DataFrame:
    """Quality scores of all documents, with the rows held out from fitting marked."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    scores = score_quality(docs, fit_quality(docs, labels))
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
