"""Document quality scores: random-indexing word vectors and a small neural network.

Every word has a vector that adds up the fixed random vectors of the words around it. A
word also counts by its shape (kinds of characters in a row, and whether it repeats the
word before), which serves words never seen before. A document is the mean of its words'
and shapes' vectors; a network of two layers turns it into a probability, and a
temperature fitted on rows that the network has not seen calibrates it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.labelled import adam, labelled_sample, sigmoid
from shelfspark.llm.languages import held_out
from shelfspark.llm.scratch import Scratch
from shelfspark.llm.texts import buffers, mix, run_hashes, runs, slices

#: Labelled documents that the network is fitted on at most.
TRAINING_DOCUMENTS = 20_000
BUCKETS, SIZE, HIDDEN = 1 << 14, 32, 24
_AT_ONCE = 1 << 16  # words

_BYTE = np.arange(256)
#: Kinds of bytes: small letter or part of a letter beyond ASCII, capital, digit, each mark by itself.
_KIND = np.select([(_BYTE >= 97) & (_BYTE <= 122) | (_BYTE >= 128), (_BYTE >= 65) & (_BYTE <= 90), (_BYTE >= 48) & (_BYTE <= 57)],
                  [1, 2, 3], _BYTE).astype(np.uint8)


def items(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of each word and of its shape, and where each text's words begin."""
    data, offsets = buffers(column)
    inside = (data != 32) & ((data < 9) | (data > 13))
    begins, ends = runs(inside, offsets)
    first = np.searchsorted(begins, offsets)
    if not len(begins):
        return begins, begins, first
    word = run_hashes(data, begins, ends)
    kind = _KIND[data]
    changed = inside.copy()
    changed[1:] &= kind[1:] != kind[:-1]
    changed[begins] = True
    at = np.flatnonzero(changed)
    of = np.searchsorted(at, begins)
    shape = run_hashes(kind[at], of, np.append(of[1:], len(at)))
    same = np.append(False, word[1:] == word[:-1])
    same[first[first < len(same)]] = False  # the word before stands in another text
    shape = mix(shape + same.astype(np.uint64))
    return (word >> np.uint64(50)).astype(np.int64), (shape >> np.uint64(50)).astype(np.int64), first


def _random_vectors() -> np.ndarray:
    """Sparse vectors of -1, 0 and 1, one for each bucket."""
    return np.random.default_rng(11).choice(np.array([-1, 0, 0, 0, 1], np.float32), (BUCKETS, SIZE))


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Vectors of all buckets of words, then of shapes, each of length 1 (or 0 if never met), from the texts of all ``docs``.

    Sums are of whole numbers, so they don't depend on how documents are dealt to tasks.
    """
    names = [f"v{k}" for k in range(SIZE)]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        around, total = _random_vectors(), np.zeros((2 * BUCKETS, SIZE))
        for batch in batches:
            for part in slices(batch):
                word, shape, first = items(part.column("text"))
                begins = np.zeros(len(word) + 1, bool)
                begins[first] = True
                for a in range(0, len(word), _AT_ONCE):
                    b = min(a + _AT_ONCE, len(word))
                    low, high = max(a - 1, 0), min(b + 1, len(word))
                    own = around[word[low:high]] + around[shape[low:high]][:, ::-1]
                    near = np.zeros_like(own)
                    follows = ~begins[low + 1:high, None]  # words of another text are not around
                    near[1:] += own[:-1] * follows
                    near[:-1] += own[1:] * follows
                    w, s = word[a:b], shape[a:b]
                    near = near[a - low:b - low] + around[s]  # a shape also stands for itself
                    for k in range(SIZE):
                        total[:BUCKETS, k] += np.bincount(w, near[:, k], BUCKETS)
                        total[BUCKETS:, k] += np.bincount(s, near[:, k], BUCKETS)
        met = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(met, pa.int32()), *(pa.array(total[met, k].astype(np.int64)) for k in range(SIZE))], names=["bucket", *names])

    # One row for each bucket, of a fixed number, reaches the driver.
    parts = docs.select("text").mapInArrow(work, ", ".join(["bucket int", *(f"{n} long" for n in names)]))
    rows = parts.groupBy("bucket").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
    total = np.zeros((2 * BUCKETS, SIZE))
    total[rows["bucket"].to_numpy(np.int64)] = rows[names].to_numpy(np.float64)
    return (total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """One row for each text: the mean vectors of its words and shapes, and its length. All zero without words."""
    word, shape, first = items(column)
    n = np.diff(first)
    out = np.zeros((len(n), 2 * SIZE + 1))
    doc = np.repeat(np.arange(len(n)), n)
    for a in range(0, len(word), _AT_ONCE):
        part = slice(a, a + _AT_ONCE)
        here, starts = np.unique(doc[part], return_index=True)
        out[here, :SIZE] += np.add.reduceat(vectors[word[part]], starts)
        out[here, SIZE:-1] += np.add.reduceat(vectors[BUCKETS + shape[part]], starts)
    out[:, :-1] /= np.maximum(n, 1)[:, None]
    out[:, -1] = np.log1p(n) / 10
    return out


@dataclass
class Network:
    """Two layers and a temperature."""

    mean: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def margin(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.maximum((x - self.mean) / self.spread @ w1 + b1, 0) @ w2 + b2

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.margin(x) / self.temperature)


def train(x: np.ndarray, y: np.ndarray, steps: int = 1500) -> Network:
    """Fit on four fifths of the rows and calibrate on the others. Without rows every score is 0.5."""
    rng = np.random.default_rng(5)
    size = x.shape[1]
    net = Network(np.zeros(size), np.ones(size), [rng.normal(0, size ** -0.5, (size, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)])
    if not len(y):
        return net
    net.mean, net.spread = x.mean(axis=0), x.std(axis=0) + 1e-3
    net.weights[2] = rng.normal(0, HIDDEN ** -0.5, HIDDEN)
    last = rng.permutation(len(y))
    seen, rest = last[len(y) // 5:], last[:len(y) // 5]
    scaled = (x - net.mean) / net.spread

    def gradient(weights: list[np.ndarray], step: int) -> list[np.ndarray]:
        w1, b1, w2, b2 = weights
        rows = seen[rng.integers(0, len(seen), 256)]
        hidden = np.maximum(scaled[rows] @ w1 + b1, 0)
        off = (sigmoid(hidden @ w2 + b2) - y[rows]) / len(rows)
        back = np.outer(off, w2) * (hidden > 0)
        return [scaled[rows].T @ back + 1e-4 * w1, back.sum(axis=0), hidden.T @ off + 1e-4 * w2, np.array([off.sum()])]

    adam(gradient, net.weights, steps, 0.005)
    if len(rest):
        margin, marks = net.margin(x[rest]), y[rest]
        tried = np.geomspace(0.25, 8, 40)
        loss = [np.logaddexp(0, np.where(marks > 0, -margin, margin) / t).mean() for t in tried]
        net.temperature = float(tried[int(np.argmin(loss))])
    return net


def fit(docs: DataFrame, labels: DataFrame, bound: int = TRAINING_DOCUMENTS) -> tuple[np.ndarray, Network]:
    """Word vectors of all documents, and the network, from ``quality`` (1 good, 0 bad) of at most about ``bound`` labelled ones."""
    scratch = Scratch(docs.sparkSession, "quality")
    sample = scratch.keep(labelled_sample(docs, labels, ["quality"], bound))
    vectors = word_vectors(docs)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = pooled(part.column("text"), vectors)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("quality"), pa.array(list(rows), pa.list_(pa.float64()))],
                                                 names=["doc_id", "quality", "x"])

    rows = sample.select(F.col("doc_id").cast("long"), F.col("quality").cast("int"), "text").mapInArrow(
        work, "doc_id long, quality int, x array<double>").orderBy("doc_id", "x").toPandas()
    scratch.drop(sample)
    x = np.array(rows["x"].tolist()).reshape(len(rows), 2 * SIZE + 1)
    return vectors, train(x, rows["quality"].to_numpy().astype(float))


def score(docs: DataFrame, vectors: np.ndarray, network: Network) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; null and empty texts get the score of a text without words."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(network(pooled(part.column("text"), vectors)))],
                                                 names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, "doc_id long, score double")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all columns, that score 0.5 or more under a model fitted on them and ``labels``."""
    vectors, network = fit(docs, labels)

    @F.arrow_udf("double")
    def scored(text: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([text], names=["text"])
        return pa.array(np.concatenate([np.zeros(0), *(network(pooled(part.column("text"), vectors)) for part in slices(batch))]))

    return docs.where(scored("text") >= 0.5)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that a reader marks a document as good, for every document.

    The labels of a third of the documents, marked ``held_out``, are not learned from.
    """
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    scored = score(docs, *fit(docs, labels.where(~held_out(1, 3))))
    return scored.select("doc_id", held_out(1, 3).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
