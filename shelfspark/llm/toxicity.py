"""Toxicity scores by a chain of linear classifiers.

Categories are predicted one after the other. Each model sees which telling words and
word beginnings a text holds, and the probabilities of the categories before it. Those
come from models that have not seen the row in training (out of fold), so that later
models learn to trust them no more than they deserve.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.labelled import adam, labelled_sample, sigmoid
from shelfspark.llm.scratch import Scratch
from shelfspark.llm.texts import buffers, run_hashes, runs, slices

#: Labelled documents that the chain is fitted on at most.
TRAINING_DOCUMENTS = 20_000
#: Telling terms of each category.
TERMS = 1000
#: Beginnings of words, in bytes, that count as terms beside the whole word.
BEGINNINGS = (4, 5, 6)
FOLDS = 5

_BYTE = np.arange(256)
_LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE).astype(np.uint8)
_KIND = np.select([(_LOWER >= 97) & (_LOWER <= 122) | (_BYTE >= 128), (_BYTE >= 48) & (_BYTE <= 57)], [1, 2], 3).astype(np.uint8)


def terms(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of terms and the number of the text that holds each: whole words in lower case, then their beginnings."""
    data, offsets = buffers(column)
    data = _LOWER[data]
    begins, ends = runs((data > 32), offsets, _KIND[data])
    text = np.searchsorted(offsets, begins, side="right") - 1
    yield run_hashes(data, begins, ends), text
    for size in BEGINNINGS:
        longer = np.flatnonzero(ends - begins > size)
        yield run_hashes(data, begins[longer], begins[longer] + size) + np.uint64(size), text[longer]


@dataclass
class Chain:
    """Sorted terms and, for each category in order, a bias, a weight for each term and for each earlier category."""

    terms: np.ndarray
    categories: list[str]
    weights: list[np.ndarray]

    def found(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Text and term numbers of all telling terms, each once a text."""
        size = max(len(self.terms), 1)
        out = []
        for values, text in terms(column):
            if len(self.terms) and len(values):
                at = np.minimum(np.searchsorted(self.terms, values), len(self.terms) - 1)
                hit = self.terms[at] == values
                out.append(text[hit] * size + at[hit])
        both = np.unique(np.concatenate(out)) if out else np.zeros(0, np.int64)
        return both // size, both % size

    def __call__(self, column: pa.Array) -> np.ndarray:
        """One row of probabilities for each text, one column for each category."""
        text, term = self.found(column)
        before = np.zeros((len(column), 0))
        for w in self.weights:
            before = np.column_stack([before, _predict(w, text, term, before, len(self.terms))])
        return before


def _predict(w: np.ndarray, row: np.ndarray, term: np.ndarray, before: np.ndarray, n_terms: int) -> np.ndarray:
    return sigmoid(w[0] + np.bincount(row, w[1 + term], len(before)) + before @ w[1 + n_terms:])


def _fit(row: np.ndarray, term: np.ndarray, before: np.ndarray, y: np.ndarray, n_terms: int, rows: np.ndarray) -> np.ndarray:
    """Logistic regression on the marked ``rows``, with small weights preferred."""
    n = max(int(rows.sum()), 1)

    def gradient(weights: list[np.ndarray], step: int) -> list[np.ndarray]:
        w = weights[0]
        off = np.where(rows, _predict(w, row, term, before, n_terms) - y, 0) / n
        grad = np.concatenate([[off.sum()], np.bincount(term, off[row], n_terms), off @ before])
        grad[1:] += 1e-5 * w[1:]
        return [grad]

    start = np.zeros(1 + n_terms + before.shape[1])
    share = np.clip(y[rows].mean() if rows.any() else 0.0, 1e-3, 1 - 1e-3)
    start[0] = np.log(share / (1 - share))
    return adam(gradient, [start], 1000, 0.1)[0]


def telling_terms(sample: DataFrame, categories: list[str], most: int = TERMS) -> np.ndarray:
    """For each category, the terms that speak most clearly for it, by how many texts with and without it hold them."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                marks = np.stack([part.column(c).to_numpy(zero_copy_only=False) for c in categories])
                for values, text in terms(part.column("text")):
                    order = np.lexsort((text, values))
                    values, text = values[order], text[order]
                    new = np.append(True, (values[1:] != values[:-1]) | (text[1:] != text[:-1]))[:len(values)]
                    values, text = values[new], text[new]
                    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])
                    if len(first):
                        with_ = [np.add.reduceat(m[text].astype(np.int64), first) for m in marks]
                        yield pa.RecordBatch.from_arrays([pa.array(values[first].view(np.int64)), pa.array(np.diff(np.append(first, len(values))))]
                                                         + [pa.array(x) for x in with_], names=["term", "n", *(f"n{k}" for k in range(len(marks)))])

    names = [f"n{k}" for k in range(len(categories))]
    counted = sample.select(*[F.col(c).cast("int").alias(c) for c in categories], "text").mapInArrow(
        work, "term long, n long, " + ", ".join(f"{x} long" for x in names))
    counted = counted.groupBy("term").agg(*[F.sum(x).alias(x) for x in ["n", *names]])
    total = sample.agg(F.count(F.lit(1)).alias("n"), *[F.coalesce(F.sum(F.col(c).cast("int")), F.lit(0)).alias(x) for c, x in zip(categories, names)]).first()
    chosen: set[int] = set()
    for x in names:
        inside = (F.col(x) + 0.5) / (total[x] + 1.0)
        outside = (F.col("n") - F.col(x) + 0.5) / (total["n"] - total[x] + 1.0)
        clear = F.log(inside / outside) * F.sqrt(x)
        chosen |= {r["term"] for r in counted.where(F.col(x) >= 3).orderBy(clear.desc(), "term").limit(most).collect()}
    return np.sort(np.array(sorted(chosen), np.int64).view(np.uint64))


def fit(docs: DataFrame, labels: DataFrame, categories: list[str], bound: int = TRAINING_DOCUMENTS) -> Chain:
    """Fit a chain on ``categories``, columns of ``labels`` that hold 0 or 1, in this order."""
    scratch = Scratch(docs.sparkSession, "toxicity")
    sample = scratch.keep(labelled_sample(docs, labels, categories, bound))
    chain = Chain(telling_terms(sample, categories), categories, [])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                text, term = chain.found(part.column("text"))
                cuts = np.searchsorted(text, np.arange(len(part) + 1))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(part.column(c) for c in categories), pa.array(
                    [term[a:b] for a, b in zip(cuts, cuts[1:])], pa.list_(pa.int64()))], names=["doc_id", *categories, "terms"])

    rows = sample.select(F.col("doc_id").cast("long"), *[F.col(c).cast("int").alias(c) for c in categories], "text").mapInArrow(
        work, "doc_id long, " + "".join(f"`{c}` int, " for c in categories) + "terms array<long>").orderBy("doc_id", "terms").toPandas()
    scratch.drop(sample)
    size = rows["terms"].map(len).to_numpy(dtype=np.int64)
    row = np.repeat(np.arange(len(rows)), size)
    term = np.concatenate([np.zeros(0, np.int64), *rows["terms"]]).astype(np.int64)
    fold = np.random.default_rng(3).integers(0, FOLDS, len(rows))
    before = np.zeros((len(rows), 0))
    for category in categories:
        y = rows[category].to_numpy().astype(float)
        chain.weights.append(_fit(row, term, before, y, len(chain.terms), np.ones(len(rows), bool)))
        unseen = np.zeros(len(rows))
        for k in range(FOLDS):
            w = _fit(row, term, before, y, len(chain.terms), fold != k)
            unseen[fold == k] = _predict(w, row, term, before, len(chain.terms))[fold == k]
        before = np.column_stack([before, unseen])
    return chain


def score(docs: DataFrame, chain: Chain) -> DataFrame:
    """``doc_id`` and a probability for each category, named ``<category>_score``, for every row.

    Null and empty texts hold no term, so they get each category's probability for such texts.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(x) for x in chain(part.column("text")).T)],
                                                 names=["doc_id", *(f"{c}_score" for c in chain.categories)])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        work, "doc_id long" + "".join(f", `{c}_score` double" for c in chain.categories))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, after how likely it is of low quality; ``toxic`` marks a probability from 0.5."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    labels = labels.withColumn("low_quality", 1 - F.col("quality"))
    return score(docs, fit(docs, labels, ["low_quality", "toxic"])).select(
        "doc_id", F.col("toxic_score").alias("score"), (F.col("toxic_score") >= 0.5).alias("toxic"), "low_quality_score")
