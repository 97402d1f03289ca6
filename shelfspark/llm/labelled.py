"""A bounded sample of labelled documents, and logistic regression on it."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, columns: list[str], bound: int) -> DataFrame:
    """``doc_id``, ``text`` and label ``columns`` of about ``bound`` labelled documents, or of all if there are fewer.

    Rows are chosen by a hash of ``doc_id``, so reruns agree. Rows without a value in
    every column don't count; of rows that repeat a ``doc_id`` the largest labels count.
    """
    labels = labels.where(" and ".join(f"`{c}` is not null" for c in ["doc_id", *columns]))
    labels = labels.groupBy("doc_id").agg(*[F.max(c).alias(c) for c in columns])
    share = min(1.0, bound / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) < int(share * (1 << 20)))
    # At most about ``bound`` short rows, so every task may hold them.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def adam(gradient, weights: list[np.ndarray], steps: int, rate: float) -> list[np.ndarray]:
    """Minimise by Adam; ``gradient`` takes the weights and the step number."""
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for t in range(1, steps + 1):
        for w, g, m, v in zip(weights, gradient(weights, t), first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-8)
    return weights
