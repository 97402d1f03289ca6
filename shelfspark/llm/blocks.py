"""Compares all members of each group with each other, however large a group is.

A group is cut into blocks of bounded size, and every two blocks meet in a cell of their
own. Cells are spread over the cluster, so neither a task nor its memory grows with a
group. Cells return sums and labels for their members, never the pairs they have compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 512


def cells(rows: DataFrame, group: list[str], member: str, block: int = BLOCK) -> DataFrame:
    """Rows of groups with more than one, once for each cell that they belong to.

    Adds ``side`` (0 or 1), ``sides`` (1 if a block meets itself) and ``cell``, a number that
    is equal for rows of one cell and, as good as always, for no others.
    """
    many = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    rows = rows.join(many, group).withColumn("blocks", F.ceil(F.col("members") / block))
    own = F.pmod(F.xxhash64(member), F.col("blocks"))
    rows = rows.withColumn("own", own).withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    return rows.select(*[c for c in rows.columns if c not in ("members", "blocks", "own", "other")],
                       (F.col("own") > F.col("other")).cast("int").alias("side"), F.when(F.col("own") == F.col("other"), 1).otherwise(2).alias("sides"),
                       F.xxhash64(*group, low, high).alias("cell"))


def gather(placed: DataFrame) -> DataFrame:
    """Bring the rows of each cell together, one cell after the other."""
    return placed.repartition("cell").sortWithinPartitions("cell", "side")


def each_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one cell at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cell = batch.column("cell").to_numpy(zero_copy_only=False)
        if held and held[0].column("cell")[0].as_py() != cell[0]:
            yield pa.Table.from_batches(held)
            held = []
        cuts = [0, *(np.flatnonzero(cell[1:] != cell[:-1]) + 1).tolist(), len(cell)]
        for a, b in zip(cuts, cuts[1:-1]):
            yield pa.Table.from_batches([*held, batch.slice(a, b - a)])
            held = []
        held.append(batch.slice(cuts[-2]))
    if held:
        yield pa.Table.from_batches(held)


def roots(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each member reaches by links (a symmetric matrix)."""
    out = ids.copy()
    linked = linked | np.eye(len(ids), dtype=bool)
    highest = ids.max()
    while True:
        low = np.where(linked, out[None, :], highest).min(axis=1)
        if (low == out).all():
            return out
        out = low
