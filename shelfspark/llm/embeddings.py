"""Near-duplicate vectors: iterative quantisation and multi-index Hamming tables.

A rotation learned on a bounded sample turns every vector into a code of up to 64 bits
that keeps near vectors near and uses each bit about evenly. Tables index all codes, each
by another choice of bits, so that two vectors at the threshold meet in one of them.
Vectors that meet are compared by their original values. Equal vectors are indexed as one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.blocks import cells, each_cell, gather, roots
from shelfspark.llm.scratch import Scratch
from shelfspark.operators.graph import connected_components

THRESHOLD = 0.98
#: Vectors that the rotation is learned on at most, about.
SAMPLE = 10_000
#: Chance that two vectors at the threshold meet in no table, if tables were independent. As they
#: share bits, about 0.01 are missed among a million vectors and 0.02 among 30 million.
MISSED = 0.001


def learn_rotation(sample: np.ndarray, bits: int, rounds: int = 40) -> np.ndarray:
    """A matrix whose products with unit vectors have signs that serve as code."""
    size = sample.shape[1]
    rng = np.random.default_rng(13)
    if len(sample) < 2 * bits:
        return np.linalg.qr(rng.normal(size=(size, size)))[0][:, :bits]
    main = np.linalg.eigh(sample.T @ sample)[1][:, ::-1][:, :bits]
    flat = sample @ main
    turn = np.linalg.qr(rng.normal(size=(bits, bits)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(flat @ turn >= 0, 1.0, -1.0).T @ flat)
        turn = (left @ right).T
    return main @ turn


def tables(rows: int, bits: int, threshold: float) -> list[int]:
    """Each table's bits as a mask. More rows need more bits to tell them apart, and so more tables."""
    used = min(bits, max(8, math.ceil(math.log2(max(rows, 2)))))
    together = (1 - math.acos(threshold) / math.pi) ** used
    n = math.ceil(math.log(MISSED) / math.log(1 - together))
    rng = np.random.default_rng(17)
    order: list[int] = []
    out = []
    for _ in range(n):
        if len(order) < used:  # deal all bits before any comes again
            order += [int(b) for b in rng.permutation(bits)]
        chosen, order = order[:used], order[used:]
        out.append(sum(1 << b for b in set(chosen)))
    return out


def near_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Links between rows of equal ``label`` whose ``embedding`` has at least this cosine similarity.

    Returns ``vec_id``, ``n_links`` (others linked directly), ``component_id`` (smallest
    ``vec_id`` that links reach) and ``kept`` (whether that is itself), one row for each
    ``vec_id``. Of rows that repeat a ``vec_id`` the smallest counts. Null labels, and
    vectors that are null, zero, or hold null or non-finite values, link with nothing;
    neither do vectors of different lengths.
    """
    scratch = Scratch(vectors.sparkSession, "embeddings")
    rows = vectors.where("vec_id is not null").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("v")).select("vec_id", "v.*")
    rows = rows.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>").alias("embedding"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = rows.withColumn("print", F.when(F.col("label").isNotNull() & sound, F.struct(
        F.xxhash64("label", "embedding").alias("a"), F.xxhash64(F.lit(1), "embedding", "label").alias("b"))))
    rows = scratch.keep(rows)
    copies = scratch.keep(rows.where("print is not null").groupBy("print").agg(F.min("vec_id").alias("head"), F.count(F.lit(1)).alias("copies")))
    usable = scratch.keep(rows.join(copies.select(F.col("head").alias("vec_id"), "copies"), "vec_id").drop("print"))
    counts = {r["size"]: r["n"] for r in usable.groupBy(F.size("embedding").alias("size")).agg(F.count(F.lit(1)).alias("n")).collect()}
    codes = {}
    for size, n in counts.items():
        share = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < int(min(1.0, SAMPLE / n) * (1 << 20))
        sample = usable.where((F.size("embedding") == size) & share).orderBy("vec_id").select("embedding").toPandas()["embedding"]
        codes[size] = learn_rotation(_unit(np.array(sample.tolist()).reshape(-1, size)), min(64, size))
    masks = {size: np.array(tables(n, min(64, size), threshold), np.uint64) for size, n in counts.items()}

    @F.pandas_udf("array<long>")
    def keys(column: pd.Series) -> pd.Series:
        """The code first, then its part in each table."""
        out = []
        for v in column:
            code = _codes(v[None, :], codes[len(v)])
            out.append(np.concatenate([code, code & masks[len(v)]]).view(np.int64))
        return pd.Series(out)

    coded = usable.select("vec_id", "label", F.size("embedding").alias("size"), keys("embedding").alias("keys"))
    placed = coded.select("vec_id", "label", "size", F.col("keys")[0].alias("code"), F.posexplode(F.slice("keys", 2, 1 << 20)).alias("table", "part"))
    placed = cells(placed, ["label", "size", "table", "part"], "vec_id").select("vec_id", "code", "table", "side", "sides", "cell")
    placed = gather(placed.join(usable.select("vec_id", "embedding", "copies"), "vec_id"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in each_cell(batches):
            ids, side = cell.column("vec_id").to_numpy(), cell.column("side").to_numpy()
            v = _unit(np.array(cell.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)).reshape(len(ids), -1))
            linked = v @ v.T >= threshold
            np.fill_diagonal(linked, False)
            if cell.column("sides")[0].as_py() == 2:
                linked &= side[:, None] != side[None, :]
            a, b = np.nonzero(linked)
            if len(a):
                # A pair that met in an earlier table has been counted there.
                code = cell.column("code").to_numpy().view(np.uint64)
                apart = code[a] ^ code[b]
                new = np.ones(len(a), bool)
                for mask in masks[v.shape[1]][:cell.column("table")[0].as_py()]:
                    new &= apart & mask != 0
                some = np.unique(a)
                n = np.bincount(a[new], cell.column("copies").to_numpy()[b[new]], len(ids)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(n[some]), pa.array(roots(linked, ids)[some])], names=["vec_id", "n", "root"])

    found = scratch.keep(placed.mapInArrow(compare, "vec_id long, n long, root long"))
    links = found.groupBy(F.col("vec_id").alias("head")).agg(F.sum("n").alias("n"))
    component = connected_components(found.select(F.col("vec_id").alias("node")), found.select(F.col("vec_id").alias("src"), F.col("root").alias("dst")))
    known = copies.join(links, "head", "left").join(component.withColumnRenamed("node", "head"), "head", "left").select(
        "print", F.coalesce("component", "head").alias("component"), (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n"))
    component_id = F.coalesce("component", "vec_id")
    return rows.select("vec_id", "print").join(known, "print", "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component_id.alias("component_id"), (component_id == F.col("vec_id")).alias("kept"))


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.maximum(np.abs(rows).max(axis=1, keepdims=True), 5e-324)  # so that no square overflows
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _codes(rows: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    bits = (_unit(rows) @ rotation >= 0).astype(np.uint64)
    return bits @ (np.uint64(1) << np.arange(rotation.shape[1], dtype=np.uint64))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates among all vectors of ``embeddings``, by cosine from 0.98 within each label."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
