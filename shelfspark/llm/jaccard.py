"""Similarity join of documents by their five-word shingles: the chosen-path method.

Each document stands for the set of its shingles, and 128 MinHash values stand for the set.
A run starts with all documents together and splits them again and again: every document
goes where a few of its values, drawn at random but alike for all, lead it. Similar sets
draw the same values and stay together. A group that has become small is compared directly.
Runs are repeated until a pair at the threshold is found with the recall asked for.

What runs find are candidates. Documents that candidates connect are then compared by the
exact Jaccard similarity of their whole sets, every two of them once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.blocks import BLOCK, cells, each_cell, gather, roots
from shelfspark.llm.scratch import Scratch
from shelfspark.llm.texts import MinHash, mix, shingles, slices, words
from shelfspark.operators.graph import connected_components

PERMUTATIONS = 128
THRESHOLD = 0.8
RECALL = 0.99
#: Levels that documents are split by before groups are counted.
LEVELS = 3
#: Groups of at most so many documents are compared directly.
SMALL = BLOCK


def _stay(threshold: float) -> float:
    """A document goes on in ``1 / _stay`` ways on average, so pairs of this similarity just keep meeting."""
    return threshold * 0.875


def runs_needed(threshold: float, recall: float, levels: int = 2 * LEVELS) -> int:
    """Runs after which a pair at the threshold has met, ``levels`` deep, with probability ``recall``."""
    lost = 0.0
    for _ in range(levels):  # two documents share a Poisson number of ways on, each of which may end later
        lost = math.exp(threshold / _stay(threshold) * (lost - 1))
    return math.ceil(math.log(1 - recall) / math.log(lost))


def _split(path: np.ndarray, signature: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Follow each path ``LEVELS`` further. Returns the new paths and the row that each comes from."""
    row = np.arange(len(path))
    chance = np.uint64(int(2 ** 64 / (PERMUTATIONS * _stay(threshold))))
    places = mix(np.arange(PERMUTATIONS, dtype=np.uint64) << np.uint64(20))
    out_path, out_row = [], []
    for a in range(0, len(row), 4096):
        p, r = path[a:a + 4096], row[a:a + 4096]
        for _ in range(LEVELS):
            ways = mix((signature[r].astype(np.uint64) + places) ^ p[:, None])
            at, way = np.nonzero(ways < chance)
            p, r = mix(ways[at, way] + np.uint64(1)), r[at]
        out_path.append(p)
        out_row.append(r)
    return np.concatenate([np.zeros(0, np.uint64), *out_path]), np.concatenate([np.zeros(0, np.int64), *out_row])


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(len(column), PERMUTATIONS)


def _prepared(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``print`` (equal for equal words in a row), number of ``shingles`` and ``signature``."""
    minhash = MinHash(PERMUTATIONS)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                values, starts = shingles(*words(part.column("text"))[:2])
                total = np.append(np.uint64(0), np.cumsum(values))
                low = minhash(values, starts)
                rows = (low ^ (low >> np.uint32(16))).astype(np.uint16)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array((total[starts[1:]] - total[starts[:-1]]).view(np.int64)), pa.array(np.diff(starts)),
                    pa.array([r.tobytes() for r in rows], pa.binary())], names=["doc_id", "print", "shingles", "signature"])

    rows = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").mapInArrow(
        work, "doc_id long, print long, shingles long, signature binary")
    return rows.groupBy("doc_id").agg(F.min(F.struct("print", "shingles", "signature")).alias("s")).select("doc_id", "s.*")


def _candidates(heads: DataFrame, scratch: Scratch, threshold: float, recall: float) -> DataFrame:
    """Links ``src``, ``dst`` between documents whose signatures look similar; chains of links stand for all of them."""
    seeds = mix(np.arange(1, runs_needed(threshold, recall) + 1, dtype=np.uint64))

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, signature = batch.column("head").to_numpy(), _signatures(batch.column("signature"))
            for seed in seeds:
                path, row = _split(np.full(len(ids), seed), signature, threshold)
                yield pa.RecordBatch.from_arrays([pa.array(path.view(np.int64)), pa.array(ids[row])], names=["path", "head"])

    def further(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            path, row = _split(batch.column("path").to_numpy().view(np.uint64), _signatures(batch.column("signature")), threshold)
            yield pa.RecordBatch.from_arrays([pa.array(path.view(np.int64)), pa.array(batch.column("head").to_numpy()[row])], names=["path", "head"])

    level, small, before = heads.select("head", "signature").mapInArrow(start, "path long, head long"), [], math.inf
    while True:
        together = level.groupBy("path").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        level = scratch.keep(level.join(together, "path"))
        large = level.where(F.col("n") > SMALL)
        # Splitting must leave less in large groups. Where it doesn't, they hold near copies, which are compared block by block.
        rows = large.count()
        if rows == 0 or rows >= before / 2:
            small.append(level.select("path", "head"))
            break
        small.append(level.where(F.col("n") <= SMALL).select("path", "head"))
        level, before = large.select("path", "head").join(heads.select("head", "signature"), "head").mapInArrow(further, "path long, head long"), rows

    return alike(reduce(DataFrame.unionByName, small), heads, threshold)


def alike(groups: DataFrame, heads: DataFrame, threshold: float) -> DataFrame:
    """Links ``src``, ``dst`` between members (``head``) of each ``path`` whose signatures look similar, all compared with each other."""
    # Signatures estimate similarity with an error of 0.035; four times that is left as a margin.
    least = int(PERMUTATIONS * (threshold - 4 * math.sqrt(threshold * (1 - threshold) / PERMUTATIONS)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in each_cell(batches):
            ids, signature = cell.column("head").to_numpy(), _signatures(cell.column("signature").combine_chunks())
            if len(ids) < 24:
                equal = (signature[:, None] == signature[None, :]).sum(axis=2)
            else:
                equal = np.zeros((len(ids), len(ids)), np.int16)
                for column in np.ascontiguousarray(signature.T):
                    equal += column[:, None] == column[None, :]
            root = roots(equal >= least, ids)
            if (found := root != ids).any():
                yield pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(root[found])], names=["src", "dst"])

    placed = cells(groups, ["path"], "head").select("head", "side", "cell")
    placed = gather(placed.join(heads.select("head", "signature"), "head"))
    return placed.mapInArrow(compare, "src long, dst long").distinct()


def _shared(items: list[np.ndarray]) -> np.ndarray:
    """How many items every two sets share."""
    n = len(items)
    doc = np.repeat(np.arange(n), [len(x) for x in items])
    _, item, count = np.unique(np.concatenate(items), return_inverse=True, return_counts=True)
    common = count > 1
    number = np.cumsum(common) - 1
    keep = common[item]
    doc, item = doc[keep], number[item[keep]]
    order = np.argsort(item, kind="stable")
    doc, item = doc[order], item[order]
    out = np.zeros((n, n), np.float32)
    wide = 8192
    for a in range(0, int(common.sum()), wide):
        x, y = np.searchsorted(item, [a, a + wide])
        holds = np.zeros((n, wide), np.float32)
        holds[doc[x:y], item[x:y] - a] = 1
        out += holds @ holds.T
    return out


def compared(docs: DataFrame, heads: DataFrame, links: DataFrame, scratch: Scratch, threshold: float) -> DataFrame:
    """Compare documents that ``links`` connect by their whole sets: ``head``, its number ``n`` of similar documents and a ``root`` among them."""
    near = connected_components(links.select(F.explode(F.array("src", "dst")).alias("node")), links)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                values, starts = shingles(*words(part.column("text"))[:2])
                items = [np.unique(values[a:b]).tobytes() for a, b in zip(starts, starts[1:])]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(items, pa.binary())], names=["head", "items"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in each_cell(batches):
            ids, side = cell.column("head").to_numpy(), cell.column("side").to_numpy()
            items = [np.frombuffer(x, np.uint64) for x in cell.column("items").to_pylist()]
            size, shared = np.array([len(x) for x in items]), _shared(items)
            linked = shared >= threshold * (size[:, None] + size[None, :] - shared) - 1e-6
            np.fill_diagonal(linked, False)
            if cell.column("sides")[0].as_py() == 2:
                linked &= side[:, None] != side[None, :]
            if (some := linked.any(axis=1)).any():
                n = linked @ cell.column("copies").to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(n[some]), pa.array(roots(linked, ids)[some])], names=["head", "n", "root"])

    near = scratch.keep(near.select(F.col("node").alias("head"), F.col("component").alias("group")).join(heads.select("head", "copies"), "head"))
    text = docs.select(F.col("doc_id").cast("long"), "text").join(near.select(F.col("head").alias("doc_id")), "doc_id", "left_semi")
    text = text.mapInArrow(sets, "head long, items binary").groupBy("head").agg(F.min("items").alias("items"))
    placed = gather(cells(near, ["group"], "head", BLOCK // 2).drop("group").join(text, "head"))
    return scratch.keep(placed.mapInArrow(compare, "head long, n long, root long"))


def similar_documents(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """``doc_id``, ``class_id`` (smallest ``doc_id`` that links reach) and ``n_links`` (documents at least this similar).

    There is one row for each ``doc_id``; of rows that repeat one, one text counts.
    Equal texts link with each other without being compared. Texts of fewer than five
    words are one shingle; null texts and texts without words link with nothing.
    """
    scratch = Scratch(docs.sparkSession, "jaccard")
    every = scratch.keep(_prepared(docs))
    full = every.where("shingles > 0")
    copies = scratch.keep(full.groupBy("print", "shingles").agg(F.min("doc_id").alias("head"), F.count(F.lit(1)).alias("copies")))
    heads = scratch.keep(full.join(copies.select(F.col("head").alias("doc_id"), "copies"), "doc_id").select(F.col("doc_id").alias("head"), "copies", "signature"))
    links = scratch.keep(_candidates(heads, scratch, threshold, recall))
    found = compared(docs, heads, links, scratch, threshold)
    linked = found.groupBy("head").agg(F.sum("n").alias("n"))
    classes = connected_components(found.select(F.col("head").alias("node")), found.select(F.col("head").alias("src"), F.col("root").alias("dst")))
    known = copies.join(linked, "head", "left").join(classes.withColumnRenamed("node", "head"), "head", "left").select(
        "print", "shingles", F.coalesce("component", "head").alias("class"), (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n"))
    return every.select("doc_id", "print", "shingles").join(known, ["print", "shingles"], "left").select(
        "doc_id", F.coalesce("class", "doc_id").alias("class_id"), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """The documents, with all columns, that are the first of their class; those without a ``doc_id`` stay as well."""
    first = similar_documents(docs).where("doc_id = class_id").select("doc_id")
    known = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    return known.join(first, "doc_id", "left_semi").unionByName(docs.where("doc_id is null"))


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of near copies among all documents, by shingles of five words and a similarity from 0.8."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
