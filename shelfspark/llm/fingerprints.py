"""Document fingerprints: MinHash signatures over five-word shingles.

A fingerprint holds the smallest value of a text's shingles under 128 universal hash
permutations, 16 bits each, as hexadecimal text. The share of equal places in two
fingerprints estimates how much of their shingles the texts share (Jaccard). Texts that
are equal have equal fingerprints; null and empty texts, and texts of white space only,
share the fingerprint of the empty set.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.jaccard import alike, compared
from shelfspark.llm.scratch import Scratch
from shelfspark.llm.texts import MinHash, shingles, slices, words
from shelfspark.operators.graph import connected_components

PERMUTATIONS = 128
#: Rows of a signature that a band joins on: pairs of similarity 0.8 meet in one of 32 bands with probability over 0.9999.
BAND_ROWS = 4


def signatures(column: pa.Array, minhash: MinHash) -> np.ndarray:
    """One row of 16-bit values for each text."""
    low = minhash(*shingles(*words(column)[:2]))
    return (low ^ (low >> np.uint32(16))).astype(np.uint16)


def as_text(rows: np.ndarray) -> list[str]:
    return [row.astype(">u2").tobytes().hex() for row in rows]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal places, row by row."""
    return (a == b).mean(axis=1)


def fingerprint(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``fingerprint`` of every row; repeated rows and null keys stay as they are."""
    minhash = MinHash(PERMUTATIONS)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = signatures(part.column("text"), minhash)
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(as_text(rows), pa.string())], names=[key, "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        work, f"`{key}` {kind}, fingerprint string")


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id`` and ``class_id`` (smallest ``doc_id`` of its class) of every row with a ``doc_id``.

    All documents whose fingerprints meet in a band are compared with each other, block by
    block: first by their fingerprints, then those that look similar by the exact Jaccard
    similarity of their shingles. Fingerprints that are equal count as one document first.
    Rows that repeat a ``doc_id`` count as one; texts without words link with nothing.
    """
    scratch = Scratch(docs.sparkSession, "fingerprints")
    docs = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    prints = scratch.keep(fingerprint(docs).groupBy("doc_id").agg(F.min("fingerprint").alias("fingerprint")))
    nothing = "ffff" if (np.uint32(0xFFFFFFFF) ^ np.uint32(0xFFFF)) & 0xFFFF else "0000"
    prints = prints.where(F.col("fingerprint") != nothing * PERMUTATIONS)
    heads = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("head"))
    width = 4 * BAND_ROWS
    bands = F.transform(F.sequence(F.lit(0), F.lit(PERMUTATIONS // BAND_ROWS - 1)), lambda i: F.struct(
        i.alias("band"), F.substring("fingerprint", i * width + 1, F.lit(width)).alias("value")))
    banded = heads.select("head", F.explode(bands).alias("b")).select("head", "b.band", "b.value")
    signed = scratch.keep(heads.select("head", F.lit(1).cast("long").alias("copies"), F.unhex("fingerprint").alias("signature")))
    near = scratch.keep(alike(banded.select("head", F.xxhash64("band", "value").alias("path")), signed, threshold))
    links = compared(docs, signed, near, scratch, threshold).select(F.col("head").alias("src"), F.col("root").alias("dst"))
    copies = prints.join(heads, "fingerprint").where("doc_id <> head").select(F.col("doc_id").alias("src"), F.col("head").alias("dst"))
    nodes = docs.select(F.col("doc_id").alias("node")).distinct()
    return connected_components(nodes, scratch.keep(links.unionByName(copies))).select(
        F.col("node").alias("doc_id"), F.col("component").alias("class_id"))


def _edited(text: str, following: str) -> str:
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fingerprints react to edits, over all documents.

    Each document is compared with an edited copy, whose last half is replaced by the
    beginning of the next document in descending order of ``doc_id`` (after the last
    comes the first), and with that next document itself.
    """
    return compare_with_next(spark.read.parquet(f"{data_dir}/documents.parquet"))


def compare_with_next(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_chars``, ``edited_sha256``, both fingerprints, ``near_edited`` and ``near_next`` of every row.

    Null texts count as empty and a null ``doc_id`` as the smallest. Rows that share a
    ``doc_id`` follow each other in the order of their texts.

    Documents are dealt to one range of ids per shuffle partition. Each range also gets
    the first document of the range below, so no task needs another one's result.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    at = [k / parts for k in range(1, parts)]
    cuts = np.unique(np.array(docs.approxQuantile("doc_id", at, 0.2 / parts) if at else [], np.float64)).astype(np.int64)

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        # Null ids come last in descending order, so they belong to the lowest range.
        return pd.Series(np.where(ids.isna(), 0, np.searchsorted(cuts, ids.fillna(0).astype("int64"))).astype("int32"))

    # One row for each range: its first document is the one with the largest id, then the smallest text hash.
    order = F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id", F.xxhash64("text").alias("h"))
    tops = docs.select(range_of("doc_id").alias("part"), "doc_id").groupBy("part").agg(F.max("doc_id").alias("top")).collect()
    tops = sorted((r["part"], r["top"]) for r in tops)
    goes = {top: tops[(k + 1) % len(tops)][0] for k, (_, top) in enumerate(tops)}
    ids = pd.Series(goes, dtype="int64") if None not in goes else pd.Series({k: v for k, v in goes.items() if k is not None}, dtype="int64")
    null_goes = goes.get(None)

    @F.pandas_udf("int")
    def also(ids_in: pd.Series) -> pd.Series:
        found = ids_in.map(ids).astype("Int32")
        return found if null_goes is None else found.where(ids_in.notna(), null_goes)

    dealt = docs.select("*", order["h"].alias("h"), range_of("doc_id").alias("own"), also("doc_id").alias("also"))
    dealt = dealt.select("doc_id", "text", "h", F.explode(F.array(
        F.struct(F.col("own").alias("part"), F.lit(False).alias("extra")),
        F.struct(F.col("also").alias("part"), F.lit(True).alias("extra")))).alias("to")).where("to.part is not null")
    dealt = dealt.select("to.part", "to.extra", "doc_id", "h", "text").repartitionById(parts, F.col("part"))
    dealt = dealt.sortWithinPartitions("part", "extra", F.desc_nulls_last("doc_id"), "h", "text")
    minhash = MinHash(PERMUTATIONS)

    def rows(held: pa.RecordBatch, following: pa.RecordBatch | None) -> Iterator[pa.RecordBatch]:
        """Compare each row but the last; ``following`` is the row behind them."""
        texts = held.column("text").to_pylist() + following.column("text").to_pylist()
        edited = [_edited(a, b) for a, b in zip(texts, texts[1:])]
        prints = signatures(pa.array(texts, pa.large_string()), minhash)
        changed = signatures(pa.array(edited, pa.large_string()), minhash)
        yield pa.RecordBatch.from_arrays([
            held.column("doc_id"), pa.array(map(len, texts[:-1]), pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]), pa.array(as_text(prints[:-1])), pa.array(as_text(changed)),
            pa.array(likeness(prints[:-1], changed)), pa.array(likeness(prints[:-1], prints[1:])),
        ], names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for part in slices(batch):
                part = part if last is None else pa.Table.from_batches([last, part]).combine_chunks().to_batches()[0]
                # The first extra row ends the range; more of them come from rows that repeat its id.
                extra = part.column("extra").to_numpy(zero_copy_only=False)
                n = int(extra.argmax()) if extra.any() else len(part) - 1
                if n:
                    yield from rows(part.slice(0, n), part.slice(n, 1))
                if extra.any():
                    return
                last = part.slice(len(part) - 1, 1)

    return dealt.mapInArrow(work, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                                  "near_edited double, near_next double")
