"""Token ids of a corpus in compressed segments, in ascending order of ``doc_id``.

A segment is one binary value: the ids of many documents in a row, coded by
``shelfspark.llm.coder``. Segments are rows of a Parquet table beside the ids and sizes
of their documents, so any store that Spark can write holds them, and each is read alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.llm import coder
from shelfspark.llm.scratch import Scratch
from shelfspark.llm.texts import slices
from shelfspark.llm.tokens import encoder, vocabulary_text

#: A segment ends with the document that brings it to so many ids; a longer document is a segment of its own.
SEGMENT_IDS = 4_000_000
SCHEMA = "part int, segment int, n_ids long, doc_ids array<long>, sizes array<long>, data binary"


def write_token_files(docs: DataFrame, path: str, vocabulary: str | None = None) -> None:
    """Encode ``text`` of every row and write the ids to a new folder ``path``.

    Null texts count as empty, and each document ends with id 0. Rows that share a
    ``doc_id`` are all written, in the order of their texts; a null ``doc_id`` comes first.
    ``vocabulary`` is the path of a tokenizers file that the driver can read.
    """
    spec = vocabulary_text(vocabulary)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, number = encoder(spec), TaskContext.get().partitionId(), 0
        keys, sizes, ids, held = [], [], [], 0

        def flush() -> pa.RecordBatch:
            data = coder.encode(np.concatenate(ids))
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([held], pa.int64()),
                pa.array([pa.concat_arrays(keys).to_pylist()], pa.list_(pa.int64())),
                pa.array([np.concatenate(sizes)], pa.list_(pa.int64())), pa.array([data], pa.binary())],
                names=["part", "segment", "n_ids", "doc_ids", "sizes", "data"])

        for batch in batches:
            for piece in slices(batch, limit=4 << 20):
                got, starts = encode(piece.column("text"))
                keys.append(piece.column("doc_id"))
                sizes.append(np.diff(starts))
                ids.append(got)
                held += len(got)
                if held >= SEGMENT_IDS:
                    yield flush()
                    keys, sizes, ids, held, number = [], [], [], 0, number + 1
        if keys:
            yield flush()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(F.asc_nulls_first("doc_id"))
    ordered.sortWithinPartitions(F.asc_nulls_first("doc_id"), "text").mapInArrow(work, SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` of every document.

    A damaged block raises an error that names the segment's blocks.
    """
    return _read(spark, path, "ids array<long>", lambda ids, ends: pa.array(
        [ids[a:b].astype(np.int64) for a, b in zip([0, *ends], ends)], pa.list_(pa.int64())))


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` (of the ids as little-endian 32-bit numbers) of every document."""
    return _read(spark, path, "ids_crc32 long", lambda ids, ends: pa.array(
        [zlib.crc32(ids[a:b]) for a, b in zip([0, *ends], ends)], pa.int64())).select("doc_id", "start", "n_tokens", "ids_crc32")


def _read(spark: SparkSession, path: str, column: str, make) -> DataFrame:
    table = spark.read.schema(SCHEMA).parquet(path)
    # The tasks that wrote the segments held ascending ranges of documents. One row for each of them is put in order.
    sizes = table.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = sizes.select("part", F.coalesce(F.sum("n").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    within = table.select("part", "segment", F.coalesce(F.sum("n_ids").over(
        Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("within"))
    starts = within.join(before, "part").select("part", "segment", (F.col("before") + F.col("within")).alias("first"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1)
                ids = coder.decode(row.column("data")[0].as_py())
                size = pc.list_flatten(row.column("sizes")).to_numpy(zero_copy_only=False)
                ends = np.cumsum(size)
                yield pa.RecordBatch.from_arrays([
                    pc.list_flatten(row.column("doc_ids")), pa.array(row.column("first")[0].as_py() + ends - size), pa.array(size),
                    make(ids, ends.tolist())], names=["doc_id", "start", "n_tokens", column.split()[0]])

    return table.join(starts, ["part", "segment"]).select("first", "doc_ids", "sizes", "data").mapInArrow(
        work, f"doc_id long, start long, n_tokens long, {column}")


def document_token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents and report each document's place, length and checksum as read back."""
    scratch = Scratch(spark, "token-files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path := f"{scratch.root}/ids")
    return token_checksums(spark, path)
