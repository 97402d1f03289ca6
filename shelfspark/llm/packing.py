"""Packs tokenised documents into sequences of a fixed length, as few as it can.

How pieces combine depends on their lengths only. The histogram of lengths, which has at
most one row for each length, goes to the driver. There a configuration linear program
chooses which combinations of lengths to use, and how often: multiplicative weights price
the lengths by how well they are covered so far, and a knapsack program finds the best
combination at these prices. The counts are rounded down, and what is left is packed by
best fit. Spark then gives every piece its place by its rank among pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.llm.scratch import Scratch
from shelfspark.llm.texts import slices
from shelfspark.llm.tokens import encoder, vocabulary_text

CAPACITY = 2048
#: Combinations that the linear program prices; more come closer to its optimum.
PRICINGS = 300
#: Pieces are ranked in groups of about so many, so a length that many pieces share is no single task.
RANKED_TOGETHER = 50_000


def pieces(docs: DataFrame, capacity: int = CAPACITY, vocabulary: str | None = None) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of every piece.

    A document is its ids and id 0; null texts count as empty. Longer documents than
    ``capacity`` are cut so that all pieces but the first are full.
    """
    spec = vocabulary_text(vocabulary)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(spec)
        for batch in batches:
            for part in slices(batch, limit=4 << 20):
                ids, starts = encode(part.column("text"))
                size = np.diff(starts)
                n = -(-size // capacity)
                doc = np.repeat(np.arange(len(size)), n)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
                end = size[doc] - (n[doc] - 1 - piece) * capacity
                begin = np.maximum(end - capacity, 0)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip((starts[doc] + begin).tolist(), (starts[doc] + end).tolist())]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(begin), pa.array(end - begin),
                    pa.array(sums, pa.int64())], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        work, "doc_id long, piece int, start long, length long, ids_crc32 long")


def _best_combination(price: np.ndarray, most: np.ndarray, capacity: int) -> dict[int, int]:
    """The lengths, with repeats, that fit and are worth most; no length more often than it occurs."""
    best, chosen = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    backwards = best[::-1]
    for room in range(1, capacity + 1):
        worth = price[1:room + 1] + backwards[capacity - room + 1:capacity + 1]
        k = int(worth.argmax())
        best[room], chosen[room] = worth[k], k + 1
    found: dict[int, int] = {}
    room = capacity
    while room:
        length = int(chosen[room])
        if price[length] > 0:  # else no piece has this length, and the room stays empty
            found[length] = found.get(length, 0) + 1
        room -= length
    return {length: min(k, int(most[length])) for length, k in found.items()}


def combinations(histogram: dict[int, int], capacity: int = CAPACITY, pricings: int = PRICINGS) -> list[tuple[dict[int, int], int]]:
    """Combinations of lengths, each with how many sequences use it; together they use every piece once."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        left[length] = n
    out = [({capacity: 1}, int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    there = left > 0
    if there.sum() > 1:
        covered, used = np.zeros(capacity + 1), []
        for _ in range(pricings):
            share = np.divide(covered, left, out=np.zeros_like(covered), where=there)
            # The least covered lengths are worth most; longer ones also fill more.
            price = np.where(there, np.arange(capacity + 1) * np.exp(-8 * (share - share[there].min())), 0)
            combination = _best_combination(price, left, capacity)
            step = min(left[length] / k for length, k in combination.items()) / 8
            for length, k in combination.items():
                covered[length] += k * step
            used.append((combination, step))
        # Best fit may pack better than combinations that leave room, so the rounding tries both.
        full = max(sum(length * k for length, k in c.items()) for c, _ in used)
        kept = [(c, times) for c, times in used if sum(length * k for length, k in c.items()) == full]
        return out + min(_rounded(used, left, capacity), _rounded(kept, left, capacity), key=lambda x: sum(n for _, n in x))
    return out + _rounded([], left, capacity)


def _rounded(used: list[tuple[dict[int, int], float]], left: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    """As many whole sequences of each combination as the pieces allow; best fit for the others."""
    covered, left, out = np.zeros(len(left)), left.copy(), []
    for combination, times in used:
        for length, k in combination.items():
            covered[length] += k * times
    scale = 1 / max((covered / np.maximum(left, 1)).max(), 1e-12)
    for combination, times in used:
        if n := int(times * scale):
            out.append((combination, n))
            for length, k in combination.items():
                left[length] -= k * n
    return out + _best_fit({int(length): int(left[length]) for length in np.flatnonzero(left)}, capacity)


def _best_fit(histogram: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Best fit, longest first, for all sequences of equal content at once."""
    open_: dict[int, list[tuple[dict[int, int], int]]] = {}  # by the room that is left
    rooms: list[int] = []

    def put(content: dict[int, int], n: int, room: int) -> None:
        if room not in open_:
            open_[room] = []
            insort(rooms, room)
        open_[room].append((content, n))

    for length in sorted(histogram, reverse=True):
        m = histogram[length]
        while m:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                content, n = open_[room].pop()
                if not open_[room]:
                    del open_[room], rooms[at]
            else:
                room, content, n = capacity, {}, m
            each = min(room // length, m)
            taken = min(n, m // each)
            if n > taken and content:
                put(content, n - taken, room)
            put(content | {length: each}, taken, room - each * length)
            m -= each * taken
    return [x for group in open_.values() for x in group]


def pack(cut: DataFrame, scratch: Scratch, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``).

    Rows may repeat; each gets a place of its own. No row gives no rows.
    """
    cut = scratch.keep(cut)
    histogram = {r["length"]: r["n"] for r in cut.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    keys, times, first, offset = [], [], [], []
    rank, sequence = dict.fromkeys(histogram, 0), 0
    for combination, n in combinations(histogram, capacity):
        place = 0
        for length, k in combination.items():
            keys.append((length << 48) + rank[length])
            times.append(k)
            first.append(sequence)
            offset.append(place)
            rank[length] += k * n
            place += k * length
        sequence += n
    order = np.argsort(np.array(keys, np.int64))
    keys, times, first, offset = (np.array(x, np.int64)[order] for x in (keys, times, first, offset))

    @F.pandas_udf("sequence_id long, offset long")
    def place_of(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (length.to_numpy() << 48) + rank.to_numpy(), side="right") - 1
        nth = (length.to_numpy() << 48) + rank.to_numpy() - keys[at]
        return pd.DataFrame({"sequence_id": first[at] + nth // times[at], "offset": offset[at] + nth % times[at] * length.to_numpy()})

    groups = 1 + sum(histogram.values()) // RANKED_TOGETHER
    salted = cut.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    before = salted.groupBy("length", "salt").agg(F.count(F.lit(1)).alias("n")).select("length", "salt", F.coalesce(F.sum("n").over(
        Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "ids_crc32"))
    ranked = salted.withColumn("own", own).join(before, ["length", "salt"]).withColumn("place", place_of("length", F.col("before") + F.col("own") - 1))
    return ranked.select(*cut.columns, "place.sequence_id", "place.offset")


def packed(docs: DataFrame) -> DataFrame:
    """Every piece of every row of ``docs``, with its place in a sequence."""
    return pack(pieces(docs), Scratch(docs.sparkSession, "packing"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens; one row for each piece of a document."""
    return packed(spark.read.parquet(f"{data_dir}/documents.parquet"))
