"""Trie of conversation prefixes: which conversations begin with the same turns, and what sharing them saves.

Conversations become keys of fixed-width turn hashes. Sorted keys put all members of a
prefix next to each other, and the numbers of turns that neighbours share (LCPs) say where
they end: a sparse table of range minima over them lets each prefix find its left and its
right end by binary search, alone and in parallel with all others. Sums over the interval
between the two then give every figure of a node.

Keys are sorted into parts of bounded size. A prefix that goes on beyond its part is summed
up part by part; there are at most as many of these as its first and last key have turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.llm.blocks import each_cell
from shelfspark.llm.mixing import words
from shelfspark.llm.scratch import Scratch

#: Turns sorted into one part, about.
PART_TURNS = 500_000
#: Conversations whose ids travel together, in one row, on their way into a hash.
_IDS = 4096
#: Bytes of a turn in a key: 16 of its hash, then 8 with its number of words.
_WIDTH = 24
_NOBODY = hashlib.sha256(b"").hexdigest()
_NODE = ("node binary, parent_node binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, ends_sha256 string")


def sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``key`` of each conversation. Turns are ordered by ``turn`` (null first), equal ones by their hash."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text)), F.lpad(F.hex(words(text)), 16, "0"))
    said = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(F.col("turn").isNotNull().alias("placed"), "turn", turn.alias("said")).alias("t"))
    if conversations is not None:
        said = said.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    # collect_list leaves out the null that stands for a conversation without turns.
    return said.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")).select(
        "conv_id", F.unhex(F.array_join("t.said", "")).alias("key"))


def _merge_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each key; its ids arrive in ascending blocks and go into the hash one block after the other."""
    key, first, n, digest = None, 0, 0, hashlib.sha256()
    for batch in batches:
        done = []
        for k, f, m, ids in zip(*(batch.column(c).to_pylist() for c in ("key", "first_id", "n", "ids"))):
            if k != key:
                if n:
                    done.append((key, first, n, digest.hexdigest()))
                key, first, n, digest = k, f, 0, hashlib.sha256()
            digest.update((("," if n else "") + ids).encode())
            n += m
        yield _rows(done)
    if n:
        yield _rows([(key, first, n, digest.hexdigest())])


def _rows(done: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(("key", "first_id", "n", "ends"), r)) for r in done], schema=pa.schema(
        [("key", pa.binary()), ("first_id", pa.int64()), ("n", pa.int64()), ("ends", pa.string())]))


class RangeMinimum:
    """Sparse table: row k holds the minimum of 2**k values from each place on."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        step = 1
        while 2 * step <= len(values):
            low = self.levels[-1]
            self.levels.append(np.minimum(low[:-step], low[step:]))
            step *= 2

    def last(self, start: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """Largest ``end`` for which all values from ``start`` up to it, itself excluded, reach ``bound``."""
        end = start.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            level = self.levels[k]
            fits = end < len(level)
            fits[fits] = level[end[fits]] >= bound[fits]
            end[fits] += 1 << k
        return end

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Minimum of the values from ``start`` up to ``end``, itself excluded; at least one value each."""
        k = np.frexp((end - start).astype(np.float64))[1] - 1
        out = np.empty(len(start), self.levels[0].dtype)
        for level in np.unique(k):
            at = k == level
            low = self.levels[level]
            out[at] = np.minimum(low[start[at]], low[end[at] - (1 << level)])
        return out


def _shared(turns: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many turns each key shares with the one before it; -1 for the first."""
    size = np.diff(starts)
    both = np.minimum(size[:-1], size[1:])
    first = np.cumsum(both) - both
    place = np.arange(both.sum()) - np.repeat(first, both)
    differ = (turns[np.repeat(starts[:-2], both) + place] != turns[np.repeat(starts[1:-1], both) + place]).any(axis=1)
    out = both.copy()
    some = np.flatnonzero(both)
    if len(some):
        out[some] = np.minimum(np.minimum.reduceat(np.where(differ, place, np.iinfo(np.int64).max), first[some]), both[some])
    return np.concatenate([[-1], out])


def _digests(key: bytes) -> list[bytes]:
    """A short name for each prefix of a key, from the empty one on."""
    digest = hashlib.md5()
    out = [digest.digest()]
    for at in range(0, len(key), _WIDTH):
        digest.update(key[at:at + _WIDTH])
        out.append(digest.digest())
    return out


def _part_nodes(part: pa.Table, candidates: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """Nodes of a part's sorted keys. Rows with ``n`` 0 are the neighbours' keys next to it.

    Nodes that may go on in another part carry a name in ``node``; children of such nodes carry it in ``parent_node``.
    """
    keys = part.column("key").to_pylist()
    members = part.column("n").to_numpy()
    inner = np.flatnonzero(members)
    a, b = int(inner[0]), int(inner[-1]) + 1
    starts = np.concatenate([[0], np.cumsum([len(k) // _WIDTH for k in keys])])
    turns = np.frombuffer(b"".join(keys), ">u8").reshape(-1, 3).astype(np.uint64)
    lcp = np.append(_shared(turns[:, :2], starts), -1)
    after = int(lcp[b])  # shared with the next part
    spoken = np.concatenate([[0], np.cumsum(turns[:, 2].astype(np.int64))])
    lcp, members, starts = lcp[a:b], members[a:b], starts[a:b + 1]
    size, count = np.diff(starts), b - a
    before = int(lcp[0])

    # Left ends are found in the mirrored table.
    right, left = RangeMinimum(lcp[1:]), RangeMinimum(lcp[:0:-1])
    first_id = RangeMinimum(part.column("first_id").to_numpy()[a:b])
    ends = part.column("ends").to_pylist()[a:b]
    total = spoken[starts[1:]] - spoken[starts[:-1]]
    fresh = total - (spoken[starts[:-1] + np.maximum(lcp, 0)] - spoken[starts[:-1]])
    said, new, convs = (np.concatenate([[0], np.cumsum(x)]) for x in (members * total, fresh, members))
    leaves = np.concatenate([[0], np.cumsum(np.append(lcp[1:], after) < size)])
    branching = np.sort((lcp + 1) * (count + 1) + np.arange(count))
    opening, closing = _digests(keys[a]), _digests(keys[b - 1])

    def extent(row: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return count - 1 - left.last(count - 1 - row, depth), right.last(row, depth) + 1

    def name(lo: np.ndarray, hi: np.ndarray, depth: np.ndarray) -> list[bytes | None]:
        from_left, to_right = (lo == 0) & (depth <= before), (hi == count) & (depth <= after)
        return [opening[d] if x else closing[d] if y else None for x, y, d in zip(from_left.tolist(), to_right.tolist(), depth.tolist())]

    # Each key brings the prefixes that the one before it lacks; the part's first also those that go on from earlier parts.
    lowest = lcp + 1
    lowest[0] = 0
    many = size - lowest + 1
    upto = np.cumsum(many)
    for start in range(0, int(upto[-1]), candidates):
        at = np.arange(start, min(start + candidates, int(upto[-1])))
        row = np.searchsorted(upto, at, side="right")
        depth = at - (upto[row] - many[row]) + lowest[row]
        above = np.maximum(depth - 1, 0)
        lo, hi = extent(row, depth)
        up_lo, up_hi = extent(row, above)
        heard = spoken[starts[row] + above] - spoken[starts[row]]  # words before this node's own turn
        n = convs[hi] - convs[lo]
        own = np.where(lcp[row] < depth, fresh[row] - (total[row] - heard), 0)
        children = np.searchsorted(branching, (depth + 1) * (count + 1) + hi) - np.searchsorted(branching, (depth + 1) * (count + 1) + lo)
        children += (lcp[lo] < depth) & (size[lo] > depth)
        parent = [None if d == 0 else p for d, p in zip(depth.tolist(), name(up_lo, up_hi, above))]
        known = np.array([p is None for p in parent], bool) & (depth > 0)
        last = (depth == size[row]) & (lcp[row] < depth)
        yield pa.RecordBatch.from_arrays([
            pa.array(name(lo, hi, depth), pa.binary()), pa.array(parent, pa.binary()), pa.array(depth), pa.array(first_id.between(lo, hi)),
            pa.array(first_id.between(up_lo, up_hi), mask=~known), pa.array(n), pa.array(children.astype(np.int64)), pa.array(leaves[hi] - leaves[lo]),
            pa.array(said[hi] - said[lo] - n * heard - (new[hi] - new[lo] - own)),
            pa.array([ends[r] if x else None for r, x in zip(row.tolist(), last.tolist())], pa.string()),
        ], names=[f.split()[0] for f in _NODE.split(", ")])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, part_turns: int = PART_TURNS) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one (``depth`` 0) on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; further columns don't matter.
    Conversations that may lack turns can be named by ``conversations``. Null roles and texts
    count as empty, rows that repeat as turns of their own; rows without ``conv_id`` are left out.
    Without conversations there are no nodes.

    * ``conv_id``: smallest member, a conversation that begins with these turns; ``n_convs``: all members
    * ``parent_conv_id``: ``conv_id`` of the node that is one turn shorter; null for the root
    * ``n_children``: nodes one turn longer; ``n_leaves``: childless nodes in the subtree, its top included
    * ``saved_tokens``: words that needn't be read again if all members of each node of the subtree share its last turn
    * ``ends_sha256``: hash of the ids of conversations that end here, ascending and joined by commas

    A conversation's turns take 24 bytes each in one row. Ids of equal conversations pass
    through one hash, 4,096 a row.
    """
    scratch = Scratch(turns.sparkSession, "prefixes")
    convs = scratch.keep(sequences(turns, conversations))
    blocks = convs.groupBy("key", F.floor(F.col("conv_id") / _IDS).alias("block")).agg(
        F.min("conv_id").alias("first_id"), F.count(F.lit(1)).alias("n"), F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    parts = 1 + (convs.agg(F.sum(F.length("key"))).first()[0] or 0) // (_WIDTH * part_turns)
    distinct = blocks.repartitionByRange(parts, "key").sortWithinPartitions("key", "block").select("key", "first_id", "n", "ids").mapInArrow(
        _merge_ids, "key binary, first_id long, n long, ends string")
    distinct = scratch.keep(distinct.withColumn("cell", F.spark_partition_id()))
    # Each part also gets the last key of the part before it and the first key of the next one.
    in_order = Window.orderBy("cell")  # one row for each part
    edges = distinct.groupBy("cell").agg(F.min("key").alias("low"), F.max("key").alias("high"))
    edges = edges.select("cell", F.array(F.lag("high").over(in_order), F.lead("low").over(in_order)).alias("keys"))
    edges = edges.select("cell", F.explode("keys").alias("key")).where("key is not null")
    placed = distinct.unionByName(edges.select("key", F.lit(0).cast("long").alias("first_id"), F.lit(0).cast("long").alias("n"), F.lit("").alias("ends"), "cell"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in each_cell(batches):
            yield from _part_nodes(part)

    pieces = scratch.keep(placed.repartition("cell").sortWithinPartitions("cell", "key").mapInArrow(work, _NODE))
    wide = pieces.where("node is not null").groupBy("node").agg(
        F.max("parent_node").alias("parent_node"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.max("parent_conv_id").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")], F.max("ends_sha256").alias("ends_sha256"))
    wide = scratch.keep(wide)
    scratch.drop(convs, distinct)
    nodes = pieces.where("node is null").unionByName(wide).drop("node")
    below = nodes.where("parent_node is not null").drop("parent_conv_id").join(
        wide.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("parent_conv_id")), "parent_node")
    nodes = nodes.where("parent_node is null").unionByName(below)
    return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.lit(_NOBODY)).alias("ends_sha256"))
