"""Removes passages that documents share, and keeps one copy of each.

A shared passage may stand anywhere in a line, among text of its own, so paragraphs are
not compared as the author cut them. A paragraph is a fixed number of words that begins at
a mark, the smallest shingle of its surroundings, so a passage has the same paragraphs
wherever it stands. MinHash bands of paragraphs are joined; a band that two documents
share names them as candidates. If many share it, each is compared with the first of them, and
with the first of those that share a whole passage around the paragraph.

Candidates are then compared word by word. Equal parts that follow each other in both,
apart from a small edit, are one passage, and only passages of full length count. A passage
always goes in favour of a document with a smaller id. So of all documents that such links
connect, the first one keeps it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.llm.columns import quoted, whole_row
from shelfspark.llm.scratch import Scratch
from shelfspark.llm.texts import SHINGLE_WORDS, MinHash, mix, shingles, slices, words

#: Words of the shortest passage.
PASSAGE_WORDS = 51
#: Marks are at most so many words apart.
MARK_WORDS = 20
#: Words of a paragraph. The shortest passage holds a whole one, wherever its marks are.
PARAGRAPH_WORDS = PASSAGE_WORDS + 1 - MARK_WORDS
#: Two bands of two values find 94 to 99 of 100 passages of 51 to 80 words with one to three changed words, and all without changes.
BANDS, BAND_ROWS = 2, 2
#: Words that may differ between two equal parts of a passage, at most, and as a share of the words of both parts.
EDITED_WORDS, EDITED_SHARE = 10, 0.1
#: Long texts are compared in parts of so many words, which share some words with the next part.
PART_WORDS, PART_MARGIN = 2048, 96

#: Where at most so many paragraphs are alike, all their documents are compared with each other.
FEW = 8

_SIGNATURE = MinHash(BANDS * BAND_ROWS, seed=11)
#: Factors of the words of a shortest passage in its hash.
_PLACES = np.random.default_rng(13).integers(1, 1 << 63, PASSAGE_WORDS, dtype=np.uint64) | np.uint64(1)


def _sliding(values: np.ndarray, size: int, best: np.ufunc) -> np.ndarray:
    """The least or greatest of each ``size`` values in a row."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = best(values[:-step], values[step:])
        done += step
    return values


def paragraphs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Band values (one column for each band), number of its text and first word of every paragraph."""
    hashes, first = words(column)[:2]
    values, starts = shingles(hashes, first)
    size = PARAGRAPH_WORDS - SHINGLE_WORDS + 1
    if len(values) < max(MARK_WORDS, size):
        return np.zeros((0, BANDS), np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(column)), np.diff(starts))
    low = _sliding(values, MARK_WORDS, np.minimum)
    low[text[:len(low)] != text[MARK_WORDS - 1:]] = 0
    # A shingle is a mark if it is the smallest of any window that it belongs to.
    edge = np.zeros(MARK_WORDS - 1, np.uint64)
    marks = np.flatnonzero(_sliding(np.concatenate([edge, low, edge]), MARK_WORDS, np.maximum) == values)
    marks = marks[marks + size <= starts[text[marks] + 1]]
    if not len(marks):
        return np.zeros((0, BANDS), np.uint64), marks, marks
    small = (values >> np.uint64(32)).astype(np.uint32)
    ends = np.stack([marks, marks + size], axis=1).ravel()
    bands = np.zeros((len(marks), BANDS), np.uint64)
    for k, (a, b) in enumerate(zip(_SIGNATURE.a, _SIGNATURE.b)):
        least = np.minimum.reduceat(np.append(small * a + b, np.uint32(0)), ends)[::2]
        bands[:, k // BAND_ROWS] = mix(bands[:, k // BAND_ROWS] + least + np.uint64(k + 1 << 32))
    return bands, text[marks], marks - starts[text[marks]]


def _same(a: np.ndarray, b: np.ndarray) -> int:
    """Number of equal values that both begin with."""
    n = min(len(a), len(b))
    at, step = 0, 64
    while at < n:
        differ = a[at:min(at + step, n)] != b[at:min(at + step, n)]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, 4 * step
    return n


def _equal_parts(x: np.ndarray, y: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray) -> list[tuple[int, int, int]]:
    """First word, end and shift to its place in ``y`` of each part of ``x`` with equal shingles, in order."""
    there = np.flatnonzero(low < high)
    parts: list[tuple[int, int, int]] = []
    k = shift = 0
    while k < len(there):
        i = int(there[k])
        places = order[low[i]:high[i]]
        n = int(np.searchsorted(places, i + shift))
        j = min(map(int, places[max(n - 1, 0):n + 1]), key=lambda place: abs(place - i - shift))
        shift, first, end = j - i, i - _same(x[:i][::-1], y[:j][::-1]), i + _same(x[i:], y[j:])
        while parts and parts[-1][0] >= first:  # the same words at a place where less around them is equal
            parts.pop()
        parts.append((first, end + SHINGLE_WORDS - 1, shift))
        k = int(np.searchsorted(there, end))
    return parts


def edited_repeats(a: np.ndarray, b: np.ndarray, least_words: int = PASSAGE_WORDS) -> list[tuple[int, int]]:
    """First word and end of each passage of ``a`` that ``b`` holds too, apart from small edits. Both are hashes of words."""
    if min(len(a), len(b)) < SHINGLE_WORDS:
        return []
    x, y = (shingles(v, np.array([0, len(v)]))[0] for v in (a, b))
    order = np.argsort(y, kind="stable")
    low, high = (np.searchsorted(y[order], x, side) for side in ("left", "right"))
    ways = [_equal_parts(x, y, order, low, high)]
    if (high - low > 1).any():
        # Words that ``b`` repeats are looked for near the part before them, and from the other end near the part behind them.
        back = _equal_parts(x[::-1], y[::-1], (len(y) - 1 - order)[::-1], (len(y) - high)[::-1], (len(y) - low)[::-1])
        ways.append([(len(a) - end, len(a) - first, len(b) - len(a) - shift) for first, end, shift in reversed(back)])
    out = []
    for parts in ways:
        begin = 0
        for k, (first, end, shift) in enumerate(parts):
            if k + 1 < len(parts):
                following = parts[k + 1]
                gap = following[0] - end
                other = gap + following[2] - shift
                edits = max(gap, other) - min(gap, other, 0)
                if edits <= min(EDITED_WORDS, EDITED_SHARE * (end - first + following[1] - following[0])):
                    continue
            if end - parts[begin][0] >= least_words:
                out.append((parts[begin][0], end))
            begin = k + 1
    return out


def _meetings(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """The rows whose ``key`` several documents hold, with the first document (``kept``, ``kept_part``) and the number of rows (``n``)."""
    first = rows.groupBy("key").agg(F.min("doc_id").alias("kept"), F.max("doc_id").alias("last"), F.min_by("part", "doc_id").alias("kept_part"), F.count(F.lit(1)).alias("n"))
    # Written first, so that the join deals both sides out itself and may split a key that very many documents hold.
    first = scratch.keep(first.where("kept < last").drop("last"))
    return scratch.keep(rows.join(first, "key"))


def _pairs(met: DataFrame) -> DataFrame:
    """Parts to compare: ``doc_id``, ``part``, ``kept``, ``kept_part``. All that share a key if they are few, else each with the first document."""
    few = met.where(F.col("n") <= FEW).groupBy("key").agg(F.collect_set(F.struct("doc_id", "part")).alias("all"))
    few = few.select(F.explode("all").alias("own"), "all").select("own", F.explode("all").alias("other")).where("own.doc_id > other.doc_id")
    many = met.where((F.col("n") > FEW) & (F.col("doc_id") > F.col("kept"))).select("doc_id", "part", "kept", "kept_part")
    return few.select("own.doc_id", "own.part", F.col("other.doc_id").alias("kept"), F.col("other.part").alias("kept_part")).unionByName(many)


def _shared_paragraphs(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Paragraphs that share a band with one of another document; ``word`` is the first word."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                bands, text, word = paragraphs(rows.column("text"))
                part = np.maximum(word - PART_MARGIN, 0) // PART_WORDS
                fresh = np.ones(len(text), bool)  # texts that repeat a few words have the same paragraph again and again
                fresh[1:] = (bands[1:] != bands[:-1]).any(axis=1) | (text[1:] != text[:-1]) | (part[1:] != part[:-1])
                bands, text, word = bands[fresh], text[fresh], word[fresh]
                yield pa.RecordBatch.from_arrays([
                    pa.array(bands.ravel().view(np.int64)), rows.column("doc_id").take(pa.array(np.repeat(text, BANDS))), pa.array(np.repeat(word, BANDS), pa.int32())],
                    names=["key", "doc_id", "word"])

    cut = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").mapInArrow(work, "key long, doc_id long, word int")
    return _meetings(cut.withColumn("part", F.expr(f"cast(greatest(word - {PART_MARGIN}, 0) div {PART_WORDS} as int)")), scratch)


def longer_keys(words: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Keys of the shortest passages around the paragraphs at ``marks``, for those that many documents share.

    Whoever shares a passage has such a key in common, so the first document with that key holds it too.
    Each passage has two: a hash of all its words, and one of its ends and the mark, which stays
    equal when words between them are edited.
    """
    starts = marks[:, None] - np.arange(MARK_WORDS)
    there = (starts >= 0) & (starts <= len(words) - PASSAGE_WORDS)
    if not there.any():
        return np.zeros(0, np.uint64)
    mark, start = np.broadcast_to(marks[:, None], starts.shape)[there], starts[there]
    whole = (np.lib.stride_tricks.sliding_window_view(words, PASSAGE_WORDS)[np.unique(start)] * _PLACES).sum(axis=1, dtype=np.uint64)
    values = shingles(words, np.array([0, len(words)]))[0]
    ends = mix(mix(values[start] + (mark - start).astype(np.uint64)) + values[mark]) + values[start + PASSAGE_WORDS - SHINGLE_WORDS]
    return np.unique(mix(np.concatenate([whole, ends])))


def _longer_pairs(text: DataFrame, scratch: Scratch) -> DataFrame:
    """Pairs like :func:`_pairs` of parts that share more than a paragraph which many documents hold."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, part, data, marks in zip(*(c.to_pylist() for c in batch.columns)):
                keys = longer_keys(np.frombuffer(data, np.uint16), np.array(marks) - part * PART_WORDS)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(np.full(len(keys), doc)), pa.array(np.full(len(keys), part, np.int32))],
                                                 names=["key", "doc_id", "part"])

    keys = text.where(F.size("marks") > 0).select("id", "at", "words", "marks").mapInArrow(work, "key long, doc_id long, part int")
    return _pairs(_meetings(keys, scratch))


def _hashed_parts(docs: DataFrame, wanted: DataFrame, scratch: Scratch) -> DataFrame:
    """Hashes of the words of each wanted part, with its ``marks``; ``row`` numbers the rows.

    A hash has 16 bits, so that texts move in a third of their size. Texts are compared by five
    words in a row, which 80 bits tell apart. At either end of a passage, one of 65,536 words may
    pass for another.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                hashes, first = words(rows.column("text"))[:2]
                short = (hashes >> np.uint64(48)).astype(np.uint16)
                cuts = [(k, part, short[at:min(at + PART_WORDS + 2 * PART_MARGIN, end)].tobytes()) for k, (begin, end) in enumerate(zip(first, first[1:]))
                        for part, at in enumerate(range(begin, end, PART_WORDS))]
                if cuts:
                    text, part, data = zip(*cuts)
                    yield pa.RecordBatch.from_arrays([rows.column("doc_id").take(pa.array(text)), pa.array(part, pa.int32()), pa.array(data, pa.binary())],
                                                     names=["id", "at", "words"])

    text = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").mapInArrow(work, "id long, at int, words binary")
    return scratch.keep(text.join(wanted, ["id", "at"]).withColumn("row", F.monotonically_increasing_id()))


def shared_passages(docs: DataFrame) -> DataFrame:
    """Passages that stand in an earlier document too: ``doc_id``, ``first_word``, ``n_words`` and ``kept_doc_id``.

    Of all documents that hold a passage the one with the smallest ``doc_id`` keeps it;
    the others have one row for each passage of at least ``PASSAGE_WORDS`` words, with the first
    document found to hold it. Passages that overlap or touch are one row, and that document may then hold a part of it. Repeats within one document don't count.
    A passage may differ in a few words from the one that is kept. Words are counted
    from 0. Null texts and a null ``doc_id`` share nothing. Of rows that
    repeat a ``doc_id``, any one is compared.
    """
    scratch = Scratch(docs.sparkSession, "passages")
    shared = _shared_paragraphs(docs, scratch)
    wanted = shared.groupBy(F.col("doc_id").alias("id"), F.col("part").alias("at")).agg(F.collect_set(F.when(F.col("n") > FEW, F.col("word"))).alias("marks"))
    text = _hashed_parts(docs, wanted, scratch)
    pairs = scratch.keep(_pairs(shared).unionByName(_longer_pairs(text, scratch)).distinct())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(doc, part * PART_WORDS + first, part * PART_WORDS + end, kept) for doc, part, kept, own, other in zip(*(c.to_pylist() for c in batch.columns))
                     for first, end in edited_repeats(np.frombuffer(own, np.uint16), np.frombuffer(other, np.uint16))]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["doc_id", "word", "end", "kept"])

    # Rows are numbered, so that a repeated ``doc_id`` is compared once.
    numbers = scratch.keep(text.groupBy("id", "at").agg(F.min("row").alias("row")))
    own = numbers.select(F.col("id").alias("doc_id"), F.col("at").alias("part"), F.col("row").alias("own_row"))
    other = numbers.select(F.col("id").alias("kept"), F.col("at").alias("kept_part"), F.col("row").alias("other_row"))
    both = pairs.join(own, ["doc_id", "part"]).join(other, ["kept", "kept_part"]).select("doc_id", "part", "kept", "own_row", "other_row")
    both = both.join(text.select(F.col("row").alias("own_row"), F.col("words").alias("own")), "own_row")
    both = both.join(text.select(F.col("row").alias("other_row"), F.col("words").alias("other")), "other_row")
    found = both.select("doc_id", "part", "kept", "own", "other").mapInArrow(compare, "doc_id long, word long, end long, kept long")
    # One document's finds are in order of their words; a gap before one begins a passage.
    before = Window.partitionBy("doc_id").orderBy("word", "end")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    found = found.withColumn("begins", F.coalesce(F.col("word") > reached, F.lit(True)).cast("int"))
    found = found.withColumn("passage", F.sum("begins").over(before.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    found = found.groupBy("doc_id", "passage").agg(F.min("word").alias("first_word"), F.max("end").alias("end"), F.min("kept").alias("kept_doc_id"))
    return found.select("doc_id", F.col("first_word").cast("int"), (F.col("end") - F.col("first_word")).cast("int").alias("n_words"), "kept_doc_id")


def without_shared_passages(docs: DataFrame) -> DataFrame:
    """The documents with all their columns; passages that an earlier document holds are cut out of ``text``.

    ``n_chars``, if there, is counted anew for texts that were cut. Documents of which no word is left go.
    """
    spans = shared_passages(docs).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias("spans"))
    spans = spans.select(F.col("doc_id").alias("cut_id"), F.transform("spans", lambda x: x["first_word"]).alias("first"),
                         F.transform("spans", lambda x: x["n_words"]).alias("many"))

    @F.pandas_udf("string")
    def cut(text, first, many):
        out = text.copy()
        for k in np.flatnonzero(first.notna().to_numpy()):
            _, _, begins, ends = words(pa.array([text.iloc[k]], pa.large_string()))
            data, kept, at = (text.iloc[k] or "").encode(), [], 0
            for a, n in zip(first.iloc[k], many.iloc[k]):
                if a < len(begins):
                    kept.append(data[at:begins[a]])
                    at = ends[min(a + n, len(ends)) - 1]
            out.iloc[k] = b"".join([*kept, data[at:]]).decode().strip()
        return out

    row = docs.select(whole_row(docs)).join(spans, F.col("row.doc_id") == F.col("cut_id"), "left")
    row = row.select("row", F.col("first").isNotNull().alias("was_cut"), F.when(F.col("first").isNotNull(), cut("row.text", "first", "many")).otherwise(F.col("row.text")).alias("left_text"))
    row = row.where(~F.col("was_cut") | (F.col("left_text") != ""))
    made = {"text": F.col("left_text")}
    if "n_chars" in docs.columns:
        made["n_chars"] = F.when(F.col("was_cut"), F.length("left_text")).otherwise(F.col("row.n_chars")).cast(docs.schema["n_chars"].dataType)
    return row.select(*[made.get(c, F.col(f"row.{quoted(c)}")).alias(c) for c in docs.columns])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of over 50 words in ``documents`` that repeats one of a document with a smaller ``doc_id``."""
    return shared_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
