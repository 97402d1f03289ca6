"""Phrases whose words stand together more often than their parts would by chance.

Every word is counted once, together with the words that follow it up to the longest phrase
length: columns that lead it by one, two and so on, left empty where a piece of text ends.
Only these longest windows are counted. Their counts add up to those of their heads (all
but the last word), and these add up to those of ever shorter prefixes. That gives every
shorter phrase and word its exact frequency without cutting the texts into phrases of each length.

A phrase can't be more frequent than its words. A bitmap of fixed size marks the words that
are frequent enough; windows end before any other. More words than the bitmap can tell
apart make it let more of them pass, which costs time but changes no count. The most
frequent words travel as single characters, which more than halves what is shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.llm.scratch import Scratch
from shelfspark.llm.texts import buffers, run_hashes, runs, slices

#: Words of a phrase at most.
LONGEST = 3
#: How often a phrase stands in the texts of its language at least.
LEAST = 10
#: A phrase goes if a longer one that holds it has this share of its occurrences, in percent.
COVERED = 50
#: Phrases reported for each language.
BEST = 2000
#: Bits of the bitmap of frequent words; 2 MB.
_BITS = 1 << 24
#: Characters that stand for the most frequent words while windows are counted, those of one byte first. About 55,000.
_CODES = [chr(c) for c in range(33, 0xD800) if c != 127]

_SPACE = np.isin(np.arange(256), np.frombuffer(b" \t", np.uint8))
_BREAK = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))


class Pieces:
    """Words of a batch with ``lang`` and ``text``: A to Z in lower case, cut at white space and where a piece ends."""

    def __init__(self, batch: pa.RecordBatch):
        data, offsets = buffers(batch.column("text"))
        capital = (data >= 65) & (data <= 90)
        data = data + (capital * np.uint8(32))
        inside = ~(_SPACE | _BREAK)[data]
        begins, ends = runs(inside, offsets)
        self.text = np.searchsorted(offsets, begins, side="right") - 1
        self.langs = batch.column("lang")
        kinds = self.langs.dictionary_encode()
        salt = np.array([zlib.crc32(k.encode()) for k in kinds.dictionary.to_pylist()], np.uint64)[kinds.indices.to_numpy(zero_copy_only=False)]
        self.bit = ((run_hashes(data, begins, ends) ^ salt[self.text]) % np.uint64(_BITS)).astype(np.int64)
        pieces = np.concatenate([[0], np.cumsum(_BREAK[data])])[begins] + self.text
        self.goes_on = np.append(pieces[1:] == pieces[:-1], False) if len(begins) else np.zeros(0, bool)
        size = np.concatenate([[0], np.cumsum(ends - begins)])
        self.words = pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(size.astype(np.int64)), pa.py_buffer(data[inside].tobytes()))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            pieces = Pieces(part)
            counts = pa.table({"lang": pieces.langs.take(pa.array(pieces.text)), "word": pieces.words.cast(pa.string())}).group_by(["lang", "word"]).aggregate([([], "count_all")])
            yield from counts.rename_columns({"count_all": "n"}).select(["lang", "word", "n"]).to_batches()


def _word_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            yield pa.RecordBatch.from_arrays([pa.array(Pieces(part).bit)], names=["bit"])


def frequent_words(texts: DataFrame, least: int, scratch: Scratch) -> tuple[np.ndarray, list[str]]:
    """What tasks need to know of the words that occur ``least`` times in a language.

    First the bitmap: set for each of them, and for some others by chance. Then the most
    frequent ones, as many as there are short codes, in the codes' order.
    """
    words = texts.mapInArrow(_count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    words = scratch.keep(words)
    bits = words.select("lang", F.col("word").alias("text")).mapInArrow(_word_bits, "bit long")
    held = bits.groupBy(F.shiftright("bit", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits")).toPandas()
    bitmap = np.zeros(_BITS // 64, np.int64)
    bitmap[held["at"].to_numpy(np.int64)] = held["bits"].to_numpy(np.int64)
    short = words.where(F.octet_length("word") <= 32).groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(len(_CODES))
    return np.unpackbits(bitmap.astype("<i8").view(np.uint8), bitorder="little").astype(bool), [r["word"] for r in short.select("word").collect()]


def windows(texts: DataFrame, bitmap: np.ndarray, coded: list[str], longest: int) -> DataFrame:
    """``lang``, ``head``, ``last`` and ``n``: each word with those that follow it; null for words that aren't frequent.

    ``last`` is the window's last word, null if a piece ends before it, and ``head`` holds those before it, joined by spaces.
    Words with a code are written as one character, all others after a tab, which no word holds.
    """
    shared = texts.sparkSession.sparkContext.broadcast((np.packbits(bitmap), coded))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, known_words = np.unpackbits(shared.value[0]).astype(bool), pa.array(shared.value[1], pa.large_string())
        codes = pa.array(_CODES[:len(known_words)], pa.large_string())
        for batch in batches:
            for part in slices(batch):
                pieces = Pieces(part)
                known = frequent[pieces.bit]
                written = codes.take(pc.index_in(pieces.words, known_words))
                if written.null_count:
                    written = pc.coalesce(written, pc.binary_join_element_wise(pa.scalar("", pa.large_string()), pieces.words, pa.scalar("\t", pa.large_string())))
                start = np.flatnonzero(known)
                columns, there = [written.take(pa.array(start))], np.ones(len(start), bool)
                for k in range(1, longest):
                    # The column that leads by k words ends where the one before it does, where the piece does, or before a rare word.
                    there = there & pieces.goes_on[np.minimum(start + k - 1, len(known) - 1)]
                    at = np.where(there, start + k, 0)
                    there = there & known[at]
                    columns.append(written.take(pa.array(at, mask=~there)))
                head = pc.binary_join_element_wise(*columns[:-1], pa.scalar(" ", pa.large_string()), null_handling="skip")
                rare, many = np.unique(pieces.text[~known], return_counts=True)
                none = pa.nulls(len(rare), pa.large_string())
                found = pa.table({
                    "lang": pa.concat_arrays([pieces.langs.take(pa.array(pieces.text[start])), pieces.langs.take(pa.array(rare))]),
                    "head": pa.concat_arrays([head, none]).cast(pa.string()), "last": pa.concat_arrays([columns[-1], none]).cast(pa.string()),
                    "n": np.concatenate([np.ones(len(start), np.int64), many]),
                }).group_by(["lang", "head", "last"]).aggregate([("n", "sum")])
                yield from found.rename_columns({"n_sum": "n"}).select(["lang", "head", "last", "n"]).to_batches()

    return texts.mapInArrow(work, "lang string, head string, last string, n long")


def _spell_out(phrases: DataFrame, coded: list[str]) -> DataFrame:
    """``phrases`` with their codes turned back into words."""
    shared = phrases.sparkSession.sparkContext.broadcast(coded)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word = dict(zip(_CODES, shared.value))
        for batch in batches:
            texts = [p and " ".join(w[1:] if w[0] == "\t" else word[w] for w in p.split(" ")) for p in batch.column("phrase").to_pylist()]
            yield batch.set_column(batch.schema.get_field_index("phrase"), "phrase", pa.array(texts, pa.string()))

    return phrases.mapInArrow(work, phrases.schema)


def frequencies(docs: DataFrame, scratch: Scratch, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """``lang``, ``phrase``, ``size`` (its words) and ``n`` of each phrase with ``n`` from ``least``; size 0 stands for all words of a language."""
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    bitmap, coded = frequent_words(texts, least, scratch)
    # All windows with one head meet in one task, already summed up where they were found, so that heads need no shuffle of their own.
    dealt = windows(texts, bitmap, coded, longest).repartition("lang", "head")
    counted = dealt.groupBy("lang", "head", "last").agg(F.sum("n").alias("n"))
    # One condition that needs ``n``: it can't move below the counts, so that Spark shuffles once for all uses.
    whole = counted.where(F.when(F.col("n") >= least, F.col("last").isNotNull())).select("lang", F.concat_ws(" ", "head", "last").alias("phrase"), F.lit(longest).alias("size"), "n")
    # Heads are summed up once, and give the sums of their prefixes. They ask for ``last``, too, for the same shuffle to serve them.
    heads = dealt.groupBy("lang", "head").agg(F.sum("n").alias("n"), F.count("last").alias("followed")).where("n > 0 or followed > 0")
    prefixes = [F.struct(F.lit(k).alias("size"), F.substring_index("head", " ", k).alias("phrase")) for k in range(1, longest - 1)]
    none = F.struct(F.lit(0).alias("size"), F.lit(None).cast("string").alias("phrase"))
    itself = F.struct(F.lit(longest - 1).alias("size"), F.col("head").alias("phrase"))
    levels = F.when(F.col("n") >= least, F.array(none, *prefixes, itself)).otherwise(F.array(none, *prefixes))
    summed = heads.select("lang", "n", F.inline(levels)).groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).select("lang", "phrase", "size", "n")
    words = F.length("phrase") - F.length(F.replace("phrase", F.lit(" "), F.lit(""))) + 1
    return _spell_out(whole.unionByName(summed.where(F.when(F.col("n") >= least, F.col("size") == words).otherwise(False) | (F.col("size") == 0))), coded)


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, covered: int = COVERED, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each ``lang`` (null: ``und``) by the score of their weakest cut.

    A cut divides a phrase that occurs ``a`` times into parts that occur ``l`` and ``r``
    times; its score is a * a / (l * r) in millionths, rounded down. Phrases of which a
    longer one covers ``covered`` percent are left out. Ties go to the more frequent phrase,
    then to the first by its bytes. ``n`` counts all words of the language. Null texts count
    as empty; rows that repeat count each time.
    """
    scratch = Scratch(docs.sparkSession, "phrases")
    found = scratch.keep(frequencies(docs, scratch, longest, least))
    phrases = found.where("size > 0").drop("size")
    several = found.where("size > 1").withColumnRenamed("n", "a")
    cuts = several.withColumn("k", F.explode(F.expr("sequence(1, size - 1)"))).select(
        "lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("head"), F.expr("substring_index(phrase, ' ', k - size)").alias("tail"))
    cuts = cuts.join(phrases.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"]).join(
        phrases.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"])
    a, l, r = (F.col(c).cast("decimal(16,0)") for c in "alr")
    cuts = cuts.withColumn("score", F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * a * a, l * r))
    scored = cuts.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = F.expr("flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1), s -> array_join(slice(split(phrase, ' '), s, m), ' '))))")
    holders = several.where("size > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    scored = scored.join(holders, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    top = scored.withColumn("rank", rank.cast("long")).where(F.col("rank") <= best)
    return top.join(found.where("size = 0").select("lang", "n"), "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases of two and three words in all ``documents``, the 2,000 best of each language."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
