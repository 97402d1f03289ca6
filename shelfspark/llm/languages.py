"""Language identification by rank-order profiles of character n-grams.

A language's profile is its most frequent n-grams of one to three letters, in order. A
text is compared by the ranks of its own most frequent n-grams: the out-of-place distance
adds up how far each one's rank is from its rank in the profile, or the longest distance
if the profile lacks it. The language with the smallest distance wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.llm.texts import slices

PROFILE = 400
UNDETERMINED = "und"
#: Which code points are letters, up to the last planes that hold any.
_LETTERS = np.fromiter((chr(c).isalpha() for c in range(0x40000)), bool, 0x40000)


def grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text's words as numbers, and how often each occurs; both ends of a word count as a letter."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _LETTERS[np.minimum(codes, len(_LETTERS) - 1)]
    if not letter.any():
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    codes = np.where(letter, codes, np.uint32(0)).astype(np.uint64)
    codes = np.concatenate([[np.uint64(0)], codes[letter | np.append(letter[1:], False)], [np.uint64(0)]])
    two = codes[:-1] << np.uint64(21) | codes[1:]
    three = two[:-1] << np.uint64(21) | codes[2:]
    middle = codes[1:-1] > 0  # three letters around a word's end say little
    found = np.concatenate([codes[codes > 0], two[two > 0] | np.uint64(1 << 63), three[middle]])
    return np.unique(found, return_counts=True)


def ranked(found: np.ndarray, count: np.ndarray, most: int = PROFILE) -> np.ndarray:
    """The most frequent n-grams first; equal counts in the order of the n-grams."""
    if len(found) > 4 * most:
        enough = np.partition(count, len(count) - most)[len(count) - most]
        found, count = found[count >= enough], count[count >= enough]
    return found[np.argsort(-count, kind="stable")[:most]]


def profiles(docs: DataFrame, most: int = PROFILE) -> dict[str, np.ndarray]:
    """The profile of every ``lang``, counted over all rows of ``docs``; null texts and languages don't count.

    Tasks count the n-grams of many texts at once, Spark adds the counts up, and the
    driver gets ``most`` n-grams of each language.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                rows = batch.filter(pc.equal(batch.column("lang"), lang))
                for part in slices(rows):
                    found, count = grams("\n".join(x or "" for x in part.column("text").to_pylist()))
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(count)],
                                                     names=["lang", "gram", "n"])

    counted = docs.where("lang is not null and text is not null").select("lang", "text").mapInArrow(work, "lang string, gram long, n long")
    total = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = total.withColumn("place", place).where(F.col("place") <= most).collect()
    out: dict[str, list[tuple[int, int]]] = {}
    for r in top:
        out.setdefault(r["lang"], []).append((r["place"], r["gram"]))
    return {lang: np.array([g for _, g in sorted(rows)], np.int64).view(np.uint64) for lang, rows in out.items()}


def identify(docs: DataFrame, known: dict[str, np.ndarray], most: int = PROFILE) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row.

    The score is the winner's share of the languages' closeness. A text that is null or
    has no letter is ``und`` with score 0, as is every text if no profile is known.
    Equal distances go to the language that comes first in the alphabet.
    """
    langs = sorted(known)
    every = np.unique(np.concatenate([known[x] for x in langs])) if langs else np.zeros(0, np.uint64)
    place = np.full((len(langs), len(every) + 1), -1, np.int64)  # the last column: n-grams of no profile
    for k, lang in enumerate(langs):
        place[k, np.searchsorted(every, known[lang])] = np.arange(len(known[lang]))

    def one(text: str | None) -> tuple[str, float]:
        own = ranked(*grams(text or ""), most)
        if not len(own) or not langs:
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(every, own), len(every) - 1)
        there = place[:, np.where(every[at] == own, at, len(every))]
        away = np.where(there < 0, most, np.abs(there - np.arange(len(own)))).sum(axis=1)
        close = np.exp(-12 * (away - away.min()) / (most * len(own)))
        return langs[int(away.argmin())], float(1 / close.sum())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = [one(x) for x in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([x for x, _ in found], pa.string()),
                                                  pa.array([x for _, x in found], pa.float64())], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, "doc_id long, lang_pred string, score double")


def held_out(remainder: int, of: int, key: str = "doc_id") -> Column:
    """Whether a row is kept from training: by the checksum of its key as text. A null key is not held out."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % of == remainder, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, from profiles of the languages that ``documents`` names.

    A quarter of the documents, marked ``held_out``, is not learned from.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    known = profiles(docs.where(~held_out(2, 4)))
    return identify(docs, known).select("doc_id", held_out(2, 4).alias("held_out"), "lang_pred", "score")
