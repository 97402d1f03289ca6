"""Turns raw documents into packed training sequences, one written step after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfspark.llm import jaccard, mixing, packing, passages, quality
from shelfspark.llm.scratch import Scratch


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the ``labels`` table, rejects."""
    return quality.good_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return jaccard.without_near_copies(docs)


def cut_shared_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out passages that an earlier document holds."""
    return passages.without_shared_passages(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give each piece of a document its place in a sequence of at most 2048 tokens."""
    return packing.packed(docs)


STAGES = [
    ("quality", keep_good),
    ("near copies", drop_near_copies),
    ("shared passages", cut_shared_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each stage's result is written and read again, so a failure repeats one stage."""
    scratch = Scratch(spark, "pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, data_dir))
    return docs
