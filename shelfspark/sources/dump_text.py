"""Dump text files as a table of numbered lines.

Spark cuts large text files into splits that are read in parallel, so no task
knows how many lines stand before its own. Lines are therefore written once with
their place in their split; the splits' line counts, one small row each, then
give every split its first line number. Compressed files are one split each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.session import work_dir
from shelfspark.sources import attempts


def read_dump_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files at ``path`` (a file, folder or pattern), with the columns of a dump-lines table.

    ``line_id`` counts from 0 over all files in the order of their paths, and
    ``line_no`` from 1 within a file. Lines end at a line feed; a carriage return
    before it stays, as record extraction expects. ``file_name`` is the file's path,
    so that equal names in two folders stay apart.
    """
    staged = attempts.fresh(f"{work_dir(spark)}/dump-text")
    spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line")).write.parquet(staged)
    lines = spark.read.parquet(staged)
    # A split is read by one task from its first line to its last, so places within it have no gaps.
    splits = lines.groupBy("file_name", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy("file_name", "block").rowsBetween(Window.unboundedPreceding, -1)
    in_file = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file_name", "block", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                           F.coalesce(F.sum("n").over(in_file), F.lit(0)).alias("before_in_file"))
    at = F.col("place") - F.col("first")
    return lines.join(splits, ["file_name", "block"]).select(
        (F.col("before") + at).alias("line_id"), "file_name", (F.col("before_in_file") + at + 1).alias("line_no"), "line")
