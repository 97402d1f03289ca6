"""Approximate summaries and reproducible samples of reviews per product group.

These answer "roughly how many" questions with bounded memory per task:
HyperLogLog++ for distinct reviewers, a quantile sketch for votes, and
a frequent-items sketch for heavy reviewers. Sampling is decided per row
from a hash of the row and a seed, so it is reproducible whatever the
partitioning of the input.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.plans.dashboard import REVIEW_COLUMNS, reviews_with_group


def approx_distinct_reviewers_per_group(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct reviewers per product group (HyperLogLog++, relative std. dev. ``rsd``)."""
    rv = reviews_with_group(spark, data_dir)
    return rv.groupBy("group_name").agg(
        F.approx_count_distinct("customer_id", rsd=rsd).cast("double").alias("est_customers"))


def approx_votes_quantiles_per_group(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of votes per group; rank error at most n/accuracy."""
    rv = reviews_with_group(spark, data_dir)
    g = rv.groupBy("group_name").agg(
        F.percentile_approx("votes", [0.5, 0.9, 0.99], accuracy).alias("q"),
        F.count(F.lit(1)).alias("n_reviews"))
    return g.select("group_name", F.col("q")[0].cast("int").alias("q50"), F.col("q")[1].cast("int").alias("q90"),
                    F.col("q")[2].cast("int").alias("q99"), "n_reviews")


def approx_top_reviewers_per_group(spark: SparkSession, data_dir: str, support: float = 0.01) -> DataFrame:
    """Reviewers holding at least ``support`` of their group's reviews, found with a fixed number of counters.

    Each task keeps one frequent-items sketch per group, and sketches are merged, so neither
    memory nor shuffle grows with the number of customers. A count is too high by at most a quarter
    of ``support`` times the group's reviews: no heavy reviewer is missed, and none is
    returned who holds less than three quarters of ``support``.
    """
    # A sketch of m counters is off by at most 3.5 * 0.75 / m of all rows.
    counters = math.ceil(3.5 * 0.75 * 4 / support)
    most = math.ceil(2 / support)
    rv = reviews_with_group(spark, data_dir)
    heavy = rv.groupBy("group_name").agg(
        F.expr(f"approx_top_k(customer_id, {most}, {counters})").alias("top"), F.count(F.lit(1)).alias("n_reviews"))
    heavy = heavy.select("group_name", "n_reviews", F.inline("top"))
    return heavy.where(F.col("count") >= F.lit(support) * F.col("n_reviews")).select(
        "group_name", F.col("item").alias("customer_id"), F.col("count").cast("double").alias("est_count"), "n_reviews")


def sample_reviews_per_group(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each review kept independently with probability ``fraction``, reproducibly for a seed.

    The decision is a hash of the review's columns and the seed mapped to
    [0, 1), so it does not depend on how the input is split into tasks; the
    expected share is the same in every group.
    """
    rv = reviews_with_group(spark, data_dir)
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in REVIEW_COLUMNS])
    u = F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52)
    return rv.where(u < F.lit(fraction)).select("group_name", *REVIEW_COLUMNS)
