"""Approximate summaries, sampling and learned ratings, checked against exact Python answers."""

from __future__ import annotations

import collections
import math

import duckdb

from pyspark.sql import functions as F

from shelfspark.plans import sketches


def _reviews_with_group(folder):
    return duckdb.sql(
        f"SELECT p.group_name, r.customer_id, r.votes FROM '{folder}/reviews.parquet' r "
        f"JOIN '{folder}/products.parquet' p ON p.asin = r.product_asin").fetchall()


def test_distinct_reviewers_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = collections.defaultdict(set)
    for g, c, _ in _reviews_with_group(folder):
        exact[g].add(c)
    got = {r["group_name"]: r["est_customers"] for r in sketches.approx_distinct_reviewers_per_group(spark, folder).collect()}
    assert set(got) == set(exact)
    for g, cs in exact.items():
        assert abs(got[g] - len(cs)) <= 0.05 * len(cs)


def test_votes_quantiles_rank_error(spark, data_root):
    folder = f"{data_root}/sf0.01"
    votes = collections.defaultdict(list)
    for g, _, v in _reviews_with_group(folder):
        votes[g].append(v)
    for row in sketches.approx_votes_quantiles_per_group(spark, folder).collect():
        vs = votes[row["group_name"]]
        n = len(vs)
        assert row["n_reviews"] == n
        for q, v in ((0.5, row["q50"]), (0.9, row["q90"]), (0.99, row["q99"])):
            assert v in vs
            assert sum(x < v for x in vs) <= q * n + 0.01 * n
            assert sum(x <= v for x in vs) >= q * n - 0.01 * n


def test_heavy_reviewers(spark, data_root):
    folder = f"{data_root}/sf0.01"
    counts = collections.Counter((g, c) for g, c, _ in _reviews_with_group(folder))
    totals = collections.Counter(g for g, _, _ in _reviews_with_group(folder))
    got = {(r["group_name"], r["customer_id"]): r for r in sketches.approx_top_reviewers_per_group(spark, folder).collect()}
    for (g, c), n in counts.items():
        if n >= 0.01 * totals[g]:
            assert (g, c) in got
        if n < 0.005 * totals[g]:
            assert (g, c) not in got
    for (g, c), r in got.items():
        assert abs(r["est_count"] - counts[(g, c)]) <= 0.005 * totals[g]


def test_heavy_reviewers_among_more_customers_than_counters(spark, data_root, scratch):
    """Made-up reviewers: twenty with 1.2% of all reviews each, ten with 0.4%, and 72,000 with one review."""
    read = spark.read.parquet(f"{data_root}/sf0.001/reviews.parquet")
    spark.read.parquet(f"{data_root}/sf0.001/products.parquet").write.parquet(f"{scratch}/products.parquet")
    asin = read.first()["product_asin"]
    who = F.when(F.col("id") < 24_000, F.concat(F.lit("heavy"), F.col("id") % 20)).when(
        F.col("id") < 28_000, F.concat(F.lit("medium"), F.col("id") % 10)).otherwise(F.concat(F.lit("c"), F.col("id")))
    made = {"product_asin": F.lit(asin), "customer_id": who}
    rows = spark.range(0, 100_000, 1, 16).orderBy(F.xxhash64("id"))
    rows.select(*[made.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name) for f in read.schema]).write.parquet(f"{scratch}/reviews.parquet")
    got = {r["customer_id"]: r for r in sketches.approx_top_reviewers_per_group(spark, scratch).collect()}
    assert set(got) == {f"heavy{k}" for k in range(20)}
    assert all(abs(r["est_count"] - 1200) <= 250 and r["n_reviews"] == 100_000 for r in got.values())


def test_sample_is_reproducible_and_within_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    f = 0.05
    a = sketches.sample_reviews_per_group(spark, folder, fraction=f, seed=7).collect()
    b = sketches.sample_reviews_per_group(spark, folder, fraction=f, seed=7).collect()
    c = sketches.sample_reviews_per_group(spark, folder, fraction=f, seed=8).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
    assert sorted(map(tuple, a), key=str) != sorted(map(tuple, c), key=str)
    totals = collections.Counter(g for g, _, _ in _reviews_with_group(folder))
    kept = collections.Counter(r["group_name"] for r in a)
    for g, n in totals.items():
        assert abs(kept[g] - f * n) <= 4 * math.sqrt(n * f * (1 - f)) + 1
