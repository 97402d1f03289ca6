"""How products change over time: catalog entries from crawl to crawl, bestseller lists, and ratings.

Crawls arrive after the stored catalog was taken. A product's state after a crawl is its last
record in it; a crawl without the product leaves its state as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.operators.topk import top_k_per_group
from shelfspark.plans.dashboard import top_sellers_order
from shelfspark.schema import CRAWL_LINES
from shelfspark.sources.catalog import read_table, table_path
from shelfspark.sources.dump import Dump, crawl_date, read_crawl_lines


def _entry() -> Column:
    return F.struct("id", "title", "salesrank", "group_name")


def _states(spark: SparkSession, data_dir: str, stored: DataFrame) -> DataFrame:
    """``asin``, ``seen`` (crawl date; null for the stored row) and ``entry`` of each product's states."""
    crawled = Dump(read_crawl_lines(spark, table_path(data_dir, CRAWL_LINES))).entries.where("asin is not null")
    crawled = crawled.groupBy("asin", crawl_date().alias("seen")).agg(F.max_by(_entry(), "record_pos").alias("entry"))
    return stored.select("asin", F.lit(None).cast("date").alias("seen"), _entry().alias("entry")).unionByName(crawled)


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each product's catalog entry, with the dates from and until which it held.

    A version lasts as long as crawls repeat the same four values; a return to earlier
    values is a new version. The stored row comes first, with no date, if it has an id.
    """
    states = _states(spark, data_dir, read_table(spark, data_dir, "products").where("id is not null"))
    in_order = Window.partitionBy("asin").orderBy(F.asc_nulls_first("seen"))
    before = F.lag("entry").over(in_order)
    changed = states.select("*", (F.row_number().over(in_order) == 1).alias("first"), before.eqNullSafe(F.col("entry")).alias("same")).where("first or not same")
    return changed.select("asin", F.row_number().over(in_order).alias("version_no"), F.col("seen").alias("valid_from"),
                          F.lead("seen").over(in_order).alias("valid_to"), "entry.*")


def top_seller_changes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each group's ``k`` best sellers after every crawl, beside their places before it, and those that left the list."""
    crawls = spark.read.schema("crawl_date date").parquet(table_path(data_dir, CRAWL_LINES)).distinct()
    crawls = crawls.select("crawl_date", F.row_number().over(Window.orderBy("crawl_date")).alias("crawl"))  # one row for each crawl
    in_order = Window.partitionBy("asin").orderBy("since")
    states = _states(spark, data_dir, read_table(spark, data_dir, "products")).join(crawls.withColumnRenamed("crawl_date", "seen"), "seen", "left")
    states = states.select("asin", "entry.*", F.coalesce("crawl", F.lit(0)).alias("since"))
    last = crawls.agg(F.coalesce(F.max("crawl"), F.lit(0))).scalar()
    states = states.withColumn("until", F.coalesce(F.lead("since").over(in_order) - 1, last))
    ranked = states.where("salesrank is not null").withColumn("crawl", F.explode(F.sequence("since", "until")))
    lists = top_k_per_group(ranked, ["crawl", "group_name"], top_sellers_order(), k).select("crawl", "group_name", "asin", "group_rank")
    both = lists.withColumn("previous_rank", F.lit(None).cast("long")).unionByName(lists.select(
        (F.col("crawl") + 1).alias("crawl"), "group_name", "asin", F.lit(None).cast("long").alias("group_rank"), F.col("group_rank").alias("previous_rank")))
    moves = both.groupBy("crawl", "group_name", "asin").agg(F.max("group_rank").alias("group_rank"), F.max("previous_rank").alias("previous_rank"))
    now = states.select("asin", "title", "salesrank", "since", "until")
    return moves.join(crawls, "crawl").join(now, "asin").where(F.col("crawl").between(F.col("since"), F.col("until"))).select(
        "crawl_date", "group_name", "asin", "title", "salesrank", "group_rank", "previous_rank")


def rating_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day from which each product's ratings differ most from those before it.

    That is the split into two spans whose ratings lie closest to their own means; the
    earliest day wins a tie. Products rated on one day only, or alike on all, have none.

    Reviews are summed up by day first, so that a product has no more rows than days. With n
    and m reviews on the two sides that sum up to s and t, the best split has the greatest
    (s*m - t*n)^2 / (n*m). The fraction is compared exactly: by its whole part, then by two
    times 18 decimal places, which tell any two such fractions apart up to a billion reviews of a product.
    """
    days = read_table(spark, data_dir, "reviews").groupBy("product_asin", "review_date").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    before = Window.partitionBy("product_asin").orderBy("review_date").rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.partitionBy("product_asin").orderBy("review_date").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    splits = days.select("product_asin", "review_date", F.sum("n").over(before).alias("n"), F.sum("s").over(before).alias("s"),
                         F.sum("n").over(rest).alias("m"), F.sum("s").over(rest).alias("t")).where("n is not null")
    splits = splits.withColumn("gap", F.expr("cast(s * m - t * n as decimal(19,0))")).where("gap <> 0")
    splits = splits.withColumn("top", F.expr("gap * gap")).withColumn("by", F.expr("cast(n as decimal(10,0)) * cast(m as decimal(10,0))"))
    places = F.lit(10**18).cast("decimal(19,0)")
    for k in range(3):
        splits = splits.withColumn(f"key{k}", F.call_function("div", F.col("top"), F.col("by"))).withColumn("top", ((F.col("top") % F.col("by")).cast("decimal(19,0)") * places).cast("decimal(38,0)"))
    best = splits.groupBy("product_asin").agg(F.max(F.struct("key0", "key1", "key2", (-F.unix_date("review_date")).alias("day"), "review_date", "n", "s", "m", "t")).alias("b"))
    return best.select("product_asin", F.col("b.review_date").alias("turn_date"), F.col("b.n").alias("n_before"), F.col("b.m").alias("n_after"),
                       (F.col("b.s") / F.col("b.n")).alias("avg_before"), (F.col("b.t") / F.col("b.m")).alias("avg_after"))
