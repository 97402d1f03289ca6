"""What goes along with good sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators.scan import running_aggregates
from shelfspark.sources.catalog import read_table

#: Means are compared by so many parts of one; this tells any two apart up to 30 million reviews of a product.
PARTS = 10**15


def _with_place(rows: DataFrame, key: str, bucket_size: int) -> DataFrame:
    """Replace ``key`` by twice the distance of its place in the ``market`` from the middle place.

    Equal keys share the mean of their places. Doubled, distances are whole numbers that sum up to zero.
    """
    values = rows.groupBy("market", key).agg(F.count(F.lit(1)).alias("n"))
    placed = running_aggregates(values, ["market"], key, maxes={}, sums={"before": F.col("n")}, bucket_size=bucket_size, inclusive=False)
    total = values.groupBy("market").agg(F.sum("n").alias("total"))
    placed = placed.join(total, "market").select("market", key, (2 * F.col("before") + F.col("n") - F.col("total")).cast("decimal(12,0)").alias("place"))
    return rows.join(placed, ["market", key]).drop(key).withColumnRenamed("place", key)


def _correlation(x: str, y: str) -> Column:
    """Pearson correlation within a group of two columns that each sum up to zero; null if either is constant."""
    xx, yy, xy = (F.sum(F.col(a) * F.col(b)).cast("double") for a, b in ((x, x), (y, y), (x, y)))
    return F.round(F.when((xx > 0) & (yy > 0), xy / (F.sqrt(xx) * F.sqrt(yy))), 6)


def sales_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product group, how a product's place by sales goes along with its places by mean rating and by number of reviews.

    Places count from the best seller, the lowest rating and the fewest reviews, so a negative
    correlation means that better-rated or more often reviewed products sell better. Products
    without a sales rank or reviews don't count.
    """
    reviews = read_table(spark, data_dir, "reviews").groupBy(F.col("product_asin").alias("asin")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count("rating").alias("rated"), F.sum("rating").alias("sum"))
    mean = F.call_function("div", F.col("sum").cast("decimal(19,0)") * F.lit(PARTS).cast("decimal(16,0)"), F.col("rated").cast("decimal(19,0)"))
    products = read_table(spark, data_dir, "products").where("salesrank is not null").select(
        "asin", F.coalesce(F.concat(F.lit("="), "group_name"), F.lit("")).alias("market"),  # joins need a value for products without a group
        (F.col("salesrank") + F.when(F.col("salesrank") > 0, F.lit(0)).otherwise(F.lit(1 << 33))).alias("sales"))
    rows = products.join(reviews.select("asin", "reviews", mean.alias("rating")), "asin").drop("asin").checkpoint(eager=True)
    for key, bucket_size in (("sales", 1 << 18), ("rating", PARTS // 1000), ("reviews", 1 << 18)):
        rows = _with_place(rows, key, bucket_size)
    return rows.groupBy("market").agg(
        F.count(F.lit(1)).alias("n_products"), _correlation("sales", "rating").alias("rating_correlation"),
        _correlation("sales", "reviews").alias("reviews_correlation")).select(
        F.when(F.col("market") != "", F.expr("substring(market, 2)")).alias("group_name"), "n_products", "rating_correlation", "reviews_correlation")


SALES_RATING_CORRELATION_SQL = """
WITH r AS (SELECT product_asin, avg(rating) AS mean, count(*) AS n FROM reviews GROUP BY 1),
p AS (SELECT group_name, salesrank <= 0 AS low, salesrank, mean, n FROM products JOIN r ON asin = product_asin WHERE salesrank IS NOT NULL),
places AS (
    SELECT group_name,
           rank() OVER (PARTITION BY group_name ORDER BY low, salesrank) + (count(*) OVER (PARTITION BY group_name, low, salesrank) - 1) / 2 AS s,
           rank() OVER (PARTITION BY group_name ORDER BY mean) + (count(*) OVER (PARTITION BY group_name, mean) - 1) / 2 AS m,
           rank() OVER (PARTITION BY group_name ORDER BY n) + (count(*) OVER (PARTITION BY group_name, n) - 1) / 2 AS c
    FROM p)
SELECT group_name, count(*) AS n_products,
       CASE WHEN min(s) < max(s) AND min(m) < max(m) THEN round(corr(s, m), 6) END AS rating_correlation,
       CASE WHEN min(s) < max(s) AND min(c) < max(c) THEN round(corr(s, c), 6) END AS reviews_correlation
FROM places GROUP BY 1
"""
