"""The catalog dashboard: one product lookup and seven analytical questions.

Each query takes the catalog folder (one Parquet table per name) and returns a
lazy DataFrame. Single-product queries filter on the product code, which
Spark pushes into the Parquet scan. Ranked answers carry explicit tie-breaks,
so the same catalog always gives the same rows.

Beside each query is reference SQL for DuckDB over the same tables, used by
the tests as an independent statement of the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.operators.topk import top_k, top_k_per_group
from shelfspark.sources.catalog import read_table

# The product shown by the dashboard when none is given: the best-selling
# product of the sample catalog, which also holds the most reviews.
DEFAULT_ASIN = "0007654321"

REVIEW_COLUMNS = ["product_asin", "review_date", "customer_id", "review_no", "rating", "votes", "helpful"]


def _qualifying(reviews: DataFrame, rating_above: int, helpful_above: int) -> DataFrame:
    """Helpful, positive reviews: the ones the top-rated rankings average."""
    return reviews.where((F.col("rating") > rating_above) & (F.col("helpful") > helpful_above))


def product_details(spark: SparkSession, data_dir: str, asin: str = DEFAULT_ASIN) -> DataFrame:
    """The products row of one product code (exact match); no rows when unknown."""
    return read_table(spark, data_dir, "products").where(F.col("asin") == F.lit(asin))


PRODUCT_DETAILS_SQL = f"SELECT * FROM products WHERE asin = '{DEFAULT_ASIN}'"


def _helpful_order(rating_desc: bool) -> list:
    rating = F.col("rating").desc_nulls_last() if rating_desc else F.col("rating").asc_nulls_last()
    return [F.col("helpful").desc_nulls_last(), rating, F.col("review_no").asc_nulls_last(),
            F.col("review_date").asc_nulls_last(), F.col("customer_id").asc_nulls_last()]


def most_helpful_reviews(spark: SparkSession, data_dir: str, asin: str = DEFAULT_ASIN, k: int = 5) -> DataFrame:
    """A product's k most helpful reviews favouring high ratings, and k favouring low ones.

    Both lists sort by ``helpful`` first; the rating only breaks ties. A review
    can be in both lists and then appears once per side.
    """
    rv = read_table(spark, data_dir, "reviews").where(F.col("product_asin") == F.lit(asin))
    sides = []
    for side, desc in (("highest", True), ("lowest", False)):
        sides.append(top_k(rv, _helpful_order(desc), k).select(F.lit(side).alias("side"), *REVIEW_COLUMNS))
    return sides[0].unionByName(sides[1])


MOST_HELPFUL_REVIEWS_SQL = f"""
(SELECT 'highest' AS side, * FROM reviews WHERE product_asin = '{DEFAULT_ASIN}'
 ORDER BY helpful DESC, rating DESC, review_no, review_date, customer_id LIMIT 5)
UNION ALL
(SELECT 'lowest' AS side, * FROM reviews WHERE product_asin = '{DEFAULT_ASIN}'
 ORDER BY helpful DESC, rating ASC, review_no, review_date, customer_id LIMIT 5)
"""


def better_selling_similar(spark: SparkSession, data_dir: str, asin: str = DEFAULT_ASIN) -> DataFrame:
    """Products that ``asin`` links to as similar and that sell strictly better (smaller rank).

    NULL ranks on either side drop out; ranks of zero or below count as better.
    """
    products = read_table(spark, data_dir, "products")
    links = read_table(spark, data_dir, "similar_products").where(F.col("product_asin") == F.lit(asin))
    source = products.where(F.col("asin") == F.lit(asin)).select(
        F.col("asin").alias("product_asin"), F.col("salesrank").alias("source_rank"))
    ranked = links.join(source, "product_asin")
    return products.join(
        ranked, (products["asin"] == ranked["similar_asin"]) & (products["salesrank"] < ranked["source_rank"]),
        "left_semi")


BETTER_SELLING_SIMILAR_SQL = f"""
SELECT t.* FROM products t WHERE EXISTS (
  SELECT 1 FROM similar_products l JOIN products s ON s.asin = l.product_asin
  WHERE l.product_asin = '{DEFAULT_ASIN}' AND l.similar_asin = t.asin AND t.salesrank < s.salesrank)
"""


def daily_rating_trend(spark: SparkSession, data_dir: str, asin: str = DEFAULT_ASIN) -> DataFrame:
    """Mean rating of one product's reviews per day that has reviews, by date."""
    rv = read_table(spark, data_dir, "reviews").where(F.col("product_asin") == F.lit(asin))
    return rv.groupBy("review_date").agg(F.avg("rating").alias("avg_rating")).orderBy("review_date")


DAILY_RATING_TREND_SQL = f"""
SELECT review_date, avg(rating)::DOUBLE AS avg_rating FROM reviews
WHERE product_asin = '{DEFAULT_ASIN}' GROUP BY review_date ORDER BY review_date
"""


def top_sellers_order() -> list:
    """Positive ranks ascending, then ranks of zero or below ascending, ties by code."""
    return [F.when(F.col("salesrank") > 0, 0).otherwise(1), F.col("salesrank"), F.col("asin").asc_nulls_last()]


def top_sellers_per_group(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k best sellers per group: positive ranks ascending, then ranks <= 0, ties by code."""
    p = read_table(spark, data_dir, "products").where(F.col("salesrank").isNotNull())
    return top_k_per_group(p, ["group_name"], top_sellers_order(), k).select(
        "asin", "title", "group_name", "salesrank", "group_rank")


TOP_SELLERS_PER_GROUP_SQL = """
SELECT asin, title, group_name, salesrank, group_rank FROM (
  SELECT *, row_number() OVER (PARTITION BY group_name ORDER BY
      CASE WHEN salesrank > 0 THEN 0 ELSE 1 END, salesrank, asin NULLS LAST) AS group_rank
  FROM products WHERE salesrank IS NOT NULL) t
WHERE group_rank <= 10
"""


def top_rated_products(spark: SparkSession, data_dir: str, k: int = 10, rating_above: int = 3,
                       helpful_above: int = 0) -> DataFrame:
    """The k products with the highest mean rating over helpful positive reviews."""
    rv = _qualifying(read_table(spark, data_dir, "reviews"), rating_above, helpful_above)
    per_product = rv.groupBy("product_asin").agg(F.avg("rating").alias("avg_rating"))
    products = read_table(spark, data_dir, "products").select("asin", "title", "group_name")
    joined = products.join(per_product, products["asin"] == per_product["product_asin"]).drop("product_asin")
    return top_k(joined, [F.col("avg_rating").desc(), F.col("asin").asc_nulls_last()], k).select(
        "asin", "title", "group_name", "avg_rating")


TOP_RATED_PRODUCTS_SQL = """
SELECT p.asin, p.title, p.group_name, r.avg_rating FROM products p JOIN (
  SELECT product_asin, avg(rating)::DOUBLE AS avg_rating FROM reviews
  WHERE rating > 3 AND helpful > 0 GROUP BY product_asin) r ON p.asin = r.product_asin
ORDER BY r.avg_rating DESC, p.asin LIMIT 10
"""


def _category_pairs(spark: SparkSession, data_dir: str, rating_above: int, helpful_above: int) -> DataFrame:
    """Per category name: pairs of (qualifying review, path node) and their rating sum.

    Reviews are reduced to a sum and count per product before meeting the
    path nodes, so the hot product contributes one row per node instead of
    one per review and node. The totals are the same.
    """
    rv = _qualifying(read_table(spark, data_dir, "reviews"), rating_above, helpful_above)
    per_product = rv.groupBy("product_asin").agg(
        F.sum("rating").alias("s"), F.count(F.lit(1)).alias("c"))
    nodes = read_table(spark, data_dir, "path_nodes").select("product_asin", "category_id")
    cats = read_table(spark, data_dir, "categories").select(F.col("id").alias("category_id"), "name")
    pairs = per_product.join(nodes, "product_asin").join(cats, "category_id")
    return pairs.groupBy("name").agg(F.sum("c").alias("n_pairs"), F.sum("s").alias("rating_sum"))


def top_rated_categories(spark: SparkSession, data_dir: str, k: int = 5, rating_above: int = 3,
                         helpful_above: int = 0) -> DataFrame:
    """The k category names with the highest mean over helpful positive reviews.

    Groups by name, so ids sharing a name merge and NULL names form a group. A
    review counts once per occurrence of the name in its product's paths.
    """
    g = _category_pairs(spark, data_dir, rating_above, helpful_above).select(
        "name", (F.col("rating_sum") / F.col("n_pairs")).alias("avg_rating"))
    return top_k(g, [F.col("avg_rating").desc(), F.col("name").asc_nulls_last()], k)


TOP_RATED_CATEGORIES_SQL = """
SELECT c.name, avg(r.rating)::DOUBLE AS avg_rating
FROM reviews r JOIN path_nodes n ON n.product_asin = r.product_asin
JOIN categories c ON c.id = n.category_id
WHERE r.rating > 3 AND r.helpful > 0
GROUP BY c.name ORDER BY avg_rating DESC, c.name NULLS LAST LIMIT 5
"""


def reviews_with_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews joined to their product's group (NULL group kept as a value).

    The best-selling product holds about a tenth of the reviews; adaptive
    execution splits its partition of the join.
    """
    rv = read_table(spark, data_dir, "reviews")
    p = read_table(spark, data_dir, "products").select(F.col("asin").alias("product_asin"), "group_name")
    return rv.join(p, "product_asin")


def top_reviewers_per_group(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k customers with the most review rows in each product group."""
    counts = reviews_with_group(spark, data_dir).groupBy("customer_id", "group_name").agg(
        F.count(F.lit(1)).alias("review_count"))
    order = [F.col("review_count").desc(), F.col("customer_id").asc_nulls_last()]
    return top_k_per_group(counts, ["group_name"], order, k).select(
        "customer_id", "group_name", "review_count", "group_rank")


TOP_REVIEWERS_PER_GROUP_SQL = """
SELECT customer_id, group_name, review_count, group_rank FROM (
  SELECT *, row_number() OVER (PARTITION BY group_name ORDER BY review_count DESC, customer_id NULLS LAST)
      AS group_rank
  FROM (SELECT r.customer_id, p.group_name, count(*) AS review_count
        FROM reviews r JOIN products p ON p.asin = r.product_asin GROUP BY 1, 2) c) t
WHERE group_rank <= 10
"""


# --------------------------------------------------------------- unlimited forms


def most_helpful_reviews_all(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The two most-helpful lists of every product; ``pos`` is the place within a side."""
    rv = read_table(spark, data_dir, "reviews")
    sides = []
    for side, desc in (("highest", True), ("lowest", False)):
        ranked = top_k_per_group(rv, ["product_asin"], _helpful_order(desc), k, rank_col="pos")
        sides.append(ranked.select(F.lit(side).alias("side"), F.col("pos").cast("int").alias("pos"), *REVIEW_COLUMNS))
    return sides[0].unionByName(sides[1])


MOST_HELPFUL_REVIEWS_ALL_SQL = """
SELECT side, pos::INT AS pos, product_asin, review_date, customer_id, review_no, rating, votes, helpful FROM (
  SELECT 'highest' AS side, row_number() OVER (PARTITION BY product_asin ORDER BY helpful DESC, rating DESC,
         review_no, review_date, customer_id) AS pos, * FROM reviews
  UNION ALL
  SELECT 'lowest' AS side, row_number() OVER (PARTITION BY product_asin ORDER BY helpful DESC, rating ASC,
         review_no, review_date, customer_id) AS pos, * FROM reviews) t
WHERE pos <= 5
"""


def better_selling_similar_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every similar link whose target sells strictly better than its source."""
    links = read_table(spark, data_dir, "similar_products")
    p = read_table(spark, data_dir, "products")
    src = p.select(F.col("asin").alias("product_asin"), F.col("salesrank").alias("source_rank")).where(
        F.col("source_rank").isNotNull())
    tgt = p.select(F.col("asin").alias("similar_asin"), F.col("salesrank").alias("target_rank"),
                   F.col("group_name").alias("target_group")).where(F.col("target_rank").isNotNull())
    return links.join(src, "product_asin").join(tgt, "similar_asin").where(
        F.col("target_rank") < F.col("source_rank")).select(
        "product_asin", "source_rank", "similar_asin", "target_rank", "target_group")


BETTER_SELLING_SIMILAR_ALL_SQL = """
SELECT l.product_asin, s.salesrank AS source_rank, l.similar_asin, t.salesrank AS target_rank,
       t.group_name AS target_group
FROM similar_products l JOIN products s ON s.asin = l.product_asin JOIN products t ON t.asin = l.similar_asin
WHERE t.salesrank < s.salesrank
"""


def daily_rating_trend_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count and mean rating per product per day with reviews."""
    return read_table(spark, data_dir, "reviews").groupBy("product_asin", "review_date").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("rating").alias("avg_rating"))


DAILY_RATING_TREND_ALL_SQL = """
SELECT product_asin, review_date, count(*) AS n_reviews, avg(rating)::DOUBLE AS avg_rating
FROM reviews GROUP BY 1, 2
"""


def product_rating_summary(spark: SparkSession, data_dir: str, rating_above: int = 3,
                           helpful_above: int = 0) -> DataFrame:
    """Per product row: review count, mean rating, qualifying count and mean, first and last day."""
    rv = read_table(spark, data_dir, "reviews")
    q = (F.col("rating") > rating_above) & (F.col("helpful") > helpful_above)
    per = rv.groupBy("product_asin").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg("rating").alias("avg_rating"),
        F.count(F.when(q, 1)).alias("n_qualifying"),
        F.avg(F.when(q, F.col("rating"))).alias("avg_qualifying"),
        F.min("review_date").alias("first_review"),
        F.max("review_date").alias("last_review"),
    )
    p = read_table(spark, data_dir, "products").select("asin", "group_name")
    j = p.join(per, p["asin"] == per["product_asin"], "left")
    return j.select(
        "asin", "group_name",
        F.coalesce("n_reviews", F.lit(0)).alias("n_reviews"), "avg_rating",
        F.coalesce("n_qualifying", F.lit(0)).alias("n_qualifying"), "avg_qualifying",
        "first_review", "last_review")


PRODUCT_RATING_SUMMARY_SQL = """
SELECT p.asin, p.group_name, coalesce(r.n_reviews, 0) AS n_reviews, r.avg_rating,
       coalesce(r.n_qualifying, 0) AS n_qualifying, r.avg_qualifying, r.first_review, r.last_review
FROM products p LEFT JOIN (
  SELECT product_asin, count(*) AS n_reviews, avg(rating)::DOUBLE AS avg_rating,
         count(*) FILTER (WHERE rating > 3 AND helpful > 0) AS n_qualifying,
         (avg(rating) FILTER (WHERE rating > 3 AND helpful > 0))::DOUBLE AS avg_qualifying,
         min(review_date) AS first_review, max(review_date) AS last_review
  FROM reviews GROUP BY product_asin) r ON r.product_asin = p.asin
"""


def category_rating_summary(spark: SparkSession, data_dir: str, rating_above: int = 3,
                            helpful_above: int = 0) -> DataFrame:
    """Every category name's pair count, rating sum and mean over helpful positive reviews."""
    g = _category_pairs(spark, data_dir, rating_above, helpful_above)
    return g.select("name", "n_pairs", "rating_sum", (F.col("rating_sum") / F.col("n_pairs")).alias("avg_rating"))


CATEGORY_RATING_SUMMARY_SQL = """
SELECT c.name, count(*) AS n_pairs, sum(r.rating)::BIGINT AS rating_sum, avg(r.rating)::DOUBLE AS avg_rating
FROM reviews r JOIN path_nodes n ON n.product_asin = r.product_asin
JOIN categories c ON c.id = n.category_id
WHERE r.rating > 3 AND r.helpful > 0 GROUP BY c.name
"""


def category_rating_by_id(spark: SparkSession, data_dir: str, rating_above: int = 3,
                          helpful_above: int = 0) -> DataFrame:
    """Per category id: member products with qualifying reviews, their review count and mean.

    A product is a member once however many of its paths or depths hold the id.
    """
    rv = _qualifying(read_table(spark, data_dir, "reviews"), rating_above, helpful_above)
    per_product = rv.groupBy("product_asin").agg(F.sum("rating").alias("s"), F.count(F.lit(1)).alias("c"))
    member = read_table(spark, data_dir, "path_nodes").select("product_asin", F.col("category_id").alias("id")).distinct()
    per_id = member.join(per_product, "product_asin").groupBy("id").agg(
        F.count(F.lit(1)).alias("n_products"), F.sum("c").alias("n_reviews"), F.sum("s").alias("s"))
    cats = read_table(spark, data_dir, "categories")
    return per_id.join(cats, "id", "left").select(
        "id", "name", "n_products", "n_reviews", (F.col("s") / F.col("n_reviews")).alias("avg_rating"))


CATEGORY_RATING_BY_ID_SQL = """
SELECT m.id, c.name, count(DISTINCT m.product_asin) AS n_products, count(*) AS n_reviews,
       avg(r.rating)::DOUBLE AS avg_rating
FROM (SELECT DISTINCT product_asin, category_id AS id FROM path_nodes) m
JOIN reviews r ON r.product_asin = m.product_asin AND r.rating > 3 AND r.helpful > 0
LEFT JOIN categories c ON c.id = m.id
GROUP BY m.id, c.name
"""


def group_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product group: products, reviewed products, reviews, distinct reviewers, mean rating."""
    rv = read_table(spark, data_dir, "reviews")
    p = read_table(spark, data_dir, "products").select("asin", "group_name")
    per_product = rv.groupBy("product_asin").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    by_group = p.join(per_product, p["asin"] == per_product["product_asin"], "left").groupBy("group_name").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.count("n").alias("n_reviewed"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_reviews"),
        (F.sum("s") / F.sum("n")).alias("avg_rating"),
    )
    customers = (rv.select("product_asin", "customer_id")
                 .join(p.withColumnRenamed("asin", "product_asin"), "product_asin")
                 .select("group_name", "customer_id").distinct()
                 .groupBy("group_name").agg(F.count("customer_id").alias("n_customers")))
    j = by_group.join(customers, by_group["group_name"].eqNullSafe(customers["group_name"]), "left")
    return j.select(by_group["group_name"], "n_products", "n_reviewed", "n_reviews",
                    F.coalesce(customers["n_customers"], F.lit(0)).alias("n_customers"), "avg_rating")


GROUP_REVIEW_SUMMARY_SQL = """
SELECT p.group_name, count(DISTINCT p.asin) AS n_products,
       count(DISTINCT CASE WHEN r.product_asin IS NOT NULL THEN p.asin END) AS n_reviewed,
       count(r.product_asin) AS n_reviews, count(DISTINCT r.customer_id) AS n_customers,
       avg(r.rating)::DOUBLE AS avg_rating
FROM products p LEFT JOIN reviews r ON r.product_asin = p.asin
GROUP BY p.group_name
"""


def reviewer_counts_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's review rows, distinct products and mean rating per product group.

    Reviews are reduced per customer and product before they meet their products,
    so the distinct product count is a plain count, and the best-selling product's
    reviewers are summed up in many tasks.
    """
    per_product = read_table(spark, data_dir, "reviews").where("product_asin is not null").groupBy("customer_id", "product_asin").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"), F.count("rating").alias("nr"))
    # A code that several rows of a group hold is one product, and its reviews count for each row.
    held = read_table(spark, data_dir, "products").groupBy(F.col("asin").alias("product_asin"), "group_name").agg(F.count(F.lit(1)).alias("rows"))
    return per_product.join(held, "product_asin").groupBy("customer_id", "group_name").agg(
        F.sum(F.col("n") * F.col("rows")).alias("review_count"),
        F.count(F.lit(1)).alias("n_products"),
        (F.sum(F.col("s") * F.col("rows")) / F.sum(F.col("nr") * F.col("rows"))).alias("avg_rating"))


REVIEWER_COUNTS_PER_GROUP_SQL = """
SELECT r.customer_id, p.group_name, count(*) AS review_count, count(DISTINCT r.product_asin) AS n_products,
       avg(r.rating)::DOUBLE AS avg_rating
FROM reviews r JOIN products p ON p.asin = r.product_asin GROUP BY 1, 2
"""


def top_reviewers_overall(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k customers with the most review rows in the whole catalog."""
    per_product = read_table(spark, data_dir, "reviews").groupBy("customer_id", "product_asin").agg(
        F.count(F.lit(1)).alias("n"))
    counts = per_product.groupBy("customer_id").agg(
        F.sum("n").alias("review_count"), F.count("product_asin").alias("n_products"))
    order = [F.col("review_count").desc(), F.col("customer_id").asc_nulls_last()]
    return top_k(counts, order, k, rank_col="rank").select("customer_id", "review_count", "n_products", "rank")


TOP_REVIEWERS_OVERALL_SQL = """
SELECT customer_id, review_count, n_products,
       row_number() OVER (ORDER BY review_count DESC, customer_id NULLS LAST) AS rank
FROM (SELECT customer_id, count(*) AS review_count, count(DISTINCT product_asin) AS n_products
      FROM reviews GROUP BY 1) t
ORDER BY review_count DESC, customer_id NULLS LAST LIMIT 10
"""


def monthly_rating_trend_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count and mean rating per product group per calendar month."""
    rv = reviews_with_group(spark, data_dir)
    return rv.groupBy("group_name", F.trunc("review_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("rating").alias("avg_rating"))


MONTHLY_RATING_TREND_PER_GROUP_SQL = """
SELECT p.group_name, date_trunc('month', r.review_date)::DATE AS month, count(*) AS n_reviews,
       avg(r.rating)::DOUBLE AS avg_rating
FROM reviews r JOIN products p ON p.asin = r.product_asin GROUP BY 1, 2
"""


def rating_distribution_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per rating value in each product group, with the value's share of the group."""
    counts = reviews_with_group(spark, data_dir).groupBy("group_name", "rating").agg(
        F.count(F.lit(1)).alias("n_reviews"))
    # One row per (group, rating) value: the per-group window runs over a few rows per group.
    total = F.sum("n_reviews").over(Window.partitionBy("group_name"))
    return counts.select("group_name", "rating", "n_reviews", (F.col("n_reviews") / total).alias("share"))


RATING_DISTRIBUTION_PER_GROUP_SQL = """
SELECT group_name, rating, n_reviews, n_reviews / sum(n_reviews) OVER (PARTITION BY group_name) AS share
FROM (SELECT p.group_name, r.rating, count(*) AS n_reviews
      FROM reviews r JOIN products p ON p.asin = r.product_asin GROUP BY 1, 2) t
"""


def helpfulness_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rating value: reviews, voted reviews, votes, helpful votes and the helpful ratio."""
    voted = F.col("votes") > 0
    g = read_table(spark, data_dir, "reviews").groupBy("rating").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count(F.when(voted, 1)).alias("n_voted"),
        F.sum(F.col("votes").cast("long")).alias("sum_votes"),
        F.sum(F.col("helpful").cast("long")).alias("sum_helpful"),
        F.sum(F.when(voted, F.col("helpful").cast("long"))).alias("vh"),
        F.sum(F.when(voted, F.col("votes").cast("long"))).alias("vv"),
    )
    return g.select("rating", "n_reviews", "n_voted", "sum_votes", "sum_helpful",
                    (F.col("vh") / F.nullif(F.col("vv"), F.lit(0))).alias("helpful_ratio"))


HELPFULNESS_BY_RATING_SQL = """
SELECT rating, count(*) AS n_reviews, count(*) FILTER (WHERE votes > 0) AS n_voted,
       sum(votes)::BIGINT AS sum_votes, sum(helpful)::BIGINT AS sum_helpful,
       (sum(helpful) FILTER (WHERE votes > 0))::DOUBLE
         / nullif(sum(votes) FILTER (WHERE votes > 0), 0) AS helpful_ratio
FROM reviews GROUP BY rating
"""


def customer_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer: reviews, products, groups, first and last day and active days."""
    rv = read_table(spark, data_dir, "reviews")
    base = rv.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.countDistinct("product_asin").alias("n_products"),
        F.min("review_date").alias("first_review"),
        F.max("review_date").alias("last_review"),
        F.countDistinct("review_date").alias("active_days"),
    )
    p = read_table(spark, data_dir, "products").select(F.col("asin").alias("product_asin"), "group_name")
    groups = (rv.select("customer_id", "product_asin").distinct().join(p, "product_asin")
              .groupBy("customer_id").agg(F.countDistinct("group_name").alias("n_groups")))
    j = base.join(groups, base["customer_id"].eqNullSafe(groups["customer_id"]), "left")
    return j.select(base["customer_id"], "n_reviews", "n_products",
                    F.coalesce(groups["n_groups"], F.lit(0)).alias("n_groups"),
                    "first_review", "last_review", "active_days")


CUSTOMER_ACTIVITY_SPAN_SQL = """
SELECT r.customer_id, count(*) AS n_reviews, count(DISTINCT r.product_asin) AS n_products,
       count(DISTINCT p.group_name) AS n_groups, min(r.review_date) AS first_review,
       max(r.review_date) AS last_review, count(DISTINCT r.review_date) AS active_days
FROM reviews r LEFT JOIN (SELECT DISTINCT asin, group_name FROM products) p ON p.asin = r.product_asin
GROUP BY r.customer_id
"""
