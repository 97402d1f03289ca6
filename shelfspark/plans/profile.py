"""Catalog profiling: product kinds, column statistics and review anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators.scan import running_aggregates
from shelfspark.schema import CATALOG_TABLES, SCHEMAS
from shelfspark.sources.catalog import read_table


def product_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products per kind (listed, discontinued, placeholder, partial) and how many rank <= 0."""
    p = read_table(spark, data_dir, "products")
    fields = [F.col("title"), F.col("salesrank"), F.col("group_name")]
    all_null = fields[0].isNull() & fields[1].isNull() & fields[2].isNull()
    all_set = fields[0].isNotNull() & fields[1].isNotNull() & fields[2].isNotNull()
    kind = (F.when(F.col("id").isNull(), "placeholder").when(all_null, "discontinued")
            .when(all_set, "listed").otherwise("partial"))
    return p.groupBy(kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("n_products"), F.count(F.when(F.col("salesrank") <= 0, 1)).alias("n_nonpositive_rank"))


PRODUCT_KINDS_SQL = """
SELECT kind, count(*) AS n_products, count(*) FILTER (WHERE salesrank <= 0) AS n_nonpositive_rank FROM (
  SELECT *, CASE WHEN id IS NULL THEN 'placeholder'
                 WHEN title IS NULL AND salesrank IS NULL AND group_name IS NULL THEN 'discontinued'
                 WHEN title IS NOT NULL AND salesrank IS NOT NULL AND group_name IS NOT NULL THEN 'listed'
                 ELSE 'partial' END AS kind FROM products) t
GROUP BY kind
"""


def column_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs and exact distinct values of every column of the seven tables.

    Each column is profiled by its own aggregate, so each branch reads one
    Parquet column and a single distinct count needs no row expansion.
    """
    parts = []
    for table in CATALOG_TABLES:
        df = read_table(spark, data_dir, table)
        for field in SCHEMAS[table].fields:
            c = F.col(field.name)
            parts.append(df.agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count(F.when(c.isNull(), 1)).alias("n_null"),
                F.countDistinct(c).alias("n_distinct"),
            ).select(F.lit(table).alias("table_name"), F.lit(field.name).alias("column_name"),
                     "n_rows", "n_null", "n_distinct"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_null_counts_sql() -> str:
    """Reference SQL of :func:`column_null_counts`."""
    parts = [f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*) AS n_rows, "
             f"count(*) FILTER (WHERE \"{f.name}\" IS NULL) AS n_null, count(DISTINCT \"{f.name}\") AS n_distinct "
             f"FROM {t}" for t in CATALOG_TABLES for f in SCHEMAS[t].fields]
    return "\nUNION ALL\n".join(parts)


COLUMN_NULL_COUNTS_SQL = column_null_counts_sql()


def customer_repeat_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who reviewed one product more than once on one day."""
    rv = read_table(spark, data_dir, "reviews")
    return rv.groupBy("product_asin", "customer_id", "review_date").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.min("review_no").alias("min_review_no"),
        F.max("review_no").alias("max_review_no")).where(F.col("n_reviews") >= 2)


CUSTOMER_REPEAT_REVIEWS_SQL = """
SELECT product_asin, customer_id, review_date, count(*) AS n_reviews, min(review_no) AS min_review_no,
       max(review_no) AS max_review_no
FROM reviews GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""


def late_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews dated before the latest date of an earlier-numbered review of the same product.

    The running maximum of ``review_date`` over ``review_no`` uses the bucketed
    scan, so the product with a tenth of all reviews is split across tasks.
    """
    rv = read_table(spark, data_dir, "reviews").where(F.col("review_no").isNotNull())
    per_no = rv.groupBy("product_asin", "review_no").agg(F.max("review_date").alias("d"))
    before = running_aggregates(
        per_no, ["product_asin"], "review_no",
        maxes={"latest_before": F.col("d")}, sums={}, bucket_size=1 << 14, inclusive=False,
    ).select("product_asin", "review_no", "latest_before")
    j = rv.select("product_asin", "review_no", "review_date").join(before, ["product_asin", "review_no"])
    return j.where(F.col("review_date") < F.col("latest_before")).select(
        "product_asin", "review_no", "review_date", "latest_before",
        F.datediff("latest_before", "review_date").alias("days_late"))


LATE_REVIEWS_SQL = """
SELECT r.product_asin, r.review_no, r.review_date, m.latest_before,
       (m.latest_before - r.review_date)::INT AS days_late
FROM reviews r JOIN (
  SELECT product_asin, review_no,
         max(d) OVER (PARTITION BY product_asin ORDER BY review_no
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM (SELECT product_asin, review_no, max(review_date) AS d FROM reviews GROUP BY 1, 2) x) m
  ON m.product_asin = r.product_asin AND m.review_no = r.review_no
WHERE r.review_date < m.latest_before
"""


def category_tree_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parent and child category pairs of the hierarchy, with how many products use each."""
    n = read_table(spark, data_dir, "path_nodes")
    parent = n.select("product_asin", "path_no", F.col("depth").alias("d"), F.col("category_id").alias("parent_id"))
    child = n.select("product_asin", "path_no", (F.col("depth") - 1).alias("d"), F.col("category_id").alias("child_id"))
    pairs = parent.join(child, ["product_asin", "path_no", "d"]).select("parent_id", "child_id", "product_asin")
    counted = pairs.distinct().groupBy("parent_id", "child_id").agg(F.count(F.lit(1)).alias("n_products"))
    cats = read_table(spark, data_dir, "categories")
    pn = cats.select(F.col("id").alias("parent_id"), F.col("name").alias("parent_name"))
    cn = cats.select(F.col("id").alias("child_id"), F.col("name").alias("child_name"))
    return counted.join(pn, "parent_id", "left").join(cn, "child_id", "left").select(
        "parent_id", "child_id", "parent_name", "child_name", "n_products")


CATEGORY_TREE_EDGES_SQL = """
SELECT e.parent_id, e.child_id, p.name AS parent_name, c.name AS child_name, e.n_products FROM (
  SELECT a.category_id AS parent_id, b.category_id AS child_id, count(DISTINCT a.product_asin) AS n_products
  FROM path_nodes a JOIN path_nodes b ON a.product_asin = b.product_asin AND a.path_no = b.path_no
   AND b.depth = a.depth + 1
  GROUP BY 1, 2) e
LEFT JOIN categories p ON p.id = e.parent_id LEFT JOIN categories c ON c.id = e.child_id
"""


def category_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: products and paths using it, and the depths it occurs at.

    Three plain aggregations (per path, per product, per category) replace
    distinct counts, so no row is expanded or collected per category.
    """
    n = read_table(spark, data_dir, "path_nodes")
    per_path = n.groupBy("category_id", "product_asin", "path_no").agg(
        F.min("depth").alias("lo"), F.max("depth").alias("hi"))
    per_product = per_path.groupBy("category_id", "product_asin").agg(
        F.count(F.lit(1)).alias("paths"), F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    per_cat = per_product.groupBy(F.col("category_id").alias("id")).agg(
        F.count(F.lit(1)).alias("n_products"), F.sum("paths").alias("n_paths"),
        F.min("lo").alias("min_depth"), F.max("hi").alias("max_depth"))
    cats = read_table(spark, data_dir, "categories")
    j = cats.join(per_cat, "id", "left")
    return j.select("id", "name", F.coalesce("n_products", F.lit(0)).alias("n_products"),
                    F.coalesce("n_paths", F.lit(0)).alias("n_paths"), "min_depth", "max_depth")


CATEGORY_PRODUCT_COUNTS_SQL = """
SELECT c.id, c.name, coalesce(x.n_products, 0) AS n_products, coalesce(x.n_paths, 0) AS n_paths,
       x.min_depth, x.max_depth
FROM categories c LEFT JOIN (
  SELECT category_id, count(DISTINCT product_asin) AS n_products,
         count(DISTINCT (product_asin, path_no)) AS n_paths, min(depth) AS min_depth, max(depth) AS max_depth
  FROM path_nodes GROUP BY category_id) x ON x.category_id = c.id
"""


def category_path_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep category paths go, per product group: paths and products per path depth.

    A path's depth is its deepest node. Reduced per path, then per (group,
    depth, product), so no distinct count duplicates rows.
    """
    n = read_table(spark, data_dir, "path_nodes")
    per_path = n.groupBy("product_asin", "path_no").agg(F.max("depth").alias("depth"))
    p = read_table(spark, data_dir, "products").select(F.col("asin").alias("product_asin"), "group_name")
    per_product = per_path.join(p, "product_asin").groupBy("group_name", "depth", "product_asin").agg(
        F.count(F.lit(1)).alias("paths"))
    return per_product.groupBy("group_name", "depth").agg(
        F.sum("paths").alias("n_paths"), F.count(F.lit(1)).alias("n_products"))


CATEGORY_PATH_DEPTHS_SQL = """
SELECT p.group_name, d.depth, count(*) AS n_paths, count(DISTINCT d.product_asin) AS n_products
FROM (SELECT product_asin, path_no, max(depth) AS depth FROM path_nodes GROUP BY 1, 2) d
JOIN products p ON p.asin = d.product_asin
GROUP BY 1, 2
"""
