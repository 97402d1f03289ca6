"""Exports: the saved dashboard and the catalog rendered back into dump text."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators.scan import running_aggregates
from shelfspark.plans import dashboard as q
from shelfspark.session import work_dir
from shelfspark.sources import attempts
from shelfspark.sources.catalog import read_table


def run_dashboard(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  asin: str = q.DEFAULT_ASIN) -> DataFrame:
    """Run the product lookup and the seven dashboard queries for one product and save each result.

    Each result is written as Parquet to ``<out_dir>/<query>``; existing
    results are never replaced, so ``out_dir`` must be new. By default it is a
    new attempt folder below the shared work folder. Returns one row per saved
    result: query, n_rows, path.
    """
    if out_dir is None:
        tag = hashlib.sha1(f"{os.path.abspath(data_dir)}|{asin}".encode()).hexdigest()[:12]
        out_dir = attempts.fresh(f"{work_dir(spark)}/dashboard/{tag}")
    results = {
        "product_details": q.product_details(spark, data_dir, asin),
        "most_helpful_reviews": q.most_helpful_reviews(spark, data_dir, asin),
        "better_selling_similar": q.better_selling_similar(spark, data_dir, asin),
        "daily_rating_trend": q.daily_rating_trend(spark, data_dir, asin),
        "top_sellers_per_group": q.top_sellers_per_group(spark, data_dir),
        "top_rated_products": q.top_rated_products(spark, data_dir),
        "top_rated_categories": q.top_rated_categories(spark, data_dir),
        "top_reviewers_per_group": q.top_reviewers_per_group(spark, data_dir),
    }
    summary = None
    for name, df in results.items():
        path = f"{out_dir}/{name}"
        df.write.parquet(path)
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("query"), "n_rows", F.lit(path).alias("path"))
        summary = part if summary is None else summary.unionByName(part)
    return summary


def _right(c, width):
    """Right-align text; longer text stays whole."""
    return F.when(F.length(c) < width, F.lpad(c, width, " ")).otherwise(c)


def _fmt_avg(c):
    """Mean rating as the dump writes it: 4, 3.5 (no trailing .0)."""
    return F.regexp_replace(F.format_string("%.1f", c), r"\.0$", "")


def render_catalog_dump(spark: SparkSession, data_dir: str, file_name: str = "catalog.txt") -> DataFrame:
    """The catalog as dump lines, one record per non-placeholder product, ordered by product id.

    Returns a dump-lines table (line_id, file_name, line_no, line) that the
    dump reader accepts, one row per text line. No record is assembled into a
    single value, so a product with any number of reviews renders in parallel.
    """
    p = read_table(spark, data_dir, "products").where(F.col("id").isNotNull())
    disc = F.col("title").isNull() & F.col("salesrank").isNull() & F.col("group_name").isNull()
    links = read_table(spark, data_dir, "similar_products")
    rv = read_table(spark, data_dir, "reviews")
    nodes = read_table(spark, data_dir, "path_nodes")
    cats = read_table(spark, data_dir, "categories").select(F.col("id").alias("category_id"), "name")

    sim = links.groupBy(F.col("product_asin").alias("asin")).agg(
        F.count(F.lit(1)).alias("n_sim"), F.array_sort(F.collect_list("similar_asin")).alias("targets"))
    paths = nodes.join(cats, "category_id", "left").groupBy("product_asin", "path_no").agg(
        F.array_sort(F.collect_list(F.struct("depth", F.concat(F.lit("|"), F.coalesce("name", F.lit("")), F.lit("["),
                                                              F.col("category_id").cast("string"), F.lit("]")).alias("seg")))
                     ).alias("segs"))
    n_paths = paths.groupBy(F.col("product_asin").alias("asin")).agg(F.count(F.lit(1)).alias("n_paths"))
    rstats = rv.groupBy(F.col("product_asin").alias("asin")).agg(
        F.count(F.lit(1)).alias("n_rev"), F.avg("rating").alias("avg"))
    prod = p.join(sim, "asin", "left").join(n_paths, "asin", "left").join(rstats, "asin", "left").withColumn(
        "disc", disc)

    def line(key_part: int, text, sub=F.lit(0).cast("long"), tie=F.lit("")):
        return [F.col("id").alias("k1"), F.lit(key_part).alias("k2"), sub.alias("k3"), tie.alias("k4"), text.alias("line")]

    live = prod.where(~F.col("disc"))
    sim_text = F.concat(F.lit("  similar: "), F.coalesce("n_sim", F.lit(0)).cast("string"),
                        F.coalesce(F.array_join(F.transform("targets", lambda t: F.concat(F.lit("  "), t)), ""), F.lit("")))
    parts = [
        prod.select(*line(0, F.concat(F.lit("Id:   "), F.col("id").cast("string")))),
        prod.select(*line(1, F.concat(F.lit("ASIN: "), F.col("asin")))),
        prod.where(F.col("disc")).select(*line(2, F.lit("  discontinued product"))),
        live.where(F.col("title").isNotNull()).select(*line(2, F.concat(F.lit("  title: "), F.col("title")))),
        live.where(F.col("group_name").isNotNull()).select(*line(3, F.concat(F.lit("  group: "), F.col("group_name")))),
        live.where(F.col("salesrank").isNotNull()).select(
            *line(4, F.concat(F.lit("  salesrank: "), F.col("salesrank").cast("string")))),
        live.select(*line(5, sim_text)),
        live.select(*line(6, F.concat(F.lit("  categories: "), F.coalesce("n_paths", F.lit(0)).cast("string")))),
        live.select(*line(8, F.concat(
            F.lit("  reviews: total: "), F.coalesce("n_rev", F.lit(0)).cast("string"),
            F.lit("  downloaded: "), F.coalesce("n_rev", F.lit(0)).cast("string"),
            F.lit("  avg rating: "), F.coalesce(_fmt_avg(F.col("avg")), F.lit("0"))))),
        prod.select(*line(10, F.lit(""))),
    ]
    ids = live.select("asin", "id")
    path_lines = paths.join(ids.withColumnRenamed("asin", "product_asin"), "product_asin").select(
        *line(7, F.concat(F.lit("   "), F.array_join(F.transform("segs", lambda s: s["seg"]), "")),
              sub=F.col("path_no").cast("long")))
    d = F.col("review_date")
    review_text = F.concat(
        F.lit("    "), F.year(d).cast("string"), F.lit("-"), F.month(d).cast("string"), F.lit("-"),
        F.dayofmonth(d).cast("string"), F.lit("  cutomer: "), _right(F.col("customer_id"), 14),
        F.lit("  rating: "), F.col("rating").cast("string"), F.lit("  votes: "), _right(F.col("votes").cast("string"), 3),
        F.lit("  helpful: "), _right(F.col("helpful").cast("string"), 3))
    review_lines = rv.join(ids.withColumnRenamed("asin", "product_asin"), "product_asin").select(
        *line(9, review_text, sub=F.col("review_no").cast("long"),
              tie=F.concat_ws("|", d.cast("string"), "customer_id", F.col("rating").cast("string"))))
    total = p.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(-1).cast("long").alias("k1"), F.lit(1).alias("k2"), F.lit(0).cast("long").alias("k3"), F.lit("").alias("k4"),
        F.concat(F.lit("Total items: "), F.col("n").cast("string")).alias("line"))
    head = spark.createDataFrame([(-1, 0, 0, "", "# Full information about products"), (-1, 2, 0, "", "")],
                                 "k1 long, k2 int, k3 long, k4 string, line string")
    allp = head.unionByName(total)
    for part in [*parts, path_lines, review_lines]:
        allp = allp.unionByName(part)
    # A distributed sort gives increasing ids; a bucketed running count makes them dense.
    # The count reads the rows twice, so they are written first: another sort could number them differently.
    ordered = allp.orderBy("k1", "k2", "k3", "k4").withColumn("pos", F.monotonically_increasing_id())
    numbered = running_aggregates(ordered.select("pos", "line").checkpoint(eager=True), [], "pos", maxes={}, sums={"n": F.lit(1)})
    return numbered.select((F.col("n") - 1).alias("line_id"), F.lit(file_name).alias("file_name"),
                           F.col("n").alias("line_no"), "line")
