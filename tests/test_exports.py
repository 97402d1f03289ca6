"""Exports: the rendered dump reads back to the same catalog; the dashboard saves every result."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfspark.plans import exports
from shelfspark.sources.catalog import read_table
from shelfspark.sources.dump import Dump


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_render_round_trip(spark, data_root):
    folder = f"{data_root}/sf0.001"
    lines = exports.render_catalog_dump(spark, folder).checkpoint(eager=True)
    n = lines.count()
    ids = [r["line_id"] for r in lines.select("line_id").collect()]
    assert sorted(ids) == list(range(n))
    back = Dump(lines)
    stored = read_table(spark, folder, "products").where(F.col("id").isNotNull())
    assert _same(back.products.drop("record_pos"), stored)
    listed = stored.select(F.col("asin").alias("product_asin"))
    links = read_table(spark, folder, "similar_products").join(listed, "product_asin", "left_semi")
    assert _same(back.similar.select("product_asin", "similar_asin"), links)
    cols = ["product_asin", "review_date", "customer_id", "rating", "votes", "helpful"]
    reviews = read_table(spark, folder, "reviews").join(listed, "product_asin", "left_semi")
    assert _same(back.reviews.select(*cols), reviews.select(*cols))
    nodes = read_table(spark, folder, "path_nodes").join(listed, "product_asin", "left_semi")
    assert _same(back.path_nodes.select("product_asin", "path_no", "category_id", "depth"),
                 nodes.select("product_asin", "path_no", "category_id", "depth"))


def test_dashboard_saves_each_result(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    rows = {r["query"]: r for r in exports.run_dashboard(spark, folder, out_dir=f"{scratch}/dash").collect()}
    assert len(rows) == 8
    assert rows["product_details"]["n_rows"] == 1
    assert spark.read.parquet(rows["top_sellers_per_group"]["path"]).count() == rows["top_sellers_per_group"]["n_rows"]


def test_long_values_are_rendered_whole(spark):
    row = spark.createDataFrame([("7",), ("1234",)], "v string").select(exports._right(F.col("v"), 3).alias("v")).collect()
    assert [r["v"] for r in row] == ["  7", "1234"]
