"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest
from shelfspark.plans import dashboard, profile
from shelfspark.schema import SCHEMAS
from shelfspark.sources.catalog import read_catalog, read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_per_group_limits_before_the_shuffle(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for fn in (dashboard.top_sellers_per_group, dashboard.top_reviewers_per_group, dashboard.most_helpful_reviews_all):
        assert "WindowGroupLimit" in _plan(fn(spark, folder)), fn.__name__


def test_global_top_k_is_not_a_full_sort(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for fn in (dashboard.top_rated_products, dashboard.top_rated_categories, dashboard.top_reviewers_overall):
        assert "TakeOrderedAndProject" in _plan(fn(spark, folder)), fn.__name__


def test_product_filters_reach_the_scan(spark, data_root):
    folder = f"{data_root}/sf0.001"
    plan = _plan(dashboard.daily_rating_trend(spark, folder, asin="0007654321"))
    assert "EqualTo(product_asin,0007654321)" in plan
    assert "ReadSchema: struct<product_asin:string,review_date:date,rating:int>" in plan


def test_reviewers_of_one_product_are_summed_up_in_many_tasks(spark, data_root):
    plan = _plan(dashboard.reviewer_counts_per_group(spark, f"{data_root}/sf0.001"))
    assert re.search(r"hashpartitioning\(customer_id#\d+, product_asin#\d+,", plan)


@pytest.mark.parametrize("fn", [
    dashboard.better_selling_similar_all, dashboard.category_rating_by_id, dashboard.group_review_summary,
    dashboard.customer_activity_span, profile.category_tree_edges, profile.late_reviews,
    
    
])
def test_no_cartesian_or_nested_loop_joins(spark, data_root, fn):
    plan = _plan(fn(spark, f"{data_root}/sf0.001"))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_readers_of_product_ids_move_no_titles(spark, scratch):
    """Made-up products in two parts of a table; the later part counts."""
    for part, title in (("one/a", "old"), ("two/b", "new")):
        spark.createDataFrame([("A000000001", 1, title, 5, None)], SCHEMAS["products"]).write.parquet(f"{scratch}/versions/{part}/products.parquet")
    with open(f"{scratch}/versions/two/b/_parts", "w") as f:
        f.write("products\tone/a/products.parquet\nproducts\ttwo/b/products.parquet")
    products = read_table(spark, f"{scratch}/versions/two/b", "products")
    assert [tuple(r) for r in products.collect()] == [("A000000001", 1, "new", 5, None)]
    assert "title" not in _plan(products.select("asin", "id"))
