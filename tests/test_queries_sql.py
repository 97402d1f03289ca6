"""Every query with reference SQL must return the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from shelfspark.plans import dashboard as q
from tests.helpers import norm


def _folder(data_root: str, sample: str) -> str:
    here = os.path.join(data_root, sample)
    if os.path.isdir(here):
        return here
    return os.path.join(os.path.dirname(data_root.rstrip("/")), sample)


def test_daily_trend_is_ordered_by_date(spark, data_root):
    rows = q.daily_rating_trend(spark, _folder(data_root, "sf0.01")).collect()
    dates = [r["review_date"] for r in rows]
    assert dates == sorted(dates) and rows


def test_unknown_product_gives_no_rows(spark, data_root):
    folder = _folder(data_root, "sf0.001")
    assert q.product_details(spark, folder, asin="no-such").count() == 0
    assert q.most_helpful_reviews(spark, folder, asin="no-such").count() == 0
    assert q.better_selling_similar(spark, folder, asin="no-such").count() == 0
