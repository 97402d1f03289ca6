"""Dump extraction: a handmade golden dump and a brute-force check on the sample dumps."""

from __future__ import annotations

import duckdb
import pytest
from shelfspark.sources.dump import Dump
from tests.helpers import d, dump_rows, norm

# An invented five-record dump (made up for the test), with a preamble, a
# discontinued record, a CRLF line, a bracketed category name, an empty
# name, repeated reviews on one day and a path line beyond the declared count.
GOLDEN = """# invented sample catalog
Total items: 5

Id:   0
ASIN: A000000000
  discontinued product

Id:   1
ASIN: A000000001
  title: Rivers: A Field Guide
  group: Book
  salesrank: 500
  similar: 5  A000000000  A000000002  A000000003  A000000004  X000000009
  categories: 2
   |Books[10]|Nature[11]|General[12]
   |Books[10]|Travel[13]|General[14]
  reviews: total: 8  downloaded: 6  avg rating: 3.5
    2001-7-4  cutomer: CUSTOMER000001  rating: 5  votes:  10  helpful:   9
    2001-7-4  cutomer: CUSTOMER000002  rating: 2  votes:  12  helpful:   9
    2001-12-25  cutomer:  CUSTOMER00003  rating: 4  votes:   5  helpful:   3
    2002-1-9  cutomer: CUSTOMER000001  rating: 1  votes:   4  helpful:   2
    2002-1-9  cutomer: CUSTOMER000001  rating: 5  votes:   0  helpful:   0
    2003-3-1  cutomer: CUSTOMER000004  rating: 3  votes:   1  helpful:   0

Id:   2
ASIN: A000000002
  title: Mountains\r
  group: Book
  salesrank: 20
  similar: 1  A000000001
  categories: 1
   |Books[10]|Nature[11]
   |Books[10]|Extra[99]
  reviews: total: 1  downloaded: 1  avg rating: 4
    2002-5-6  cutomer: CUSTOMER000002  rating: 4  votes:   2  helpful:   1

Id:   3
ASIN: A000000003
  title: Unranked Atlas
  group: Book
  salesrank: -1
  similar: 0
  categories: 0
  reviews: total: 0  downloaded: 0  avg rating: 0

Id:   4
ASIN: A000000004
  title: Études
  group: Music
  salesrank: n/a
  similar: 1  X000000009
  categories: 1
   |[20]|Doe, Sam [guitar][21]
  reviews: total: 2  downloaded: 3  avg rating: 5
    2004-2-29  cutomer: CUSTOMER000001  rating: 5  votes:   3  helpful:   3
    2001-2-30  cutomer: CUSTOMER000004  rating: 5  votes:   1  helpful:   0

"""


@pytest.fixture(scope="module")
def golden(spark):
    df = spark.createDataFrame(dump_rows(GOLDEN), "line_id bigint, file_name string, line_no bigint, line string")
    return Dump(df, bucket_size=4)


def test_golden_products(golden):
    rows = {r["asin"]: r for r in golden.products.collect()}
    assert len(rows) == 5
    assert rows["A000000000"]["title"] is None and rows["A000000000"]["id"] == 0
    assert rows["A000000002"]["title"] == "Mountains"
    assert rows["A000000003"]["salesrank"] == -1
    assert rows["A000000004"]["salesrank"] is None
    assert rows["A000000001"]["record_pos"] == 7


def test_golden_links_paths_and_nodes(golden):
    links = sorted((r["product_asin"], r["item_no"], r["similar_asin"]) for r in golden.similar.collect())
    assert len(links) == 7 and links[0] == ("A000000001", 1, "A000000000")
    paths = sorted((r["product_asin"], r["path_no"]) for r in golden.category_paths.collect())
    assert paths == [("A000000001", 0), ("A000000001", 1), ("A000000002", 0), ("A000000004", 0)]
    nodes = golden.path_nodes.collect()
    assert len(nodes) == 10
    cats = {r["id"]: r["name"] for r in golden.categories.collect()}
    assert cats[20] is None and cats[21] == "Doe, Sam " and cats[12] == "General"
    assert 99 not in cats


def test_golden_reviews_and_checks(golden):
    rv = sorted((r["product_asin"], r["review_no"], r["review_date"], r["customer_id"], r["rating"])
                for r in golden.reviews.collect())
    assert len(rv) == 9
    assert rv[0] == ("A000000001", 0, d("2001-07-04"), "CUSTOMER000001", 5)
    assert rv[2][3] == "CUSTOMER00003"
    assert ("A000000004", 1, None, "CUSTOMER000004", 5) in rv
    checks = sorted((r["record_pos"], r["rule"]) for r in golden.check_records().collect())
    pos4 = [r["record_pos"] for r in golden.products.collect() if r["asin"] == "A000000004"][0]
    assert checks == [(pos4, "bad_review"), (pos4, "bad_salesrank"), (pos4, "short_reviews")]


def _lines(data_dir):
    return duckdb.sql(f"SELECT line_id, file_name, line_no, line FROM '{data_dir}/dump_lines.parquet'").fetchall()


def _odd(data_root):
    import os
    here = os.path.join(data_root, "odd")
    return here if os.path.isdir(here) else os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
