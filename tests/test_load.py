"""Batch loads: all-or-nothing publishing, reruns, resumption and catalog opening."""

from __future__ import annotations

import gzip
import os

import pytest

from shelfspark.plans import load
from shelfspark.schema import CATALOG_TABLES
from shelfspark.sources import catalog as cat
from shelfspark.sources.catalog import CatalogStore, write_catalog
from shelfspark.sources.dump_text import read_dump_text
from tests.helpers import dump_rows, empty_catalog_rows, write_tables

# An invented, clean three-record dump (made up for the test).
CLEAN = """# invented sample catalog
Total items: 3

Id:   0
ASIN: A000000000
  discontinued product

Id:   1
ASIN: A000000001
  title: Rivers: A Field Guide
  group: Book
  salesrank: 500
  similar: 2  A000000002  X000000009
  categories: 2
   |Books[10]|Nature[11]|General[12]
   |Books[10]|Travel[13]|General[14]
  reviews: total: 3  downloaded: 3  avg rating: 3.5
    2001-7-4  cutomer: CUSTOMER000001  rating: 5  votes:  10  helpful:   9
    2001-7-4  cutomer: CUSTOMER000002  rating: 2  votes:  12  helpful:   9
    2002-1-9  cutomer: CUSTOMER000001  rating: 1  votes:   4  helpful:   2

Id:   2
ASIN: A000000002
  title: Mountains
  group: Music
  salesrank: 20
  similar: 1  A000000001
  categories: 1
   |Music[20]|Doe, Sam [guitar][21]
  reviews: total: 1  downloaded: 1  avg rating: 4
    2002-5-6  cutomer: CUSTOMER000002  rating: 4  votes:   2  helpful:   1
"""

EXPECTED_COUNTS = {"product_groups": 2, "products": 4, "similar_products": 3, "reviews": 4,
                   "categories": 7, "category_paths": 3, "path_nodes": 8}


def _data_dir(spark, folder, text=CLEAN, stored=None):
    tables = stored or empty_catalog_rows()
    write_tables(spark, folder, {**tables, "dump_lines": dump_rows(text)})
    return folder


def _counts(spark, folder):
    return {r["table_name"]: r["n_rows"] for r in cat.row_counts(cat.read_catalog(spark, folder)).collect()}


def test_clean_load_publishes_once(spark, scratch):
    data = _data_dir(spark, f"{scratch}/data")
    root = f"{scratch}/store"
    assert load.load_dump_batch(spark, data, catalog_root=root).count() == 0
    store = CatalogStore(spark, root)
    assert len(store.history()) == 1
    assert _counts(spark, store.current_folder()) == EXPECTED_COUNTS
    placeholder = [r for r in cat.read_table(spark, store.current_folder(), "products").collect()
                   if r["asin"] == "X000000009"][0]
    assert placeholder["id"] is None and placeholder["title"] is None
    assert load.load_dump_batch(spark, data, catalog_root=root).count() == 0
    assert len(store.history()) == 1


def test_bad_batch_changes_nothing(spark, scratch):
    first = _data_dir(spark, f"{scratch}/first")
    root = f"{scratch}/store"
    load.load_dump_batch(spark, first, catalog_root=root)
    loaded = CatalogStore(spark, root).current_folder()
    stored = {t: [tuple(r) for r in cat.read_table(spark, loaded, t).collect()] for t in CATALOG_TABLES}
    again = _data_dir(spark, f"{scratch}/again", stored=stored)
    root2 = f"{scratch}/store2"
    found = {(r["table_name"], r["rule"]) for r in load.load_dump_batch(spark, again, catalog_root=root2).collect()}
    assert ("reviews", "duplicate_key") in found and ("path_nodes", "duplicate_key") in found
    assert ("similar_products", "duplicate_key") in found
    assert CatalogStore(spark, root2).current() is None


def test_stopped_load_is_finished_by_a_rerun(spark, scratch):
    data = _data_dir(spark, f"{scratch}/data")
    root = f"{scratch}/store"
    reference = f"{scratch}/reference"
    load.load_dump_batch(spark, data, catalog_root=reference)
    want = _counts(spark, CatalogStore(spark, reference).current_folder())
    # Stop a first run after it wrote part of its version folder.
    store = CatalogStore(spark, root)
    load_id = CatalogStore(spark, reference).current()
    partial = {t: cat.read_table(spark, CatalogStore(spark, reference).current_folder(), t) for t in CATALOG_TABLES[:3]}
    abandoned = store.new_version_folder(load_id)
    for t, df in partial.items():
        df.write.parquet(cat.table_path(abandoned, t))
    assert store.current() is None
    assert load.load_dump_batch(spark, data, catalog_root=root).count() == 0
    assert store.current() == load_id and _counts(spark, store.current_folder()) == want
    assert store.current_folder() != abandoned


def test_open_catalog_refuses_incomplete(spark, scratch):
    data = _data_dir(spark, f"{scratch}/data")
    assert {r["table_name"] for r in load.open_catalog(spark, data).collect()} == set(CATALOG_TABLES)
    assert spark.sql("SELECT count(*) FROM products").first()[0] == 0
    broken = f"{scratch}/broken"
    write_catalog(cat.read_catalog(spark, data), broken)
    os.remove(f"{broken}/reviews.parquet/_SUCCESS")
    with pytest.raises(FileNotFoundError):
        load.open_catalog(spark, broken)


def test_open_catalog_of_part_files_without_markers(spark, scratch):
    data = _data_dir(spark, f"{scratch}/data")
    for name in CATALOG_TABLES:
        os.remove(f"{data}/{name}.parquet/_SUCCESS")
    assert {r["table_name"] for r in load.open_catalog(spark, data).collect()} == set(CATALOG_TABLES)
    os.mkdir(f"{data}/reviews.parquet/_temporary")  # as a write that was cut short leaves it
    with pytest.raises(FileNotFoundError, match="reviews"):
        load.open_catalog(spark, data)


def test_chunked_load_commits_each_chunk(spark, scratch):
    data = _data_dir(spark, f"{scratch}/data")
    rows = load.load_dump_chunked(spark, data, catalog_root=f"{scratch}/store", chunk_records=2).orderBy(
        "chunk_no").collect()
    assert [(r["chunk_no"], r["n_records"], r["committed"]) for r in rows] == [(0, 2, True), (1, 1, True)]
    folder = CatalogStore(spark, f"{scratch}/store").current_folder()
    assert _counts(spark, folder) == EXPECTED_COUNTS


# A second invented batch (made up for the test): fills the placeholder
# X000000009, discontinues A000000002, renames category 10 and links to a new
# unknown product.
SECOND = """Id:   5
ASIN: X000000009
  title: Late Arrival
  group: DVD
  salesrank: 0
  similar: 1  X000000010
  categories: 1
   |Renamed[10]|Films[30]
  reviews: total: 0  downloaded: 0  avg rating: 0

Id:   2
ASIN: A000000002
  discontinued product
"""


def test_second_batch_updates_the_loaded_catalog(spark, scratch):
    first = _data_dir(spark, f"{scratch}/first")
    load.load_dump_batch(spark, first, catalog_root=f"{scratch}/store")
    loaded = CatalogStore(spark, f"{scratch}/store").current_folder()
    stored = {t: [tuple(r) for r in cat.read_table(spark, loaded, t).collect()] for t in CATALOG_TABLES}
    second = _data_dir(spark, f"{scratch}/second", text=SECOND, stored=stored)
    products = {r["asin"]: r for r in load.add_placeholder_products(spark, second).collect()}
    assert tuple(products["X000000009"])[1:] == (5, "Late Arrival", 0, "DVD")
    assert tuple(products["A000000002"])[1:] == (2, None, None, None)
    assert tuple(products["X000000010"])[1:] == (None, None, None, None)
    names = {r["id"]: r["name"] for r in load.merge_categories(spark, second).collect()}
    assert names[10] == "Books" and names[30] == "Films"
    changes = {r["asin"]: r["change"] for r in load.batch_product_changes(spark, second).collect()}
    assert changes == {"X000000009": "filled", "A000000002": "updated"}
    assert load.load_dump_batch(spark, second, catalog_root=f"{scratch}/store2").count() == 0
    after = _counts(spark, CatalogStore(spark, f"{scratch}/store2").current_folder())
    assert after == {**EXPECTED_COUNTS, "product_groups": 3, "products": 5, "similar_products": 4,
                     "categories": 8, "category_paths": 4, "path_nodes": 10}


def _batch_for_check(dump):
    from pyspark.sql import functions as F
    batch = dump.batch_tables()
    batch["products"] = dump.products.groupBy("asin").agg(
        F.max_by(F.struct("id", "title", "salesrank", "group_name"), "record_pos").alias("w")).select("asin", "w.*")
    return batch


def test_loads_into_one_store_build_on_each_other(spark, scratch):
    """Two clean dumps without stored tables beside them: the store ends with the rows of both."""
    root = f"{scratch}/store"
    for k, text in enumerate((CLEAN, CLEAN.replace("A00000000", "B00000000").replace("Id:   ", "Id:   1"))):
        folder = f"{scratch}/dump{k}"
        write_tables(spark, folder, {"dump_lines": dump_rows(text)})
        assert load.load_dump_batch(spark, folder, catalog_root=root).count() == 0
    loaded = _counts(spark, CatalogStore(spark, root).current_folder())
    assert loaded["reviews"] == 2 * EXPECTED_COUNTS["reviews"]
    assert loaded["product_groups"] == EXPECTED_COUNTS["product_groups"]


def test_text_files_load_like_the_line_table(spark, scratch):
    """Small splits, carriage returns and a compressed file give the same numbered lines and the same catalog."""
    text = CLEAN.replace("\n", "\r\n")
    os.makedirs(f"{scratch}/text")
    with open(f"{scratch}/text/a.txt", "w", newline="") as f:
        f.write(text)
    with gzip.open(f"{scratch}/text/b.txt.gz", "wt", newline="") as f:
        f.write("# invented\n\n" + SECOND)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "150")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        rows = read_dump_text(spark, f"{scratch}/text").orderBy("line_id").collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    want = text.split("\n")[:-1] + ("# invented\n\n" + SECOND).split("\n")[:-1]
    assert [r["line"] for r in rows] == want
    assert [r["line_id"] for r in rows] == list(range(len(want)))
    first = text.count("\n")
    assert [r["line_no"] for r in rows] == [*range(1, first + 1), *range(1, len(want) - first + 1)]
    for _ in range(2):
        assert load.load_dump_text(spark, f"{scratch}/text/a.txt", f"{scratch}/store").count() == 0
    store = CatalogStore(spark, f"{scratch}/store")
    assert _counts(spark, store.current_folder()) == EXPECTED_COUNTS and len(store.history()) == 1


def test_refused_quarantine_load_is_reported(spark, scratch):
    """The stored catalog links from a product that it lacks, so nothing can be published, and the result says so."""
    stored = empty_catalog_rows()
    stored["similar_products"] = [("Z000000001", "Z000000002")]
    data = _data_dir(spark, f"{scratch}/data", stored=stored)
    rows = load.load_dump_quarantine(spark, data, catalog_root=f"{scratch}/store").collect()
    said = [r["reason"] for r in rows if r["record_pos"] is None]
    assert said and all(r.startswith("load refused: similar_products") for r in said)
    assert CatalogStore(spark, f"{scratch}/store").current() is None


def test_chunk_rerun_gives_the_same_result(spark, scratch):
    """The second chunk repeats the first one's reviews; a rerun rejects it for the same reasons."""
    again = CLEAN + "\n" + CLEAN[CLEAN.index("Id:   1"):CLEAN.index("Id:   2")] + "\n" + SECOND
    data = _data_dir(spark, f"{scratch}/data", text=again)
    runs = [load.load_dump_chunked(spark, data, catalog_root=f"{scratch}/store", chunk_records=3).orderBy("chunk_no").collect()
            for _ in range(2)]
    assert runs[0] == runs[1]


def test_crawls_load_alike_one_by_one_and_together(spark, scratch):
    """Four made-up crawls: the third repeats the first and is refused, and none loses rows of another."""
    import datetime as dt

    texts = [CLEAN, SECOND, CLEAN, CLEAN.replace("A00000000", "B00000000").replace("Id:   ", "Id:   1")]
    rows = [(1000 * k + i, dt.date(2006, 1 + k, 1), "part.txt", i + 1, line) for k, text in enumerate(texts) for i, line in enumerate(text.split("\n"))]
    data = write_tables(spark, f"{scratch}/data", {**empty_catalog_rows(), "crawl_lines": rows})
    report = load.catalog_load_report(spark, data, f"{scratch}/one").collect()
    by_load = {k: {r["table_name"]: r for r in report if r["load_no"] == k} for k in range(1, 5)}
    assert [by_load[k]["reviews"]["committed"] for k in by_load] == [True, True, False, True]
    assert {t: r["rows_added"] for t, r in by_load[1].items()} == EXPECTED_COUNTS
    assert {t: r["rows_added"] for t, r in by_load[2].items()} == {
        "product_groups": 1, "products": 1, "similar_products": 1, "reviews": 0, "categories": 1, "category_paths": 1, "path_nodes": 2}
    assert by_load[3]["reviews"]["n_violations"] == 4 and by_load[3]["products"]["rows_added"] == 0
    store = CatalogStore(spark, f"{scratch}/one")
    last = cat.read_catalog(spark, store.current_folder())
    assert last["reviews"].count() == 8 and store.head()[0] == 3
    # The last load wrote its own rows only, and the product that the second one had changed stays as that left it.
    assert spark.read.parquet(cat.table_path(store.current_folder(), "reviews")).count() == 4
    assert {r["asin"]: r["title"] for r in last["products"].collect()}["X000000009"] == "Late Arrival"

    together = load.overlapping_loads(spark, data, f"{scratch}/all").orderBy("crawl_date").collect()
    assert [r["committed"] for r in together] == [True, True, False, True]
    for k, r in enumerate(together, 1):
        assert r["rows_added"] == sum(x["rows_added"] for x in by_load[k].values()) and r["n_violations"] == sum(x["n_violations"] for x in by_load[k].values())
    assert together[-1]["catalog_rows"] == sum(df.count() for df in last.values())
    assert load.catalog_load_report(spark, data, f"{scratch}/one").exceptAll(spark.createDataFrame(report)).isEmpty()
