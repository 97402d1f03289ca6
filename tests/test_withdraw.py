"""A catalog without a withdrawn crawl equals one that never loaded it."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from shelfspark.plans import load
from shelfspark.plans.withdraw import OF_PRODUCT, withdraw_crawl
from shelfspark.schema import CATALOG_TABLES
from shelfspark.sources.catalog import CatalogStore, read_catalog, table_parts
from tests.helpers import empty_catalog_rows, write_tables
from tests.test_load import CLEAN, SECOND


def test_withdrawn_crawl_leaves_no_trace(spark, scratch):
    """Of three made-up crawls the third repeats the first. It is refused at first, and goes in once the first is withdrawn."""
    texts = [CLEAN, SECOND, CLEAN.replace("group: Book", "group: Music")]
    rows = [(1000 * k + i, dt.date(2006, 1 + k, 1), "part.txt", i + 1, line) for k, text in enumerate(texts) for i, line in enumerate(text.split("\n"))]
    stores, folders = [CatalogStore(spark, f"{scratch}/{name}") for name in ("all", "never")], [f"{scratch}/data", f"{scratch}/later"]
    for folder, first in zip(folders, (0, 1000)):
        write_tables(spark, folder, {**empty_catalog_rows(), "crawl_lines": [r for r in rows if r[0] >= first]})
    load.load_crawls(spark, folders[1], stores[1])
    load.load_crawls(spark, folders[0], stores[0])
    old = read_catalog(spark, stores[0].current_folder())
    got = {r["asin"]: tuple(r)[1:] for r in withdraw_crawl(spark, folders[0], catalog_root=stores[0].root).collect()}
    new, never = (read_catalog(spark, s.current_folder()) for s in stores)
    content = [{t: Counter(map(tuple, c[t].collect())) for t in CATALOG_TABLES} for c in (old, new, never)]
    assert content[1] == content[2] != content[0]
    # What was there before the crawl isn't written again.
    first = stores[0].parts_before(stores[0].history()[0])
    assert all(table_parts(spark, stores[0].current_folder())[t][:1] == first[t] for t in CATALOG_TABLES)

    expected = {}
    held = [{r[0]: r[3] for r in c["products"]} for c in content[:2]]
    reviews = [Counter(r[0] for r in c["reviews"].elements()) for c in content[:2]]
    for asin in {r[0] for t in OF_PRODUCT for r in (content[0][t] - content[1][t]) + (content[1][t] - content[0][t])}:
        change = "changed" if all(asin in h for h in held) else "removed" if asin in held[0] else "added"
        expected[asin] = (change, held[0].get(asin), held[1].get(asin), reviews[0][asin], reviews[1][asin])
    assert got == expected and got
    assert stores[0].outcomes().where("label = 'without 2006-01-01'").count() == len(CATALOG_TABLES)
    assert withdraw_crawl(spark, folders[0], catalog_root=stores[0].root).count() == len(got)
