"""The merged catalog and its checks, against a plain Python merge of the sample catalog and dump."""

from __future__ import annotations

import collections

import duckdb
import pytest

from shelfspark.plans import load
from shelfspark.schema import CATALOG_TABLES, KEYS, REFERENCES, REQUIRED, WIDTHS
from tests import bruteforce_dump as bf
from tests.helpers import norm


def _folder(data_root, sample):
    import os
    here = os.path.join(data_root, sample)
    return here if os.path.isdir(here) else os.path.join(os.path.dirname(data_root.rstrip("/")), sample)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def merged_py(request, data_root):
    folder = _folder(data_root, request.param)
    stored = {t: duckdb.sql(f"SELECT * FROM '{folder}/{t}.parquet'").fetchall() for t in CATALOG_TABLES}
    recs = bf.records(duckdb.sql(f"SELECT line_id, file_name, line_no, line FROM '{folder}/dump_lines.parquet'").fetchall())
    prods = bf.products(recs)
    groups = set(stored["product_groups"]) | {(g,) for *_, g in prods if g is not None}
    winners = {}
    for pos, asin, pid, title, rank, group in sorted(prods):
        winners[asin] = (asin, pid, title, rank, group)
    products = [r for r in stored["products"] if r[0] not in winners] + list(winners.values())
    known = {r[0] for r in products}
    targets = sorted({t for _, _, _, t in bf.similar(recs)} - known)
    upserted = list(products)
    products = products + [(t, None, None, None, None) for t in targets]
    stored_ids = {r[0] for r in stored["categories"]}
    merged = {
        "product_groups": sorted(groups, key=str),
        "products": products,
        "similar_products": stored["similar_products"] + [(a, b) for _, _, a, b in bf.similar(recs)],
        "reviews": stored["reviews"] + [(a, d, c, n, r, v, h) for _, n, a, d, c, r, v, h in bf.reviews(recs)],
        "categories": stored["categories"] + [r for r in bf.categories(recs) if r[0] not in stored_ids],
        "category_paths": stored["category_paths"] + [(a, n) for _, n, a in bf.category_paths(recs)],
        "path_nodes": stored["path_nodes"] + [(a, p, c, dep) for _, p, dep, a, c in bf.path_nodes(recs)],
    }
    return {"folder": folder, "stored": stored, "merged": merged, "upserted": upserted}


COLS = {
    "product_groups": ["name"], "products": ["asin", "id", "title", "salesrank", "group_name"],
    "similar_products": ["product_asin", "similar_asin"],
    "reviews": ["product_asin", "review_date", "customer_id", "review_no", "rating", "votes", "helpful"],
    "categories": ["id", "name"], "category_paths": ["product_asin", "path_no"],
    "path_nodes": ["product_asin", "path_no", "category_id", "depth"],
}


def _text(v):
    return v.isoformat() if hasattr(v, "isoformat") else str(v)


def test_merged_tables(spark, merged_py):
    f, m = merged_py["folder"], merged_py["merged"]
    fns = {"product_groups": load.merge_groups, "products": load.add_placeholder_products,
           "similar_products": load.append_batch_similar, "reviews": load.append_batch_reviews,
           "categories": load.merge_categories, "category_paths": load.append_batch_category_paths,
           "path_nodes": load.append_batch_path_nodes}
    for t, fn in fns.items():
        assert norm(fn(spark, f).collect()) == norm(m[t]), t
    assert norm(load.upsert_products(spark, f).collect()) == norm(merged_py["upserted"])
    counts = {r["table_name"]: (r["rows_before"], r["rows_after"]) for r in load.merged_catalog_counts(spark, f).collect()}
    assert counts == {t: (len(merged_py["stored"][t]), len(m[t])) for t in CATALOG_TABLES}


def test_checks(spark, merged_py):
    f, m = merged_py["folder"], merged_py["merged"]
    want_keys = []
    for k in KEYS:
        idx = [COLS[k.table].index(c) for c in k.columns]
        cnt = collections.Counter(tuple(r[i] for i in idx) for r in m[k.table])
        want_keys += [(k.table, ",".join(k.columns), "|".join(_text(v) for v in key), n)
                      for key, n in cnt.items() if n > 1 and None not in key]
    assert norm(load.check_keys(spark, f).collect()) == norm(want_keys) and want_keys
    want_refs = []
    for r in REFERENCES:
        idx = [COLS[r.table].index(c) for c in r.columns]
        pidx = [COLS[r.parent].index(c) for c in r.parent_columns]
        parents = {tuple(p[i] for i in pidx) for p in m[r.parent]}
        cnt = collections.Counter(tuple(row[i] for i in idx) for row in m[r.table])
        want_refs += [(r.table, ",".join(r.columns), "|".join(_text(v) for v in key), n)
                      for key, n in cnt.items() if None not in key and key not in parents]
    assert norm(load.check_references(spark, f).collect()) == norm(want_refs)
    want_dom = collections.Counter()
    for t in CATALOG_TABLES:
        key_cols = {c for k in KEYS if k.table == t and (t, k.columns) != ("products", ("id",)) for c in k.columns}
        for row in m[t]:
            vals = dict(zip(COLS[t], row))
            for c in key_cols:
                want_dom[(t, "null_key", c)] += vals[c] is None
            for c in REQUIRED.get(t, ()):
                want_dom[(t, "null_required", c)] += vals[c] is None
            for c, w in WIDTHS.get(t, {}).items():
                want_dom[(t, "too_long", c)] += vals[c] is not None and len(vals[c]) > w
    want = [(t, rule, c, n) for (t, rule, c), n in want_dom.items() if n > 0]
    assert norm(load.check_domains(spark, f).collect()) == norm(want) and want
