"""Declared schemas and integrity metadata of the seven catalog tables.

The catalog is normalised: groups, products, directed similar-product links,
reviews, categories, category paths and the nodes of each path. Parquet does
not enforce keys, references or widths, so they are declared here and checked
by set-based Spark jobs (see ``shelfspark.operators.integrity``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Table names in load order: parents before the children that reference them.
CATALOG_TABLES = (
    "product_groups",
    "products",
    "similar_products",
    "reviews",
    "categories",
    "category_paths",
    "path_nodes",
)

DUMP_LINES = "dump_lines"
CRAWL_LINES = "crawl_lines"


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DateType()

SCHEMAS: dict[str, T.StructType] = {
    "product_groups": _schema(("name", S)),
    "products": _schema(("asin", S), ("id", L), ("title", S), ("salesrank", I), ("group_name", S)),
    "similar_products": _schema(("product_asin", S), ("similar_asin", S)),
    "reviews": _schema(
        ("product_asin", S),
        ("review_date", D),
        ("customer_id", S),
        ("review_no", I),
        ("rating", I),
        ("votes", I),
        ("helpful", I),
    ),
    "categories": _schema(("id", L), ("name", S)),
    "category_paths": _schema(("product_asin", S), ("path_no", I)),
    "path_nodes": _schema(("product_asin", S), ("path_no", I), ("category_id", L), ("depth", I)),
    DUMP_LINES: _schema(("line_id", L), ("file_name", S), ("line_no", L), ("line", S)),
    CRAWL_LINES: _schema(("line_id", L), ("crawl_date", D), ("file_name", S), ("line_no", L), ("line", S)),
}


@dataclass(frozen=True)
class Key:
    table: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class Reference:
    table: str
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]


# Primary keys, plus the unique product id (any number of NULL ids is allowed).
KEYS: tuple[Key, ...] = (
    Key("product_groups", ("name",)),
    Key("products", ("asin",)),
    Key("products", ("id",)),
    Key("similar_products", ("product_asin", "similar_asin")),
    Key("reviews", ("review_date", "product_asin", "customer_id", "review_no")),
    Key("categories", ("id",)),
    Key("category_paths", ("product_asin", "path_no")),
    Key("path_nodes", ("product_asin", "path_no", "category_id")),
)

# Foreign keys; a reference with a NULL part passes.
REFERENCES: tuple[Reference, ...] = (
    Reference("products", ("group_name",), "product_groups", ("name",)),
    Reference("similar_products", ("product_asin",), "products", ("asin",)),
    Reference("similar_products", ("similar_asin",), "products", ("asin",)),
    Reference("reviews", ("product_asin",), "products", ("asin",)),
    Reference("category_paths", ("product_asin",), "products", ("asin",)),
    Reference("path_nodes", ("product_asin", "path_no"), "category_paths", ("product_asin", "path_no")),
    Reference("path_nodes", ("category_id",), "categories", ("id",)),
)

# Maximum widths in characters (Unicode code points) of the text columns.
WIDTHS: dict[str, dict[str, int]] = {
    "product_groups": {"name": 50},
    "products": {"asin": 10, "title": 500, "group_name": 50},
    "similar_products": {"product_asin": 10, "similar_asin": 10},
    "reviews": {"product_asin": 10, "customer_id": 14},
    "categories": {"name": 100},
    "category_paths": {"product_asin": 10},
    "path_nodes": {"product_asin": 10},
}

# Columns declared NOT NULL that are not part of a key.
REQUIRED: dict[str, tuple[str, ...]] = {
    "reviews": ("rating", "votes", "helpful"),
    "path_nodes": ("depth",),
}


def key_columns(table: str) -> tuple[str, ...]:
    """Primary key of a table (the first declared key)."""
    return next(k.columns for k in KEYS if k.table == table)
