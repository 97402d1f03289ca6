"""Shared test helpers: DuckDB views, row normalisation and small catalogs."""

from __future__ import annotations

import datetime as dt

import duckdb

from shelfspark.schema import CATALOG_TABLES, DUMP_LINES, SCHEMAS


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in (*CATALOG_TABLES, DUMP_LINES):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def norm(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(round(x, digits) if isinstance(x, float) else x for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def write_tables(spark, folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write small tables (rows in declared column order) as a data folder."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    return folder


def dump_rows(text: str, file_name: str = "dump.txt", first_line_id: int = 0) -> list[tuple]:
    """dump_lines rows for a text: (line_id, file_name, line_no, line)."""
    return [(first_line_id + i, file_name, i + 1, line) for i, line in enumerate(text.split("\n"))]


def empty_catalog_rows() -> dict[str, list[tuple]]:
    return {t: [] for t in CATALOG_TABLES}


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)
