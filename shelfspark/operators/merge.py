"""Set-based merge operators: how a batch enters a stored table.

Parquet has no MERGE, so each rule is an anti-join plus a union. The batch is
reduced to one row per key before it meets the stored table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows unchanged plus batch rows whose key is not stored (the stored row wins)."""
    new = batch.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new.select(*target.columns))


def upsert_latest(target: DataFrame, batch: DataFrame, key: str, order_col: str) -> DataFrame:
    """Per key, the batch row with the greatest ``order_col`` replaces the stored row.

    All non-key columns are replaced, NULLs included. ``max_by`` is an
    aggregate with map-side combining, so a key repeated many times in the
    batch costs one row per task before the shuffle.
    """
    value_cols = [c for c in target.columns if c != key]
    winners = batch.groupBy(key).agg(F.max_by(F.struct(*value_cols), order_col).alias("w")).select(
        key, *[F.col(f"w.{c}").alias(c) for c in value_cols])
    kept = target.join(winners.select(key), key, "left_anti")
    return kept.unionByName(winners.select(*target.columns))


def add_placeholders(products: DataFrame, targets: DataFrame, key: str = "asin") -> DataFrame:
    """Add a key-only row for every distinct target code not yet present."""
    missing = targets.where(F.col(key).isNotNull()).distinct().join(products.select(key), key, "left_anti")
    filler = [F.lit(None).cast(products.schema[c].dataType).alias(c) for c in products.columns if c != key]
    return products.unionByName(missing.select(key, *filler).select(*products.columns))


def append(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Multiset union: duplicates are kept and reported by the key checks."""
    return target.unionByName(batch.select(*target.columns))
