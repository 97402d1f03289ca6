"""Distributed running aggregates over an ordered key.

Cutting a dump into records needs, for every line, the nearest record start
at or before it and running counts of path and review lines. A window over a
whole file would run in one task, and one file may hold most of the data. The
scan below splits the order key into fixed-size buckets, so every task holds a
bounded slice whatever the skew between files:

1. a window per (group, bucket) gives running values inside the bucket;
2. an aggregate per (group, bucket) gives one row per bucket, and a window over
   those small rows gives the carry-in from all earlier buckets;
3. a join on (group, bucket) combines the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    maxes: dict[str, Column],
    sums: dict[str, Column],
    bucket_size: int = 1 << 18,
    inclusive: bool = True,
) -> DataFrame:
    """Add running ``max`` and ``sum`` columns ordered by ``order_col``.

    ``order_col`` must be an integer key, unique within a group.
    Each output column is the aggregate over the rows of the same group whose
    key is at most (``inclusive``) or below the current row's key.
    """
    group_cols = list(group_cols)
    bcol = "__bucket"
    keyed = df.withColumn(bcol, F.floor(F.col(order_col) / F.lit(bucket_size)))

    inner = Window.partitionBy(*group_cols, bcol).orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    local = keyed.select(
        "*",
        *[F.max(e).over(inner).alias(f"__in_{n}") for n, e in maxes.items()],
        *[F.sum(e).over(inner).alias(f"__in_{n}") for n, e in sums.items()],
    )

    per_bucket = keyed.groupBy(*group_cols, bcol).agg(
        *[F.max(e).alias(f"__b_{n}") for n, e in maxes.items()],
        *[F.sum(e).alias(f"__b_{n}") for n, e in sums.items()],
    )
    before = Window.partitionBy(*group_cols).orderBy(bcol).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(
        *group_cols,
        bcol,
        *[F.max(f"__b_{n}").over(before).alias(f"__c_{n}") for n in maxes],
        *[F.sum(f"__b_{n}").over(before).alias(f"__c_{n}") for n in sums],
    )

    joined = local.join(carry, on=[*group_cols, bcol], how="inner")
    out_cols = [F.col(c) for c in df.columns]
    out_cols += [F.greatest(F.col(f"__in_{n}"), F.col(f"__c_{n}")).alias(n) for n in maxes]
    out_cols += [(F.coalesce(F.col(f"__in_{n}"), F.lit(0)) + F.coalesce(F.col(f"__c_{n}"), F.lit(0))).alias(n)
                 for n in sums]
    return joined.select(*out_cols)
