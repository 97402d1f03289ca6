"""Operators checked against plain Python versions on small made-up rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shelfspark.operators.scan import running_aggregates


def test_running_aggregates_match_python(spark):
    rng = random.Random(7)
    rows = []
    for g in ("a", "b", "hot"):
        n = 300 if g == "hot" else rng.randint(1, 40)
        for k in rng.sample(range(1000), n):
            rows.append((g, k, rng.choice([None, rng.randint(-50, 50)])))
    df = spark.createDataFrame(rows, "g string, k long, v int")
    for inclusive in (True, False):
        out = running_aggregates(df, ["g"], "k", maxes={"mx": F.col("v")}, sums={"sm": F.coalesce("v", F.lit(0))},
                                 bucket_size=16, inclusive=inclusive).collect()
        got = {(r["g"], r["k"]): (r["mx"], r["sm"]) for r in out}
        assert len(got) == len(rows)
        for g, k, _ in rows:
            prior = [v for gg, kk, v in rows if gg == g and (kk <= k if inclusive else kk < k)]
            vals = [v for v in prior if v is not None]
            assert got[(g, k)] == (max(vals) if vals else None, sum(vals))
