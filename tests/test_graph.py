"""Graph queries against plain Python versions on the sample catalog."""

from __future__ import annotations

import collections

import duckdb
import numpy as np
import pytest

from shelfspark.operators import graph


def _graph(folder):
    nodes = [r[0] for r in duckdb.sql(f"SELECT asin FROM '{folder}/products.parquet'").fetchall()]
    edges = duckdb.sql(f"SELECT product_asin, similar_asin FROM '{folder}/similar_products.parquet'").fetchall()
    known = set(nodes)
    return nodes, [(a, b) for a, b in edges if a in known and b in known]


def test_unfinished_components_raise(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)], "src long, dst long")
    nodes = spark.range(41).withColumnRenamed("id", "node")
    with pytest.raises(RuntimeError):
        graph.connected_components(nodes, edges, max_rounds=1)


def test_size_estimates_do_not_grow_with_the_rounds(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(300)], "src long, dst long")
    found = graph.connected_components(spark.range(301).withColumnRenamed("id", "node"), edges)
    assert found.where("component = 0").count() == 301
    # Spark plans the next step by this estimate; one that multiplies every round takes ever longer to work out.
    assert int(str(found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) < 1 << 20


def test_rank_rounds_move_numbers_instead_of_names(spark, monkeypatch):
    written, keep = [], graph.Scratch.keep
    monkeypatch.setattr(graph.Scratch, "keep", lambda self, df: written.append(dict(df.dtypes)) or keep(self, df))
    nodes = spark.createDataFrame([("a",), ("b",), ("c",)], "node string")
    scores = dict(map(tuple, graph.pagerank(nodes, spark.createDataFrame([("a", "b"), ("b", "a")], "src string, dst string")).collect()))
    assert abs(sum(scores.values()) - 1) < 1e-9 and scores["a"] == pytest.approx(scores["b"]) and scores["c"] < scores["a"]
    assert len(written) > 3 and [kinds for kinds in written if "string" in kinds.values()] == written[:1]
