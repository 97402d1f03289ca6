"""Iterative graph algorithms over edge DataFrames.

Each round is a set of joins and aggregations; the driver only decides when to
stop from one or two numbers per round. Each round is written below
``spark.checkpoint.dir``, so a lost executor recomputes at most one round, never
the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.sources.scratch import Scratch


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 500) -> DataFrame:
    """Weakly connected components by minimum-label propagation with pointer jumping.

    ``nodes``: one column ``node``; ``edges``: ``src``, ``dst`` (direction ignored).
    Returns ``node``, ``component`` (the smallest node of its component).
    Every label is a node of the same component and only ever decreases, so
    the fixed point gives each node its component's minimum.
    """
    und = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    scratch = Scratch(nodes.sparkSession, "components")
    und = scratch.keep(und.where(F.col("src") != F.col("dst")).distinct())
    labels = scratch.keep(nodes.select("node", F.col("node").alias("label")).distinct())
    for _ in range(max_rounds):
        # Smallest label among each node's neighbours (pre-aggregated per node).
        offered = und.join(labels.select(F.col("node").alias("src"), "label"), "src").groupBy(
            F.col("dst").alias("node")).agg(F.min("label").alias("offer"))
        step = labels.join(offered, "node", "left").select(
            "node", F.col("label").alias("old"), F.least("label", F.coalesce("offer", "label")).alias("label"))
        # Pointer jumping: adopt the label of one's label.
        jump = step.alias("a").join(step.alias("b"), F.col("a.label") == F.col("b.node"), "left").select(
            F.col("a.node").alias("node"), F.col("a.old").alias("old"),
            F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label"))
        before, labels = labels, scratch.keep(jump)
        scratch.drop(before)
        if labels.where(F.col("label") != F.col("old")).limit(1).count() == 0:
            break
    else:
        raise RuntimeError(f"components not complete after {max_rounds} rounds")
    scratch.drop(und)
    return labels.select("node", F.col("label").alias("component"))


def reachable_within(edges: DataFrame, start: str, k: int) -> DataFrame:
    """Nodes reachable from ``start`` by 1 to ``k`` directed edges, with the shortest hop count.

    Breadth-first: each round joins only the newly reached frontier with the
    edges, and an anti-join keeps nodes already reached out of it.
    """
    spark = edges.sparkSession
    visited = spark.createDataFrame([(start, 0)], "node string, hops int")
    frontier = visited.select("node")
    for hop in range(1, k + 1):
        nxt = frontier.join(edges, frontier["node"] == edges["src"]).select(F.col("dst").alias("node")).distinct()
        nxt = nxt.join(visited, "node", "left_anti").cache()
        if nxt.limit(1).count() == 0:
            break
        visited = visited.unionByName(nxt.select("node", F.lit(hop).alias("hops"))).cache()
        frontier = nxt
    return visited.where(F.col("hops") > 0)


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-8,
             max_rounds: int = 500, check_every: int = 3) -> DataFrame:
    """Scores of the fixed point r(v) = (1-d)/N + d * (inflow(v) + dangling/N).

    ``nodes``: ``node``; ``edges``: ``src``, ``dst`` between known nodes.
    The mass of nodes without outgoing edges is spread over all nodes, so the
    scores sum to 1. Iterates until no score changes by more than ``tol`` of itself.

    Each round is one action: the dangling mass of the previous round enters
    as a scalar subquery instead of a value collected by the driver, and the
    round is written. Rounds move numbers instead of node names, which are met
    again at the end. Convergence is checked every ``check_every`` rounds.
    """
    scratch = Scratch(nodes.sparkSession, "pagerank")
    names = scratch.keep(nodes.select("node").distinct().withColumn("id", F.monotonically_increasing_id()))
    n = names.count()
    links = scratch.keep(edges.join(names.select(F.col("node").alias("src"), F.col("id").alias("from")), "src").join(
        names.select(F.col("node").alias("dst"), F.col("id").alias("to")), "dst").select("from", "to"))
    out_deg = links.groupBy(F.col("from").alias("id")).agg(F.count(F.lit(1)).alias("out"))
    # ``out`` is NULL for nodes without outgoing edges.
    ranks = scratch.keep(names.select("id").join(out_deg, "id", "left").select("id", "out", F.lit(1.0 / max(n, 1)).alias("r"), F.lit(1.0 / max(n, 1)).alias("old")))
    for round_no in range(1, max_rounds + 1):
        dangling = ranks.where(F.col("out").isNull()).agg(F.coalesce(F.sum("r"), F.lit(0.0))).scalar()
        flow = links.join(ranks.where("out is not null").select(F.col("id").alias("from"), (F.col("r") / F.col("out")).alias("share")),
                          "from").groupBy(F.col("to").alias("id")).agg(F.sum("share").alias("inflow"))
        teleport = F.lit((1.0 - damping) / max(n, 1)) + F.lit(damping / max(n, 1)) * dangling
        before, ranks = ranks, scratch.keep(ranks.join(flow, "id", "left").select(
            "id", "out", (teleport + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("r"),
            F.col("r").alias("old")))
        scratch.drop(before)
        if round_no % check_every == 0:
            delta = ranks.agg(F.max(F.abs(F.col("r") - F.col("old")) / F.col("r"))).first()[0]
            if delta is None or delta < tol:
                break
    else:
        raise RuntimeError(f"scores still change after {max_rounds} rounds")
    return names.join(ranks, "id").select("node", F.col("r").alias("score"))
