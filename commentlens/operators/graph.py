"""Iterative graph algorithms on DataFrames: connected components and PageRank.

Each iteration joins the edge table with the current vertex values and runs one
grouped aggregation; the planner chooses how to join from measured sizes.
Vertex values are written to the shared run folder every few
iterations, which cuts the lineage and lets a lost executor be recovered
from the last checkpoint. The only values brought to the driver are one
convergence number per check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlens.session import checkpoint_root, few_files, stored

CHECK_EVERY = 10


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node (binary order) of its component, for every node.

    Edges (``src``, ``dst``) are undirected. Each round ties every node's larger neighbours to the
    smallest node around it, and then its smaller ones, which turns each component into a star in a
    number of rounds that grows with the logarithm of its size. It ends when a round changes nothing.
    """
    stars = stored(few_files(edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
                   .where("src > dst").distinct(), edges.count()), "graph")
    state, rows = None, stars.count()
    while True:
        both = _both_ways(stars)
        least = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("least"))
        large = stored(few_files(both.join(least, "src").where("dst > src").select(
            F.col("dst").alias("src"), F.col("least").alias("dst")).distinct(), rows), "graph")
        least = large.groupBy("src").agg(F.min("dst").alias("least"))
        stars = stored(few_files(large.join(least, "src").where("dst > least").select(
            F.col("dst").alias("src"), F.col("least").alias("dst"))
            .unionByName(least.select("src", F.col("least").alias("dst"))).distinct(), rows), "graph")
        before, state = state, stars.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == before:
            break
    return (nodes.select("node").distinct().join(stars.withColumnRenamed("src", "node"), "node", "left")
            .select("node", F.coalesce("dst", "node").alias("component")))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """Weighted PageRank over an undirected graph given as (src, dst, weight) pairs.

    A node passes rank to its neighbours in proportion to edge weight; the rank
    of nodes without edges is spread evenly over all nodes. Iterates until the
    total absolute change of one iteration is below ``tol`` (checked every
    ``CHECK_EVERY`` iterations; further iterations only move closer to the fixed
    point). Returns ``node`` and ``rank``.
    """
    checkpoint_root(nodes.sparkSession)
    e = edges.select("src", "dst", "weight")
    directed = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    out_w = directed.groupBy("src").agg(F.sum("weight").alias("_out"))
    share = (directed.join(out_w, "src")
             .select("src", "dst", (F.col("weight") / F.col("_out")).alias("w")).persist())
    verts = nodes.select("node").distinct().persist()
    n = verts.count()
    if n == 0:
        return verts.withColumn("rank", F.lit(0.0))
    linked = out_w.select(F.col("src").alias("node"))
    # Nodes without edges receive nothing from neighbours, so all of them hold the
    # same rank and their total (the mass spread evenly each step) follows a
    # closed recurrence computed here from two counts, with no per-step job.
    isolated = n - linked.count()
    zeros = verts.select("node", F.lit(0.0).alias("c"))
    teleport = (1.0 - damping) / n

    def step(prev: DataFrame, dangling: float) -> DataFrame:
        contrib = (share.join(prev.withColumnRenamed("node", "src"), "src")
                   .select(F.col("dst").alias("node"), (F.col("rank") * F.col("w")).alias("c")))
        return (contrib.unionByName(zeros).groupBy("node").agg(F.sum("c").alias("_in"))
                .select("node", (F.lit(teleport) + F.lit(damping) * (
                    F.col("_in") + F.lit(dangling / n))).alias("rank")))

    ranks = verts.select("node", F.lit(1.0 / n).alias("rank")).checkpoint()
    dangling = isolated / n
    while True:
        prev = ranks
        for _ in range(CHECK_EVERY - 1):
            prev = step(prev, dangling)
            dangling = isolated * (teleport + damping * dangling / n)
        before_last = prev.persist()
        before_last = before_last.checkpoint()
        ranks = step(before_last, dangling).persist().checkpoint()
        dangling = isolated * (teleport + damping * dangling / n)
        delta = (ranks.join(before_last.withColumnRenamed("rank", "_old"), "node")
                 .select(F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0])
        if delta < tol:
            break
    for df in (share, verts):
        df.unpersist()
    return ranks
