"""Connected components of an undirected graph held as DataFrames.

Alternating large-star and small-star steps: each step points a node's
neighbours at the smallest node among them, so paths and hubs alike collapse
into stars within a number of rounds that grows with the logarithm of the
graph's size.  The loop ends only when a round changes nothing.  Spark's
driver sees one count and one checksum per round; each round's links are
written to the shared checkpoint folder, so the lineage stays short and a lost
executor re-reads a stored round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..session import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    least = both.groupBy("hi").agg(F.min("lo").alias("least"))
    return (both.where(F.col("lo") > F.col("hi")).join(least, "hi")
            .select(F.col("lo").alias("hi"), F.least("least", "hi").alias("lo")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    least = links.groupBy("hi").agg(F.min("lo").alias("least"))
    moved = links.join(least, "hi").where(F.col("lo") != F.col("least"))
    return (least.select("hi", F.col("least").alias("lo"))
            .unionByName(moved.select(F.col("lo").alias("hi"), F.col("least").alias("lo")))
            .distinct())


def component_links(edges: DataFrame) -> DataFrame:
    """``edges(src, dst)`` -> ``(node, component)`` for every node that an edge
    joins to a smaller one; the smallest node of a component has no row."""
    spark = edges.sparkSession
    e = edges.where(F.col("src") != F.col("dst"))
    links = stored(e.select(F.greatest("src", "dst").alias("hi"),
                            F.least("src", "dst").alias("lo")).distinct(), "links")
    before = None
    while True:
        seen = Observation()
        step = _small_star(_large_star(links)).observe(
            seen, F.count(F.lit(1)).alias("n"),
            F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)")).alias("sum"))
        links = stored(step, "links")
        now = (seen.get["n"], seen.get["sum"])
        if now == before or not now[0]:
            return links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
        before = now


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(node)`` and ``edges(src, dst)`` -> ``(node, component)`` where
    component is the smallest node reachable from it (string order is code
    point order).  Edges whose ends are not nodes are ignored."""
    n = nodes.select("node").distinct()
    e = (edges.join(n.withColumnRenamed("node", "src"), "src", "left_semi")
         .join(n.withColumnRenamed("node", "dst"), "dst", "left_semi"))
    return (n.join(component_links(e), "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
