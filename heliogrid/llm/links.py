"""Iterative joins over link tables: chains of parents and connected components.

Every round is written to the shared checkpoint folder, so a lost executor costs one
round, and every join is many-to-one on narrow rows, which adaptive execution splits when
one node has very many links.  Nothing but a count and a hash sum reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliogrid.llm.frames import stored


def chain_roots(parents: DataFrame) -> DataFrame:
    """Follow ``parent`` upwards from every ``node``: ``node``, ``root``, ``depth``.

    A node without a parent (null) is its own root at depth 0.  Chains must not loop.
    Each round doubles the distance covered, so a chain of n links takes log2(n) rounds.
    """
    up = stored(parents.select(
        "node", F.coalesce("parent", "node").alias("root"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).cast("long").alias("depth")), "chains")
    while True:
        above = up.select(F.col("node").alias("root"), F.col("root").alias("next_root"),
                          F.col("depth").alias("more"))
        climbed = stored(up.join(above, "root").select(
            "node", F.col("next_root").alias("root"), (F.col("depth") + F.col("more")).alias("depth"),
            (F.col("next_root") != F.col("root")).alias("moved")), "chains")
        up = climbed.drop("moved")
        if climbed.filter("moved").isEmpty():
            return up


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of undirected links (``a``, ``b``) with its component's least node.

    Alternates two star contractions: each node hands its larger neighbours to its least
    neighbour, then its smaller ones, until the links are stars around the least nodes: no
    node then has both a smaller and a larger neighbour.
    Returns ``node``, ``component``; nodes without a link to another node do not appear.
    """
    edges = stored(edges.filter("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "components")
        edges = stored(both.filter("b > a").join(least, "a").select(
            F.col("b").alias("a"), F.col("least").alias("b")).distinct(), "components")
        least = stored(edges.groupBy("a").agg(F.min("b").alias("least")), "components")
        edges = stored(edges.join(least, "a").filter("b != least").select(
            F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))).distinct(), "components")
        if edges.select(F.col("b").alias("a")).join(edges, "a", "left_semi").isEmpty() and edges.count() == least.count():
            break
    labels = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels.unionByName(labels.select(F.col("component").alias("node"), "component").distinct())
