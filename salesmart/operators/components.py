"""Connected components of a large undirected graph with DataFrame operations.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): each round is a
few joins and aggregations by node, converges in O(log^2 n) rounds, and ends
with every component as a star around its smallest node; the loop stops as
soon as the edges have that shape. Each round's edges
are checkpointed to the shared checkpoint folder, which cuts the lineage and
lets a lost executor recompute only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import checkpoint_root


def _normalized(edges: DataFrame) -> DataFrame:
    """Undirected edges as (u, v) with u > v, without duplicates or self loops."""
    return edges.where(F.col("u") != F.col("v")).select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every strictly larger neighbour of u to the smallest node of u's neighbourhood."""
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    out = both.where(F.col("v") > F.col("u")).join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _normalized(out)


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    low = edges.groupBy("u").agg(F.min("v").alias("m"))
    joined = edges.join(low, "u")
    out = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        low.select("u", F.col("m").alias("v")))
    return _normalized(out)


def _is_star_forest(edges: DataFrame) -> bool:
    """True when each node has at most one smaller neighbour and no smaller neighbour has one of its own.

    Normalized edges (u > v) then form stars around each component's smallest
    node. That is the fixed point of the large-star / small-star rounds, so the
    components are final; checking it needs no extra round.
    """
    forked = edges.groupBy("u").agg(F.count(F.lit(1)).alias("links")).where(F.col("links") > 1)
    if forked.limit(1).count() > 0:
        return False
    chained = edges.select(F.col("v").alias("u")).join(edges.select("u"), "u", "left_semi")
    return chained.limit(1).count() == 0


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """(node, component) where component is the smallest node of the node's component.

    `edges` has columns `u` and `v` of one orderable type; `nodes` (column
    `node`) adds isolated nodes, which form components of their own.
    """
    checkpoint_root(edges.sparkSession)
    current = _normalized(edges).checkpoint(eager=True)
    while not _is_star_forest(current):
        current = _small_star(_large_star(current)).checkpoint(eager=True)
    labels = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = current.select(F.col("v").alias("node")).distinct().join(labels, "node", "left_anti").select(
        "node", F.col("node").alias("component"))
    labeled = labels.unionByName(roots)
    if nodes is not None:
        lonely = nodes.select("node").distinct().join(labeled, "node", "left_anti").select(
            "node", F.col("node").alias("component"))
        labeled = labeled.unionByName(lonely)
    return labeled
