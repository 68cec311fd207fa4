"""Connected components of a bipartite graph between nodes and link keys.

Nodes sharing a link key are connected.  Each key first becomes a star: an
edge from each of its nodes to its smallest node (one aggregate per key,
never a list of node pairs).  The node graph is then contracted by the
alternating large-star / small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014), with edges stored as
(u, v), u > v:

* large-star: every node links its larger neighbours to the smallest node of
  its neighbourhood (itself included);
* small-star: every node links itself and its smaller neighbours to the
  smallest of those.

Both keep the components and never grow the edge count.  They end with each
component a star around its smallest node, in O(log^2 n) rounds even on a long
chain, where label propagation needs as many rounds as the chain is long.
Each step is a min aggregate (combined map-side, so a node with a third of
all edges leaves each map task as one row) and a join back to the edges.

Each round's edges are written to the shared scratch folder, which cuts the
lineage and lets a lost executor recompute one round, not all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starmart.session import fresh_path


def large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its closed neighbourhood."""
    larger = edges.select(F.col("v").alias("a"), F.col("u").alias("b"))
    smaller = edges.groupBy(F.col("u").alias("a")).agg(F.min("v").alias("m"))
    # A node without smaller neighbours is the smallest of its neighbourhood itself.
    return larger.join(smaller, "a", "left").select(F.col("b").alias("u"), F.coalesce("m", "a").alias("v"))


def small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    leaves = edges.join(smallest, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return leaves.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct()


def stars(edges: DataFrame) -> DataFrame:
    """Contract the graph to one edge (u, v) from each node to the smallest node of its component.

    ``edges`` has columns ``u`` and ``v`` with u > v.  The smallest node itself and
    nodes without edges have no row in the result.
    """
    spark = edges.sparkSession
    path = fresh_path(spark, "components")
    before, r = None, 0
    while True:
        seen = Observation(f"components round {r}")
        marks = F.xxhash64("u", "v").cast("decimal(38,0)")
        edges.observe(seen, F.count(F.lit(1)).alias("edges"), F.sum(marks).alias("marks")).write.parquet(f"{path}/round={r}")
        edges = spark.read.schema(edges.schema).parquet(f"{path}/round={r}")
        # A round that keeps exactly the edges it was given has found nothing left to contract.
        if seen.get == before or seen.get["edges"] == 0:
            return edges
        before, r = seen.get, r + 1
        edges = small_star(large_star(edges))


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label each node with the smallest node of its component.

    ``nodes`` has one column ``node``; ``links`` has columns ``node`` and
    ``key`` (a node may have several keys).  Returns ``node`` and ``component``.
    """
    memberships = links.select("node", "key").distinct()
    key_min = memberships.groupBy("key").agg(F.min("node").alias("v"))
    edges = memberships.join(key_min, "key").where(F.col("node") != F.col("v")).select(
        F.col("node").alias("u"), "v"
    ).distinct()
    found = stars(edges).select(F.col("u").alias("node"), F.col("v").alias("root"))
    return (
        nodes.select("node")
        .distinct()
        .join(found, "node", "left")
        .select("node", F.coalesce("root", "node").alias("component"))
    )
