"""Connected components of an undirected graph by alternating star contractions.

Every edge is kept as (hi, lo) with ``hi > lo``. A round first links each node's larger
neighbours to its smallest neighbour, then each node's smaller neighbours and itself to the
smallest of them. Both steps keep the components and only lower the ends of edges, so the
edges shrink to stars around each component's smallest node in a logarithmic number of
rounds, also for long chains. Rounds repeat until a round changes nothing: the loop has no
cap, so the components are always complete.

Only the edge table takes part. Minima are combined on each task before the shuffle, and a
popular node's edges meet a one-row side, which adaptive execution can split. The driver
learns one count and one checksum per round. Each round's edges are written to the shared
checkpoint folder, which keeps lineage and plan one round deep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import stored


def _large_star(edges: DataFrame) -> DataFrame:
    ends = edges.select(F.col("lo").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    ).unionByName(edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")))
    lowest = ends.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(lowest, edges["lo"] == lowest["u"]).select("hi", F.col("m").alias("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    siblings = edges.join(lowest, "hi").filter(F.col("lo") != F.col("m")).select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return siblings.unionByName(lowest.select("hi", F.col("m").alias("lo"))).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def component_roots(edges: DataFrame) -> DataFrame:
    """``edges`` (src, dst) to (node, component) for every node that is not its component's
    smallest; a node absent from the result is its own component."""
    pairs = (
        edges.filter(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
        .distinct()
    )
    current = stored(pairs)
    before, after = None, _fingerprint(current)
    while after != before and after[0] > 0:
        current = stored(_small_star(_large_star(current)))
        before, after = after, _fingerprint(current)
    return current.select(F.col("hi").alias("node"), F.col("lo").alias("component"))


def connected_components(spark: SparkSession, edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``edges`` (src, dst) and ``nodes`` (node) to (node, component, component_size), the
    component named by its smallest node in binary order."""
    labels = (
        nodes.select("node")
        .distinct()
        .join(component_roots(edges), "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("node", "component", "component_size")
