"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.llm.batches import stored

SHARES = 8  # into which the edges of each node are dealt


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with ``m``, the smallest of u and all its neighbours.

    A node may have very many edges, so they meet ``m`` in several tasks."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select(
        "u", F.least("u", "m").alias("m"), F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share"))
    dealt = edges.withColumn("share", F.pmod(F.hash("v"), F.lit(SHARES)))
    return dealt.join(least.hint("merge"), ["u", "share"]).drop("share")


def components(links: DataFrame) -> DataFrame:
    """Component of every node of an undirected link table with long columns
    ``u`` and ``v``.

    Returns ``node`` and ``root``, the smallest node it is linked to over any
    number of links, for every node but the roots.  Each pass turns the neighbours of a node
    towards the smallest one, first the larger then the smaller neighbours, so the number of passes
    grows with the logarithm of the longest chain, and neither a task nor the driver holds a component.
    """
    edges = stored(links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _least_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _least_neighbour(large)
        turned = (small.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                  .unionByName(small.select("u", F.col("m").alias("v"))).distinct())
        edges = stored(turned, "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now
