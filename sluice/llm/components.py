"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of ``links`` (a long, b long) its component.

    Returns (node, component) with the smallest node of the component; nodes
    without a link to another node do not appear.  Alternates two steps until
    the links stop changing: every node sends its larger neighbours to its
    smallest one, then its smaller neighbours.  A node with very many links
    only ever contributes a minimum and join rows, never a list.
    """
    edges = stored(links.where("a <> b")
                   .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                   .distinct(), "links")
    before = None
    while True:
        edges = stored(_small_star(_large_star(edges)), "links")
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(hi, lo))")).first()
        if state == before or state[0] == 0:
            break
        before = state
    return (edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
            .unionByName(edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")))
            .distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (both.where("v > u").join(least, "u")
            .select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = (edges.join(least, "hi").where("lo <> m")
             .select(F.col("lo").alias("hi"), F.col("m").alias("lo")))
    return moved.unionByName(least.select("hi", F.col("m").alias("lo"))).distinct()
