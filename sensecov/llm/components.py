"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensecov.llm.shared import settled


def components(links: DataFrame) -> DataFrame:
    """One row per linked node: node, component (the smallest node that it reaches).

    ``links`` holds pairs (a, b) of ids in either direction, repeats allowed;
    links of a node to itself or to null say nothing. Nodes without links do
    not appear in the result.

    Every turn points all neighbours of a node, then all its smaller ones, at
    the smallest among them, until only stars around the smallest nodes are
    left. A turn at least halves long chains, and its tables never outgrow the
    links. Minima are taken before the shuffle and joined back, so that a node
    with very many links can be spread over several tasks.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges, before = settled(links.distinct()), None
    while True:
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        edges = settled(small.distinct())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            found = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            return found.union(edges.select("v", "v").distinct())
        before = now
