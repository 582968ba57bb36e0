"""Connected components of a graph given as links, on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node but the smallest of each component, which names it.

    Each round hangs a node's larger neighbours below its smallest one, and then its smaller ones
    too, until every component is a star. Rounds grow with the logarithm of the longest path.
    Neighbours are only reduced to a minimum, so a node may have any number of them. Each round is
    written to the checkpoint folder, so a lost executor costs no earlier round.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    edges = edges.where("node <> component").distinct().checkpoint()
    before = None
    while (now := _state(edges)) != before:
        before = now
        both = edges.union(edges.select("component", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        far = both.join(least, "node").where("other > node")
        far = far.select(F.col("other").alias("node"), F.least("node", "least").alias("other")).distinct()
        least = far.groupBy("node").agg(F.min("other").alias("least"))
        near = far.join(least, "node").where("other <> least").select(F.col("other").alias("node"), "least")
        edges = near.union(least).distinct().toDF("node", "component").checkpoint()
    return edges


def _state(edges: DataFrame) -> tuple:
    """Number and checksum of the edges; equal before and after a round that changed nothing."""
    mixed = F.xxhash64("node", "component")
    return tuple(edges.agg(F.count("*"), F.bit_xor(mixed), F.sum(F.pmod(mixed, F.lit(1 << 31)))).first())
