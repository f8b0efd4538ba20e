"""Connected components of a table of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.session import checkpoint_root


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))


def _is_contracted(edges: DataFrame) -> bool:
    """Whether every id points at one other, at which none but others point."""
    ends = edges.select(F.col("u").alias("id"), F.lit(1).alias("out")).unionByName(
        edges.select(F.col("v").alias("id"), F.lit(0).alias("out")))
    return ends.groupBy("id").agg(F.sum("out").alias("out"), F.min("out").alias("least")) \
        .where("out > 1 OR (out = 1 AND least = 0)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every id in ``links``.

    ``links`` has ``a`` and ``b``; direction, repeated links and links to oneself don't matter.
    Each round points larger neighbours, then smaller ones, at the least neighbour, until
    every id points at its component's smallest.  Rounds are written to the shared
    checkpoint folder.
    """
    checkpoint_root(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    while not _is_contracted(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_least_neighbour(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        large = large.where("u <> v").distinct()
        least = _least_neighbour(large)
        small = large.join(least, "u").where("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v"))
        edges = small.unionByName(least.select("u", F.col("least").alias("v"))).where("u <> v").distinct().checkpoint()
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots)
