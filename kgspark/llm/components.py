"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgspark.config import store_round


def _contract(neighbours: DataFrame) -> DataFrame:
    """Link every neighbour ``b`` of a node ``a``, and ``a`` itself, to their smallest node."""
    lowest = neighbours.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    moved = neighbours.join(lowest, "a")
    to_lowest = moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
    return to_lowest.unionByName(lowest.withColumnRenamed("low", "b"))


def connected_components(links: DataFrame) -> DataFrame:
    """For every node in ``links`` (``a, b``, any comparable type) the smallest node it is
    connected to: ``node, component``.

    Each round first links the larger neighbours of every node to the smallest node nearby,
    then does the same with the smaller ones. Both keep components whole and turn each into
    a star within a number of rounds that grows with the logarithm of its size. A round is
    stored in the shared folder, and the loop ends when the links no longer change.
    """
    edges = store_round(links.where("a <> b").select("a", "b").distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(
            F.col("b").alias("a"), F.col("low").alias("b")
        )
        small = _contract(large.where("a <> b").distinct())
        edges = store_round(small.where("a <> b").distinct())
        now = edges.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if now == state:
            break
        state = now
    centres = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)
