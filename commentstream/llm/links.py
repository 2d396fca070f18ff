"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentstream.llm.common import stored


def _to_smallest(neighbours: DataFrame, keep: Column) -> DataFrame:
    """Links each neighbour ``b`` of ``a`` that passes ``keep`` to the smallest of ``a`` and all its neighbours.

    The recoded join key gives the aggregate a shuffle of its own, so adaptive
    execution can split a node with very many links.
    """
    key = F.col("a").cast("string").alias("key")
    smallest = neighbours.groupBy("a").agg(F.least("a", F.min("b")).alias("least")).select(key, "least")
    joined = neighbours.select(key, "a", "b").join(smallest, "key")
    return joined.where(keep).select(F.col("b").alias("a"), F.col("least").alias("b"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it can reach) for every node of the links ``a``, ``b``.

    Each step is written to the checkpoint folder; only a count and a checksum
    reach the driver. The number of steps grows with the logarithm of the
    longest chain.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, F.col("b") > F.col("a")).where("a <> b").distinct()
        small = _to_smallest(large, F.lit(True)).unionByName(
            large.groupBy("a").agg(F.min("b").alias("b")))
        edges = stored(small.where("a <> b").distinct(), "links")
