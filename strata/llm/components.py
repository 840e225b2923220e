"""Connected components of large graphs by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.storage.scratch import Scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach.

    ``edges`` has two long columns ``a`` and ``b``; order, repeats and loops do
    not matter, and rows with a null end are ignored.  Returns ``node, root`` for
    every node that has a link to another one.  A round links the larger
    neighbours of every node, then its smaller ones, to the smallest node around
    it; the number of rounds grows with the logarithm of the longest path.
    Every half round is one minimum per node, combined before the shuffle, and a
    join of two stored tables, which Spark can split at a node with many links.
    """
    rounds = Scratch(edges.sparkSession)
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    pairs = rounds.cut(pairs)
    before = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = rounds.cut(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
        large = (
            both.join(least, "u").where("v > u and v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        )
        large = rounds.cut(large)
        least = rounds.cut(large.groupBy("u").agg(F.min("v").alias("m")))
        small = large.join(least, "u").select(F.greatest("v", "m").alias("u"), "m").where("u <> m")
        own = least.select("u", "m")
        pairs = rounds.cut(small.unionByName(own).distinct().select("u", F.col("m").alias("v")))
        now = tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == before:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                pairs.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
            )
        before = now
