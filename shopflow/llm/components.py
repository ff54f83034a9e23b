"""Connected components of a graph given as links, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.storage import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (``u``, ``v``; comparable, not NULL) with the smallest node it reaches.

    Returns ``node`` and ``component`` for the nodes that have a link. Each round hangs the
    larger neighbours of a node under its smallest one, then the smaller ones, until only
    stars are left; the number of rounds grows with the logarithm of the longest path. No
    node's neighbours are gathered: the smallest comes from an aggregation that combines
    before the shuffle. Each round reads the stored result of the one before.
    """
    links = stored(links.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                   .distinct())
    while True:
        near = _both_ways(links)
        low = near.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = near.filter("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        large = stored(large.distinct())
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = (large.join(low, "u").filter("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .unionByName(low.select("u", F.col("low").alias("v"))).distinct())
        after = stored(small)
        # Stars are left when no node has two parents and no parent has one of its own.
        parents = after.groupBy("u").agg(F.count("*").alias("n"))
        deep = after.select(F.col("v").alias("u")).join(parents, "u", "left_semi")
        links = after
        if parents.filter("n > 1").isEmpty() and deep.isEmpty():
            break
    root = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(root)
