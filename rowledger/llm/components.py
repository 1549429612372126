"""Connected components of a large graph, by joins that Spark spreads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node that it can reach) of every node in ``edges`` (``a``, ``b``).

    Each round links all neighbours of a node, and the node, to the smallest of
    them, first upwards, then downwards, until no link changes; the number of
    rounds grows with the logarithm of the longest chain. Links are checkpointed
    in the shared folder, so lost executors cost no earlier round.
    """
    scratch_root(edges.sparkSession)  # makes sure that there is a checkpoint folder
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("low")).withColumn("low", F.least("node", "low"))
        up = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        up = up.where("node <> root").distinct()
        low = up.groupBy("node").agg(F.min("root").alias("low"))
        ends = F.explode(F.array("node", "root")).alias("node")
        links = up.join(low, "node").select(ends, F.col("low").alias("root")).where("node <> root").distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.union(links.select("root", "root")).distinct()
