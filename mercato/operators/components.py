"""Groups of nodes that links join, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, smallest): every node in ``links`` (a, b) with the smallest node that it is joined with, itself included.

    Each round first hangs the larger neighbours of a node, then the smaller ones, on the smallest node around it. The
    number of rounds grows with the logarithm of the longest chain, and rows never outnumber the links by much, however
    many neighbours a node has. The smallest neighbour is an aggregate, and Spark can split the joins on busy nodes.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    alone = ordered.where("a = b").select("a")
    edges, seen = ordered.where("a <> b").distinct().checkpoint(), None
    while True:
        around = edges.union(edges.select("b", "a"))
        lowest = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        outward = around.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = outward.groupBy("a").agg(F.min("b").alias("low"))
        inward = outward.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = inward.where("a <> b").distinct().checkpoint()
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:  # stars only: every node hangs on the smallest of its group
            found = edges.union(edges.select("b", "b")).union(alone.select("a", "a")).toDF("node", "smallest")
            return found.groupBy("node").agg(F.min("smallest").alias("smallest"))
        seen = state
