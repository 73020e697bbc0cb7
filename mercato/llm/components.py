"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.scratch import Scratch


def components(links: DataFrame, scratch: Scratch, name: str = "components") -> DataFrame:
    """(id, component_id) for every id in ``links`` (columns a, b); the component is its smallest id.

    Alternates two steps that hang each node's neighbours on the smallest of them, first the larger
    neighbours and then the smaller ones, until every node hangs on its component's smallest id. The
    number of steps grows with the logarithm of the longest chain. Each step is stored before the next.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before, step = scratch.keep(edges, f"{name}-0"), None, 0
    while True:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.where("a <> b").distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        hung = larger.join(low, "a")
        smaller = hung.select(F.col("b").alias("a"), F.col("low").alias("b")).union(hung.select("a", "low"))
        step += 1
        edges = scratch.keep(smaller.where("a <> b").distinct(), f"{name}-{step}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
                edges.select("b", "b").distinct())
        before = state
