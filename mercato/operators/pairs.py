"""Pairs of values that occur in the same group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pairs_within(groups: DataFrame, values: str, block: int = 100) -> DataFrame:
    """(a, b), one row per group and pair of its values with a < b.

    ``values`` is an array of distinct, non-null values. A group of n values has n² / 2 pairs, so groups of more than
    ``block`` values are cut into blocks, and every pair of blocks is a piece of work that any task can take.
    """
    ordered = groups.select(F.sort_array(values).alias("_all"))
    small = ordered.where(F.size("_all") <= block).select(F.col("_all").alias("_left"), F.col("_all").alias("_right"))
    parts = ordered.where(F.size("_all") > block).select(
        "_all", F.explode(F.expr(f"sequence(1, size(_all), {block})")).alias("_i"))
    large = parts.select("_all", "_i", F.explode(F.expr(f"sequence(_i, size(_all), {block})")).alias("_j")).select(
        F.slice("_all", F.col("_i"), block).alias("_left"), F.slice("_all", F.col("_j"), block).alias("_right"))
    spread = small.unionByName(large.repartition("_left", "_right"))
    return spread.select(F.explode("_left").alias("a"), "_right").select(
        "a", F.explode(F.filter("_right", lambda y: y > F.col("a"))).alias("b"))
