"""Putting the columns of several single-row aggregates side by side without a join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_by_side(*aggregates: DataFrame, cast: str = "long") -> DataFrame:
    """One row holding every column of the given single-row aggregates, each cast to ``cast``.

    Each aggregate is stacked into (name, value) rows, the stacks are unioned,
    and one more global aggregate folds them back into columns. This keeps
    the plan free of cartesian products. Column names must be distinct.
    """
    names = [c for a in aggregates for c in a.columns]
    stacks = [
        a.select(F.explode(F.array(*[F.struct(F.lit(c).alias("_k"), F.col(c).cast(cast).alias("_v")) for c in a.columns]))
                 .alias("_m")).select("_m._k", "_m._v")
        for a in aggregates
    ]
    stacked = reduce(DataFrame.unionByName, stacks)
    return stacked.agg(*[F.max(F.when(F.col("_k") == c, F.col("_v"))).alias(c) for c in names])
