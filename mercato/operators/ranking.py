"""Top-k per group with ties kept."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, groups: Sequence[str], by: str, k: int, rank_col: str = "rk") -> DataFrame:
    """Rows whose ``rank()`` by ``by`` descending within ``groups`` is at most ``k``.

    Equal values share a rank and the next rank skips (1, 1, 3). Filtering on
    the rank lets Spark insert a group limit before the shuffle, so a large
    group sends only its local leaders.
    """
    w = Window.partitionBy(*groups).orderBy(F.col(by).desc())
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= k)
