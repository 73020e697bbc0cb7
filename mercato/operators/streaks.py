"""Runs of consecutive days per key (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def day_runs(days: DataFrame, keys: Sequence[str], day: str) -> DataFrame:
    """Maximal runs of consecutive days per key: ``keys``, run_start, run_end, run_length.

    ``days`` holds one row per key and day (callers pass distinct days, bounded
    by a window, so each key's window partition stays small).
    """
    w = Window.partitionBy(*keys).orderBy(day)
    islands = days.withColumn("_island", F.date_sub(F.col(day), F.row_number().over(w).cast("int")))
    return islands.groupBy(*keys, "_island").agg(
        F.min(day).alias("run_start"), F.max(day).alias("run_end"), F.count(F.lit(1)).cast("int").alias("run_length")
    ).drop("_island")
