"""Trailing day windows ending at the as-of day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.dates import day_lit, shift

REPORT_WINDOWS = (1, 7, 30)


def in_window(day: str | Column, as_of, days: int) -> Column:
    """``day`` lies in [as_of - days + 1, as_of]."""
    day = F.col(day) if isinstance(day, str) else day
    return day.between(day_lit(shift(as_of, -(days - 1))), day_lit(as_of))


def expand_windows(df: DataFrame, day: str, as_of, windows: Sequence[int] = REPORT_WINDOWS) -> DataFrame:
    """One copy of each row per window that contains its day, tagged ``recent_days``.

    The widest window is applied as a plain filter first, so it reaches the
    scan; the per-window bound then filters the expanded rows.
    """
    widest = max(windows)
    narrowed = df.where(in_window(day, as_of, widest))
    tagged = narrowed.withColumn("recent_days", F.explode(F.array(*[F.lit(int(n)) for n in windows])))
    return tagged.where(F.col(day) >= F.date_sub(day_lit(as_of), F.col("recent_days") - 1))


def unpivot_windows(df: DataFrame, keys: Sequence[str], measures: Sequence[str], windows: Sequence[int]) -> DataFrame:
    """Turn side-by-side ``<measure>_<n>d`` columns into rows tagged ``recent_days``."""
    rows = [
        F.struct(F.lit(int(n)).alias("recent_days"), *[F.col(f"{m}_{n}d").alias(m) for m in measures])
        for n in windows
    ]
    return df.select(*keys, F.explode(F.array(*rows)).alias("_w")).select(*keys, "_w.*")
