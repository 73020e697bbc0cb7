"""Collapsing copies and choosing one row per key.

Both operators aggregate, so Spark combines map-side before the shuffle and a
hot key never lands in one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, for tables whose rows with equal keys are copies."""
    return df.dropDuplicates(list(keys))


def _sort_key(c: str | Column, nulls_last: bool) -> list[Column]:
    col = F.col(c) if isinstance(c, str) else c
    return [col.isNull(), col] if nulls_last else [col]


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    values: Sequence[str],
    nulls_last: bool = True,
) -> DataFrame:
    """Per key, the ``values`` of the row that sorts first by ``order`` (ascending).

    Implemented as ``min`` over a struct whose leading fields are the sort key,
    which is an ordinary partial aggregate. Nulls in the sort key sort last
    unless ``nulls_last`` is False.
    """
    sort_fields = []
    for i, c in enumerate(order):
        for j, part in enumerate(_sort_key(c, nulls_last)):
            sort_fields.append(part.alias(f"_k{i}_{j}"))
    packed = F.struct(*sort_fields, *[F.col(v).alias(v) for v in values])
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*keys, *[F.col("_best")[v].alias(v) for v in values])


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    values: Sequence[str],
) -> DataFrame:
    """Per key, the ``values`` of the row that sorts last by ``order``; null sort keys count as oldest."""
    sort_fields = []
    for i, c in enumerate(order):
        col = F.col(c) if isinstance(c, str) else c
        sort_fields += [col.isNotNull().alias(f"_k{i}_0"), col.alias(f"_k{i}_1")]
    packed = F.struct(*sort_fields, *[F.col(v).alias(v) for v in values])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col("_best")[v].alias(v) for v in values])
