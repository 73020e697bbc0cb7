"""Exact ratios and truncated means on integer counts.

Counts stay far below 2**53, where a double quotient of two integers always
lands on the correct side of every integer, so floor and truncation of that
quotient are exact. Rates are rounded half up to two decimals via integers:
hundredths = floor((200 * n + d) / (2 * d)).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def rounded_rate(numerator, denominator, percent: bool = False) -> Column:
    """n / d (times 100 when ``percent``) rounded half up, as decimal(16,2); null when d is 0."""
    n = _c(numerator).cast("long") * F.lit(100 if percent else 1)
    d = _c(denominator).cast("long")
    hundredths = F.floor((n * 200 + d) / (d * 2))
    return F.when(d != 0, (hundredths.cast("decimal(18,0)") / F.lit(100)).cast("decimal(16,2)"))


def truncated_div(numerator, denominator) -> Column:
    """n / d truncated toward zero as bigint; null when d is 0."""
    n = _c(numerator).cast("long")
    d = _c(denominator).cast("long")
    return F.when(d != 0, (n / d).cast("long"))
