"""Benefit texts of promotion rules and coupons.

The templates are part of the output and stay in the shop's language. A null
operand makes the whole text null.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Benefit text templates: spend {0} get {1} off; buy {0} items get {1} discount
# (with the space before the last character); {0} discount; {0} off.
SPEND_REDUCE = "满{0}元减{1}元"
MULTI_ITEM_DISCOUNT = "满{0}件打{1} 折"
FLAT_DISCOUNT = "打{0}折"
CASH_REDUCE = "减{0}元"


def fill(template: str, *values) -> Column:
    """Fill ``{i}`` placeholders with column values; null if any value is null."""
    parts: list[Column] = []
    for piece in re.split(r"(\{\d+\})", template):
        if not piece:
            continue
        m = re.fullmatch(r"\{(\d+)\}", piece)
        if m:
            v = values[int(m.group(1))]
            parts.append((F.col(v) if isinstance(v, str) else v).cast("string"))
        else:
            parts.append(F.lit(piece))
    return F.concat(*parts)
