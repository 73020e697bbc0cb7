"""Places of rows in the order of a whole table, without one task that sees them all."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.scratch import Scratch

PART_BITS = 33  # Spark's increasing ids hold the partition above these bits, the row in it below


def numbered(rows: DataFrame, order: list[Column], scratch: Scratch, name: str) -> DataFrame:
    """``rows`` with ``number``: 0 for the first by ``order``, and so on; rows equal in ``order`` come as they stand.

    Tasks sort one range each. Where a range starts follows from the sizes of those before it, one number per range.
    """
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    kept = scratch.keep(ranges, name)
    part = F.shiftright("_at", PART_BITS)
    sizes = sorted(kept.groupBy(part.alias("part")).count().collect())
    starts = zip((r["part"] for r in sizes), accumulate((r["count"] for r in sizes), initial=0))
    offsets = kept.sparkSession.createDataFrame(list(starts), "_part long, _start long")
    return kept.join(offsets, part == F.col("_part")).select(
        *rows.columns, (F.col("_start") + F.col("_at").bitwiseAND((1 << PART_BITS) - 1)).alias("number"))
