"""As-of join: to each row the latest event of its key at or before the row's time.

Sorting all rows and events of a key together would put a busy key into one task. Here time is cut into chunks. Within a
chunk rows and events of a key are sorted together; what a chunk inherits is the last event of the chunks before it, found
in a table with one row per key and chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.operators.dedup import first_per_key

INHERITED, EVENT, ROW = 0, 1, 2  # their order at equal times


def latest_event(rows: DataFrame, events: DataFrame, keys: Sequence[str], time: str, values: Sequence[str], chunk: int) -> DataFrame:
    """``rows`` with ``values`` of the latest event that has equal ``keys`` and no later ``time``; null where there is none.

    ``time`` is an integer column of both tables and ``chunk`` the width of a chunk in its unit: choose it so that one
    key's rows and events of that span fit a task. Of events at the same time the one with the smallest values counts,
    null last. Null keys or times match nothing. Columns of ``rows`` named as one of ``values`` are replaced.
    """
    part = F.floor(F.col(time) / chunk).alias("_chunk")
    found = F.struct(*values)
    told = events.where(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in (*keys, time)))).select(*keys, time, *values, part)
    asked = rows.select(*keys, time, part, F.struct(*[c for c in rows.columns if c not in values]).alias("_row"))

    last = first_per_key(told.withColumn("_back", -F.col(time)), [*keys, "_chunk"], ["_back", *values], values)
    steps = last.select(*keys, "_chunk", F.lit(EVENT).alias("_kind"), found.alias("_found")).unionByName(
        asked.select(*keys, "_chunk", F.lit(INHERITED).alias("_kind")).distinct(), allowMissingColumns=True)
    before = F.last("_found", ignorenulls=True).over(Window.partitionBy(*keys).orderBy("_chunk", "_kind"))
    inherited = steps.withColumn("_found", before).where((F.col("_kind") == INHERITED) & F.col("_found").isNotNull())

    both = (told.select(*keys, "_chunk", time, F.lit(EVENT).alias("_kind"), found.alias("_found"))
            .unionByName(inherited.withColumn(time, F.col("_chunk") * chunk), allowMissingColumns=True)
            .unionByName(asked.withColumn("_kind", F.lit(ROW)), allowMissingColumns=True))
    # of events at one time the preferred comes last, right before the rows of that time
    ties = [F.col(f"_found.{v}").desc_nulls_first() for v in values]
    latest = F.last("_found", ignorenulls=True).over(Window.partitionBy(*keys, "_chunk").orderBy(time, "_kind", *ties))
    return both.withColumn("_found", latest).where(F.col("_kind") == ROW).select("_row.*", *[F.col(f"_found.{v}").alias(v) for v in values])
