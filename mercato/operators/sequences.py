"""Step numbers and successors inside ordered groups, safe for very large groups.

A plain window ``row_number().over(partitionBy(g).orderBy(t))`` sorts every
group in one task; one crawler session can hold a large share of a day's log.
Here each group is cut into chunks by a column that grows with the order (for
example the minute of the view). Rows are numbered within their chunk, a small
per-chunk table supplies the offset of each chunk and the first row of the
next chunk, and the two are joined back. Only the per-chunk table is windowed
per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_and_next(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    value: str,
    chunk: Column,
    step_col: str = "step",
    next_col: str = "next_value",
    has_next_col: str = "has_next",
) -> DataFrame:
    """Add ``step_col`` (1-based position in the group by ``order``) and ``next_col``
    (``value`` of the following row, null after the last row) and ``has_next_col``.

    ``chunk`` must be non-decreasing along ``order`` within a group.
    """
    groups = list(groups)
    chunked = df.withColumn("_chunk", chunk)
    w_local = Window.partitionBy(*groups, "_chunk").orderBy(*order)
    local = (
        chunked.withColumn("_pos", F.row_number().over(w_local))
        .withColumn("_next", F.lead(value).over(w_local))
    )
    first = F.min(F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)], F.col(value).alias("_v")))
    stats = chunked.groupBy(*groups, "_chunk").agg(F.count(F.lit(1)).alias("_n"), first.alias("_first"))
    w_chunks = Window.partitionBy(*groups).orderBy("_chunk")
    stats = stats.select(
        *[F.col(g).alias(f"_g_{g}") for g in groups],
        F.col("_chunk").alias("_g_chunk"),
        "_n",
        F.coalesce(F.sum("_n").over(w_chunks.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lead(F.col("_first._v")).over(w_chunks).alias("_chunk_next"),
        F.lead(F.lit(True), 1, False).over(w_chunks).alias("_more_chunks"),
    )
    cond = [F.col(g).eqNullSafe(F.col(f"_g_{g}")) for g in groups] + [F.col("_chunk") == F.col("_g_chunk")]
    joined = local.join(stats, cond, "inner")
    last_in_chunk = F.col("_pos") == F.col("_n")
    out = (
        joined.withColumn(step_col, F.col("_offset") + F.col("_pos"))
        .withColumn(next_col, F.when(last_in_chunk, F.col("_chunk_next")).otherwise(F.col("_next")))
        .withColumn(has_next_col, ~last_in_chunk | F.col("_more_chunks"))
    )
    return out.drop("_chunk", "_pos", "_next", "_n", "_offset", "_chunk_next", "_more_chunks", "_g_chunk",
                    *[f"_g_{g}" for g in groups])
