"""Corrections of stored daily summaries after late rows, and the stored user history of every day."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.dates import as_date, day_lit, shift
from mercato.plans import dimensions, facts, summaries
from mercato.plans.warehouse import Warehouse
from mercato.sources.storage import partition_dir, partition_exists, write_partition
from mercato.sources.tables import Sources, loaded_on, loaded_until


def touched_days(src: Sources, day) -> list:
    """Days before ``day`` with a valid order line that was loaded on ``day``, or whose order was."""
    lines = loaded_until(src.order_detail, day).where(F.col("create_time") < F.lit(as_date(day)).cast("timestamp_ntz"))
    lines = lines.select("order_id", "ds", F.to_date("create_time").alias("date_id"))
    orders = loaded_until(src.order_info, day).select(F.col("id").alias("order_id"), "ds")
    late_lines = loaded_on(lines, day).join(orders, "order_id", "left_semi")
    lines_of_late_orders = lines.join(loaded_on(orders, day), "order_id", "left_semi")
    found = late_lines.union(lines_of_late_orders).select("date_id").distinct().collect()  # at most one row per day
    return sorted(r["date_id"] for r in found)


def restate_order_summaries(wh: Warehouse, day) -> DataFrame:
    """Store the order summaries of all days anew that the load of ``day`` adds to; returns the new province summaries.

    The province, user and user-SKU tables change together, in the partitions of those days only. New rows come from the
    source tables, never from the stored ones, so after a stop the same run repairs all three.
    """
    days = touched_days(wh.src, day)
    # without touched days the range is empty
    lines = facts.order_lines(wh.src.order_detail, wh.src.order_info, day, min(days, default=day), max(days, default=shift(day, -1)))
    lines = lines.where(F.col("date_id").isin(days)).checkpoint()
    province = summaries.province_order_by_day(lines, wh.src.base_province).checkpoint()
    for name, rows in (("dws_trade_province_order_1d", province), ("dws_trade_user_order_1d", summaries.user_order_by_day(lines)),
                       ("dws_trade_user_sku_order_1d", summaries.user_sku_order_by_day(lines, wh.src.sku_info))):
        if days:
            (rows.withColumnRenamed("date_id", "ds").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("ds").parquet(wh.path(name)))
    return province


def merge_user_history(wh: Warehouse, first_day, day) -> DataFrame:
    """The user history as of ``day``, merged from the stored table of the day before and stored beside it.

    Histories are kept per ``first_day``, the day of their initial load. Where the table of the day before is missing, it
    is built from the change feed first.
    """
    before = shift(day, -1)
    table = wh.path(os.path.join("dim_user_zip_history", f"first_day={as_date(first_day).isoformat()}"))
    whole = dimensions.user_zip_merged(wh.src.user_info, first_day, before)

    def stored(as_of) -> DataFrame:
        return wh.spark.read.schema(whole.schema).parquet(partition_dir(table, as_of, "as_of"))

    if not partition_exists(wh.spark, table, before, "as_of"):
        write_partition(whole, table, before, "as_of")
    write_partition(dimensions.user_zip_next(stored(before), wh.src.user_info, day), table, day, "as_of")
    return stored(day).where(F.col("start_date") <= day_lit(day))
