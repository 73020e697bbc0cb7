"""Data-quality jobs: log quarantine, source-table checks, order reconciliation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.dates import day_lit, local_time_from_epoch_ms, on_day
from mercato.operators.combine import side_by_side
from mercato.operators.dedup import one_per_key
from mercato.sources import clicklog
from mercato.sources.tables import loaded_on, loaded_until


def quarantine(z_log: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """Split load day ``as_of`` of the log into (usable rows, quarantined rows with a reason).

    Usable rows keep ``log`` and ``ds`` unchanged; every input row lands in
    exactly one of the two outputs (repeats kept).
    """
    day = loaded_on(z_log, as_of)
    return _with_reason(day).where(F.col("reason").isNull()).select("log", "ds"), unusable_lines(day)


def _with_reason(log: DataFrame) -> DataFrame:
    return clicklog.parse(log.select("log", "ds")).withColumn("reason", clicklog.quarantine_reason())


def unusable_lines(log: DataFrame) -> DataFrame:
    """(ds, log, reason) of all log lines that can't be used."""
    return _with_reason(log).where(F.col("reason").isNotNull()).select("ds", "log", "reason")


# event time of each table for the late-row check
EVENT_TIME = {
    "user_info": ("operate_time", "create_time"),
    "order_info": ("create_time",),
    "order_detail": ("create_time",),
    "payment_info": ("callback_time", "create_time"),
    "order_status_log": ("create_time",),
    "favor_info": ("create_time",),
    "coupon_use": ("used_time", "get_time"),
}

CHECKED_TABLES = (
    "user_info", "order_info", "order_detail", "payment_info", "order_status_log", "cart_info", "favor_info",
    "coupon_use", "z_log",
)


def table_checks(name: str, table: DataFrame, as_of) -> DataFrame:
    """(table_name, check_name, bad_rows) for one table's partition ``as_of``.

    One grouped pass gives the row, null-key and repeated-row counts (group by
    all columns: sum of counts minus number of groups); a second, by the first
    column, gives the repeated-key count.
    """
    day = loaded_on(table, as_of)
    key = day.columns[0]
    columns = list(day.columns)
    if name == "z_log":
        day = clicklog.parse(day).withColumn("_ts", F.col("j.ts")).drop("j")
        event_day = F.to_date(local_time_from_epoch_ms("_ts"))
    elif name in EVENT_TIME:
        event_day = F.to_date(F.coalesce(*[F.col(c) for c in EVENT_TIME[name]]))
    else:
        event_day = None
    groups = day.groupBy(*columns).agg(
        F.count(F.lit(1)).alias("_n"),
        (F.max((event_day < day_lit(as_of)).cast("int")) if event_day is not None else F.lit(0)).alias("_late"),
    )
    rows = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_key"),
        (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("repeated_row"),
        F.coalesce(F.sum(F.when(F.col("_late") == 1, F.col("_n"))), F.lit(0)).cast("long").alias("late_row"),
    )
    keys = day.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).agg(
        (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("repeated_key")
    )
    checks = ["rows", "null_key", "repeated_row", "repeated_key"] + (["late_row"] if event_day is not None else [])
    both = side_by_side(rows, keys)
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).alias("bad_rows")) for c in checks]))
    return both.select(F.lit(name).alias("table_name"), stack.alias("_c")).select("table_name", "_c.check_name", "_c.bad_rows")


def ods_quality_checks(tables: dict[str, DataFrame], as_of) -> DataFrame:
    """Checks of every daily source table's partition ``as_of``, stacked into one table."""
    return reduce(DataFrame.unionByName, [table_checks(n, tables[n], as_of) for n in CHECKED_TABLES])


def order_split_reconciliation(order_info: DataFrame, order_detail: DataFrame, as_of) -> DataFrame:
    """Orders created on ``as_of`` whose total_amount differs from the sum of their lines' split totals."""
    orders = one_per_key(
        loaded_until(order_info, as_of).where(on_day("create_time", as_of)).select("id", "total_amount"), ["id"]
    )
    lines = loaded_until(order_detail, as_of).select("id", "order_id", "split_total_amount").join(
        orders.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    sums = one_per_key(lines, ["id"]).groupBy("order_id").agg(
        F.sum("split_total_amount").alias("_lines")
    )
    joined = orders.join(sums, orders["id"] == sums["order_id"], "left")
    lines_total = F.coalesce(F.col("_lines"), F.lit(0)).cast("decimal(16,2)")
    return joined.where(F.col("total_amount") != lines_total).select(
        F.col("id").alias("order_id"), "total_amount", lines_total.alias("lines_total"),
        (F.col("total_amount") - lines_total).cast("decimal(16,2)").alias("difference"),
    )
