"""Erasing users from stored tables: only the days that name them are rewritten."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.sources.clicklog import LINE_KEY, line_key
from mercato.sources.storage import partition_dir, table_exists, write_partition, write_text
from mercato.sources.tables import table_path

#: Tables that name users, and where; in the log it is the text of each line.
USER_COLUMNS = {"user_info": "id", "cart_info": "user_id", "favor_info": "user_id", "coupon_use": "user_id", "z_log": None}
UID = r'"uid" *: *"(\d+)"'
PLACED = "_placed"


def split_rows(rows: DataFrame, column: str | None, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` that name none of ``ids`` (one bigint column, user_id), and those that do. Repeated rows are alike in that.

    Log lines are found by text, so that truncated ones count too.
    """
    if column is not None:
        own = ids.toDF("_erased")
        return tuple(rows.join(own, F.col(column) == F.col("_erased"), how) for how in ("left_anti", "left_semi"))
    keyed = rows.select("*", *line_key())
    named = keyed.select(*LINE_KEY, F.explode(F.regexp_extract_all("log", F.lit(UID), F.lit(1))).alias("_uid"))
    hit = named.join(ids.select(F.col("user_id").cast("string").alias("_uid")), "_uid", "left_semi").select(*LINE_KEY).distinct()
    return tuple(keyed.join(hit, LINE_KEY, how).select(*rows.columns) for how in ("left_anti", "left_semi"))


def _put_in_place(spark: SparkSession, table: str, pending: str) -> None:
    """Replace the days of ``table`` that are complete in ``pending``, unless that has been done."""
    if not table_exists(spark, os.path.join(pending, "_SUCCESS")) or table_exists(spark, os.path.join(pending, PLACED)):
        return
    rows = spark.read.schema(spark.read.parquet(table).schema).parquet(pending)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ds").parquet(table)
    write_text(spark, os.path.join(pending, PLACED), "")


def erase_users(spark: SparkSession, root: str, ids: DataFrame) -> DataFrame:
    """Remove every row that names one of ``ids`` (user_id) from the tables under ``root``, which are partitioned by ``ds``.

    Returns table_name, ds, removed_count and kept_count of each day that lost rows; all other days keep their files. What is
    kept of a day is stored beside the table before the day is replaced. After a stop the next run puts it in place first.
    """
    ids = ids.select(F.col("user_id").cast("long").alias("user_id")).distinct().checkpoint()
    reports = []
    for name, column in USER_COLUMNS.items():
        table, pending = table_path(root, name), os.path.join(root, "_pending", name)
        _put_in_place(spark, table, pending)
        stored = spark.read.parquet(table)
        removed = split_rows(stored, column, ids)[1].groupBy("ds").agg(F.count(F.lit(1)).alias("removed_count")).checkpoint()
        days = [r["ds"] for r in removed.select("ds").collect()]  # at most one per stored day
        touched = stored.where(F.col("ds").isin(days))
        if days:
            split_rows(touched, column, ids)[0].write.mode("overwrite").partitionBy("ds").parquet(pending)
            _put_in_place(spark, table, pending)
            for day in days:
                if not table_exists(spark, partition_dir(pending, day)):  # nothing is left of it
                    write_partition(stored.limit(0), table, day)
        left = spark.read.schema(stored.schema).parquet(table).where(F.col("ds").isin(days)).groupBy("ds").agg(F.count(F.lit(1)).alias("kept_count"))
        reports.append(removed.join(left, "ds", "left").select(
            F.lit(name).alias("table_name"), "ds", "removed_count", F.coalesce("kept_count", F.lit(0)).alias("kept_count")).checkpoint())
    return reduce(DataFrame.union, reports)
