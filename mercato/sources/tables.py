"""Source tables of the shop and partition scans (one day, a day range or a day list)."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.dates import as_date
from mercato.sources.storage import hadoop_path

# Fixed-size dimensions, without a load day.
DIMENSION_TABLES = (
    "base_dic", "base_province", "sku_info", "activity_rule", "coupon_info", "promotion_pos", "promotion_refer",
)

# Tables loaded daily; each row carries its load day in ``ds``.
DAILY_TABLES = (
    "user_info",
    "order_info",
    "order_detail",
    "payment_info",
    "order_status_log",
    "cart_info",
    "favor_info",
    "coupon_use",
    "z_log",
)

SOURCE_TABLES = DIMENSION_TABLES + DAILY_TABLES


def table_path(root: str, name: str) -> str:
    """A source table is stored as ``<root>/<name>.parquet`` (a file or a folder of parts)."""
    return os.path.join(root, f"{name}.parquet")


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


class Sources:
    """Lazy access to the source tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.root, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "root"):
            raise AttributeError(name)
        return self[name]


def days_filter(days, column: str = "ds"):
    """Predicate for a set of load days: one day, an inclusive ``(first, last)`` range, or a list.

    An empty list or a range with first > last selects nothing.
    """
    col = F.col(column)
    if isinstance(days, tuple) and len(days) == 2:
        first, last = as_date(days[0]), as_date(days[1])
        if first > last:
            return F.lit(False)
        return col.between(F.lit(first), F.lit(last))
    if isinstance(days, (list, set, frozenset)) or (isinstance(days, Iterable) and not isinstance(days, (str, dt.date))):
        values = sorted({as_date(d) for d in days})
        if not values:
            return F.lit(False)
        return col.isin([F.lit(v) for v in values])
    return col == F.lit(as_date(days))


def partition_scan(df: DataFrame, days, column: str = "ds") -> DataFrame:
    """Rows of a day-partitioned table whose load day is in ``days``; repeats are kept.

    The predicate is on the partition column, so Catalyst prunes partitions
    (or parquet row groups) before reading.
    """
    return df.where(days_filter(days, column))


def loaded_until(df: DataFrame, as_of, column: str = "ds") -> DataFrame:
    """Rows loaded on or before ``as_of``: what the warehouse could see on that day."""
    return df.where(F.col(column) <= F.lit(as_date(as_of)))


def loaded_on(df: DataFrame, day, column: str = "ds") -> DataFrame:
    return df.where(F.col(column) == F.lit(as_date(day)))


_NEWEST: dict[tuple, dt.date] = {}  # by path, time of last change and size


def latest_common_load_day(spark: SparkSession, root: str) -> dt.date:
    """The latest day for which every daily source table has a load. Tables are looked at again only after a change."""
    found, changed = {}, {}
    for name in DAILY_TABLES:
        path, fs = hadoop_path(spark, table_path(root, name))
        state = fs.getFileStatus(path)
        # stores without times for folders give 0: nothing is remembered for them
        changed[name] = (state.getPath().toString(), state.getModificationTime(), state.getLen())
        if state.getModificationTime() and changed[name] in _NEWEST:
            found[name] = _NEWEST[changed[name]]
    newest = [read_source(spark, root, n).agg(F.lit(n).alias("name"), F.max("ds").alias("day")) for n in DAILY_TABLES if n not in found]
    for row in reduce(DataFrame.union, newest).collect() if newest else []:
        found[row["name"]] = _NEWEST[changed[row["name"]]] = row["day"]
    for name, day in found.items():
        if day is None:
            raise ValueError(f"source table {name} has no loads")
    return min(found.values())
