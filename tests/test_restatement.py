"""Late rows correct the stored summaries of their days, and the user history grows day by day."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from mercato.functions.dates import shift
from mercato.plans import dimensions, facts, summaries
from mercato.plans.warehouse import Warehouse
from mercato.plans.restatement import merge_user_history, restate_order_summaries
from tests.helpers import data_dir, diff, spark_rows

DAY = dt.date(2025, 6, 29)
TABLES = ("dws_trade_province_order_1d", "dws_trade_user_order_1d", "dws_trade_user_sku_order_1d")


def files(wh, name):
    return {(folder, f) for folder in os.listdir(wh.path(name)) if "=" in folder
            for f in os.listdir(os.path.join(wh.path(name), folder)) if f.endswith(".parquet")}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_restated_days_add_up_to_the_trailing_summary(spark, scratch, scale):
    wh = Warehouse(spark, data_dir(scale), scratch)
    src, start = wh.src, shift(DAY, -3)
    for d in (start, *(shift(DAY, -k) for k in (2, 1, 0))):  # each day as it was known that evening
        known = facts.order_lines(src.order_detail, src.order_info, d, shift(DAY, -29) if d == start else d, d)
        (summaries.province_order_by_day(known, src.base_province).withColumnRenamed("date_id", "ds").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("ds").parquet(wh.path(TABLES[0])))
        before = files(wh, TABLES[0])
        days = {f"ds={r.date_id}" for r in restate_order_summaries(wh, d).select("date_id").distinct().collect()}
        assert days and f"ds={d}" not in days
        changed = {folder for folder, _ in before ^ files(wh, TABLES[0])}
        assert changed == days  # all other days keep their files
    stored = spark.read.parquet(wh.path(TABLES[0])).groupBy("province_id").agg(F.sum("order_total_amount_1d").cast("decimal(16,2)").alias("total"))
    lines = facts.order_lines(src.order_detail, src.order_info, DAY, shift(DAY, -29), DAY)
    want = summaries.province_order_nd(lines, src.base_province, DAY).select("province_id", F.col("order_total_amount_30d").alias("total"))
    assert spark_rows(stored) == spark_rows(want), diff(spark_rows(stored), spark_rows(want))
    tables = [spark_rows(spark.read.parquet(wh.path(t))) for t in TABLES]
    restate_order_summaries(wh, DAY)
    assert tables == [spark_rows(spark.read.parquet(wh.path(t))) for t in TABLES]


def test_a_load_without_late_rows_changes_nothing(spark, scratch):
    wh = Warehouse(spark, data_dir("sf0.001"), scratch)
    assert restate_order_summaries(wh, dt.date(2024, 1, 1)).count() == 0
    assert not os.path.exists(wh.path(TABLES[0]))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_user_history_merged_daily_equals_the_replay(spark, scratch, scale):
    wh, first = Warehouse(spark, data_dir(scale), scratch), shift(DAY, -6)
    for k in range(5, -1, -1):
        day = shift(DAY, -k)
        got, want = spark_rows(merge_user_history(wh, first, day)), spark_rows(dimensions.user_zip_merged(wh.src.user_info, first, day))
        assert got == want, diff(got, want)
    assert spark_rows(merge_user_history(wh, first, DAY)) == want


def test_older_rows_and_rows_without_a_time_in_the_history(spark):
    """Made-up users: 1 gets an older row, 2 an equally old one, 3 is new, 4 has no times, 5 gets a row without one."""
    def at(day):
        return None if day is None else dt.datetime(2025, 6, day)

    def user(i, changed, load, level):
        return (i, "login", "nick", "name", "13900000000", "a@b.cd", level, None, None, at(1), at(changed), dt.date(2025, 6, load))

    schema = ("id long, login_name string, nick_name string, name string, phone_num string, email string, user_level string, birthday date, "
              "gender string, create_time timestamp_ntz, operate_time timestamp_ntz, ds date")
    rows = [user(1, 5, 7, "1"), user(2, 5, 7, "1"), user(4, None, 7, "1"), user(5, 3, 7, "1"), user(6, 3, 7, "1"),
            user(1, 4, 8, "2"), user(2, 5, 8, "2"), user(3, None, 8, "2"), user(4, None, 8, "2"), user(5, None, 8, "2")]
    users = spark.createDataFrame(rows, schema)
    got = dimensions.user_zip_next(dimensions.user_zip_initial(users, "2025-06-07"), users, "2025-06-08")
    assert spark_rows(got) == spark_rows(dimensions.user_zip_merged(users, "2025-06-07", "2025-06-08"))
    assert {(r.id, r.user_level, str(r.end_date)) for r in got.collect()} == {
        (1, "1", "9999-12-31"), (2, "1", "2025-06-07"), (2, "2", "9999-12-31"), (3, "2", "9999-12-31"), (4, "1", "2025-06-07"),
        (4, "2", "9999-12-31"), (5, "1", "9999-12-31"), (6, "1", "9999-12-31")}
