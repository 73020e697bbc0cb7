"""Erasing users: other rows, repeats and untouched days stay, and a stop loses nothing."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from mercato.plans import erasure
from mercato.sources.tables import table_path
from tests.helpers import spark_rows

LINES = ['{"common":{"uid":"1"}}', '{"common":{"uid" : "1"},"page', '{"common":{"uid":"11"}}', '{"common":{"uid":"11"}}', '{"uid":1}', "no user"]  # made up


def store(spark, root):
    """Made-up rows: user 1 is named on 1 June (alone in favor_info) and 2 June, not on 3 June."""
    for name, column in erasure.USER_COLUMNS.items():
        if column:
            rows = [(1, "2025-06-01"), (1, "2025-06-02"), (1, "2025-06-02"), (2, "2025-06-02"), (2, "2025-06-02"), (None, "2025-06-02"), (2, "2025-06-03")]
            rows += [] if name == "favor_info" else [(3, "2025-06-01")]
            df = spark.createDataFrame(rows, f"{column} long, ds string")
        else:
            df = spark.createDataFrame([(line, "2025-06-01") for line in LINES] + [("no user", "2025-06-03")], "log string, ds string")
        df.withColumn("ds", F.col("ds").cast("date")).write.partitionBy("ds").parquet(table_path(root, name))


def files(root):
    return {os.path.join(folder, f) for folder, _, names in os.walk(root) for f in names if "2025-06-03" in folder and f.endswith(".parquet")}


def rows(spark, root):
    return {name: spark_rows(spark.read.parquet(table_path(root, name))) for name in erasure.USER_COLUMNS}


def test_only_rows_that_name_the_user_go(spark, scratch):
    store(spark, scratch)
    before, untouched, ids = rows(spark, scratch), files(scratch), spark.createDataFrame([(1,), (1,), (99,)], "user_id int")
    report = {(r.table_name, str(r.ds)): (r.removed_count, r.kept_count) for r in erasure.erase_users(spark, scratch, ids).collect()}
    assert report == {**{(t, "2025-06-01"): (1, 1) for t in ("user_info", "cart_info", "coupon_use")}, ("favor_info", "2025-06-01"): (1, 0),
                      **{(t, "2025-06-02"): (2, 3) for t, c in erasure.USER_COLUMNS.items() if c}, ("z_log", "2025-06-01"): (2, 4)}
    after = rows(spark, scratch)
    for name, column in erasure.USER_COLUMNS.items():
        gone = [("num", 1)] if column else LINES[:2]
        assert after[name] == [r for r in before[name] if r[0] not in gone]
    assert files(scratch) == untouched
    assert erasure.erase_users(spark, scratch, ids).count() == 0 and rows(spark, scratch) == after


def test_a_stop_while_days_are_replaced_loses_nothing(spark, scratch, monkeypatch):
    store(spark, scratch)
    ids, table = spark.createDataFrame([(1,)], "user_id long"), table_path(scratch, "user_info")
    with monkeypatch.context() as m:
        m.setattr(erasure, "write_text", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            erasure.erase_users(spark, scratch, ids)
    shutil.rmtree(os.path.join(table, "ds=2025-06-02"))  # as if the stop came between removing and replacing that day
    erasure.erase_users(spark, scratch, ids)
    assert sorted(r[0] or 0 for r in spark.read.parquet(table).select("id").collect()) == [0, 2, 2, 2, 3]
