"""Partition writes, report history and load checks: reruns and empty results are safe."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from mercato.sources.storage import read_partition, read_table, readback, replace_report_day, write_partition
from mercato.sources.tables import partition_scan, read_source
from tests.helpers import data_dir, spark_rows

D = dt.date(2025, 6, 30)


def test_write_partition_replaces_only_its_day(spark, scratch):
    lines = read_source(spark, data_dir("sf0.001"), "order_detail")
    table = f"{scratch}/lines"
    for day in (D - dt.timedelta(days=1), D):
        write_partition(lines.where(F.col("ds") == day), table, day)
    before = spark_rows(read_partition(spark, table, D - dt.timedelta(days=1)))
    want = spark_rows(lines.where(F.col("ds") == D))
    write_partition(lines.where(F.col("ds") == D), table, D)
    assert spark_rows(read_partition(spark, table, D).select(*lines.columns)) == want
    assert spark_rows(read_partition(spark, table, D - dt.timedelta(days=1))) == before
    # an empty result leaves day D empty and the other day as it was
    write_partition(lines.where(F.lit(False)), table, D)
    assert read_partition(spark, table, D).count() == 0
    assert spark_rows(read_partition(spark, table, D - dt.timedelta(days=1))) == before


def test_report_history_any_order(spark, scratch):
    rows = {
        dt.date(2025, 6, 28): [(1, 5), (7, 9), (7, 9)],
        dt.date(2025, 6, 29): [(1, 2)],
        dt.date(2025, 6, 30): [],
    }
    schema = "recent_days int, new_order_user_count long"
    a, b = f"{scratch}/a", f"{scratch}/b"
    for table, order in ((a, sorted(rows)), (b, sorted(rows, reverse=True) + [dt.date(2025, 6, 28)])):
        for day in order:
            replace_report_day(spark.createDataFrame(rows[day], schema), table, day)
    want = sorted({(day, *r) for day, rs in rows.items() for r in rs})
    for table in (a, b):
        got = sorted(tuple(r) for r in read_table(spark, table).select("dt", "recent_days", "new_order_user_count").collect())
        assert got == want


def test_partition_scan_forms(spark):
    lines = read_source(spark, data_dir("odd"), "order_detail")
    days = [D - dt.timedelta(days=k) for k in range(3)]
    n_range = partition_scan(lines, (days[-1], days[0])).count()
    n_list = partition_scan(lines, days).count()
    n_each = sum(partition_scan(lines, d).count() for d in days)
    assert n_range == n_list == n_each == lines.where(F.col("ds").between(days[-1], days[0])).count()
    assert partition_scan(lines, []).count() == 0
    assert partition_scan(lines, (days[0], days[-1])).count() == 0


def test_readback_is_repeatable(spark):
    lines = read_source(spark, data_dir("odd"), "order_detail")
    first = [tuple(r) for r in readback(lines, D).collect()]
    ids = sorted(r["id"] for r in lines.where(F.col("ds") == D).select("id").collect())[:5]
    assert [r[0] for r in first] == ids
    assert [tuple(r) for r in readback(lines, D).collect()] == first
