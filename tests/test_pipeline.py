"""The daily run, its restart and rerun, and the report chains, on the smallest scale."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.plans import facts, jobs, pipeline, summaries
from mercato.plans.warehouse import Warehouse
from mercato.sources.storage import read_table
from tests.helpers import data_dir, diff, spark_rows


def _manifest(df):
    return sorted((r["table_name"], r["ds"], r["row_count"]) for r in df.collect())


def test_daily_run_restart_and_rerun(spark, scratch):
    root = data_dir("sf0.001")
    day = jobs.resolve_day(spark, root)
    target = os.path.join(scratch, "wh")
    # a stopped run: only the first few jobs finished
    first = [j.name for j in pipeline.JOBS[:5]]
    pipeline.run_jobs(Warehouse(spark, root, target), day, first)
    manifest = _manifest(pipeline.daily_run(spark, root, day, target))
    assert {m[0] for m in manifest} == set(pipeline.JOBS_BY_NAME)
    for name, ds, count in manifest:
        assert ds == day
        assert count == getattr(jobs, name)(spark, root, day).count(), name
    report = spark_rows(read_table(spark, os.path.join(target, "ads_order_by_province")))
    assert manifest == _manifest(pipeline.daily_run(spark, root, day, target))
    assert spark_rows(read_table(spark, os.path.join(target, "ads_order_by_province"))) == report


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_chains_equal_direct_reports(spark, scratch, scale):
    root = data_dir(scale)
    day = jobs.resolve_day(spark, root)
    target = os.path.join(scratch, "wh")
    brand = spark_rows(pipeline.orders_to_brand_report(spark, root, day, target))
    a, b = brand, spark_rows(jobs.ads_order_stats_by_tm(spark, root, day))
    assert a == b, diff(a, b)
    # days built together equal those built one by one
    together, single = Warehouse(spark, root, target), Warehouse(spark, root, os.path.join(scratch, "single"))
    for name in ("dwd_trade_order_detail_inc", "dws_trade_user_sku_order_1d", "dws_trade_user_sku_order_nd"):
        for d in (day, day - dt.timedelta(days=3), day - dt.timedelta(days=29)):
            job = pipeline.JOBS_BY_NAME[name]
            direct = pipeline.run_job(single, name, d)
            a, b = spark_rows(together.written(job, d).select(*direct.columns)), spark_rows(direct)
            assert a == b, (name, d, diff(a, b))
    channel = pipeline.log_to_channel_report(spark, root, day, target)
    a, b = spark_rows(channel), spark_rows(jobs.ads_traffic_stats_by_channel(spark, root, day))
    assert a == b, diff(a, b)
    # a rerun reuses the days already built and gives the same report
    assert spark_rows(pipeline.orders_to_brand_report(spark, root, day, target)) == brand


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_backfill_days_see_only_their_loads(spark, scratch, scale):
    root = data_dir(scale)
    last = jobs.resolve_day(spark, root)
    first = last - dt.timedelta(days=1)
    manifest = _manifest(pipeline.backfill(spark, root, first, last, os.path.join(scratch, "wh")))
    counts = {(n, d): c for n, d, c in manifest}
    for name in ("dwd_trade_order_detail_inc", "dws_trade_user_order_td", "ads_user_stats"):
        assert counts[(name, first)] == getattr(jobs, name)(spark, root, first).count()
    # the second day reads the first day's stored page views and lifetime tables instead of recomputing them
    target = os.path.join(scratch, "wh")
    for name in ("dws_user_user_login_td", "dwd_user_register_inc", "dws_traffic_session_page_view_1d", "dws_trade_user_order_td"):
        direct = getattr(jobs, name)(spark, root, last)
        try:
            stored = read_table(spark, os.path.join(target, name)).where(F.col("ds") == last).drop("ds")
            a = spark_rows(stored.select(*direct.columns))
        except AnalysisException:
            a = []  # every written day of the table is empty, so there is no file to read a schema from
        b = spark_rows(direct)
        assert a == b, diff(a, b)
    change = read_table(spark, os.path.join(target, "ads_user_change")).where(F.col("dt") == last)
    direct = jobs.ads_user_change(spark, root, last)
    a, b = spark_rows(change.select(*direct.columns)), spark_rows(direct)
    assert a == b, diff(a, b)


def test_finished_jobs_are_found_again_and_a_missing_table_raises(spark, tables_dir, scratch):
    root = os.path.join(tables_dir, "sf0.001")
    first = Warehouse(spark, root, scratch)
    assert first.completed("2025-06-30") == {}
    first.record("2025-06-30", "dim_province_full", 34, T.StructType())
    first.record("2025-06-30", "dim_sku_full", 7, T.StructType())
    first.record("2025-06-30", "lost", 1, T.StructType().add("id", "long"))
    first.record("2025-06-30", "ads_user_stats", 3, T.StructType())
    first.reopen("ads_user_stats", "2025-06-30")
    again = Warehouse(spark, root, scratch)
    assert again.completed("2025-06-30") == {"dim_province_full": 34, "dim_sku_full": 7, "lost": 1}
    with pytest.raises(AnalysisException):
        again.read("lost", "2025-06-30")


def test_windows_of_many_days_are_not_shuffled(spark):
    day = dt.date(2025, 6, 30)
    src = Warehouse(spark, data_dir("sf0.001")).src
    lines = facts.order_lines_since(src.order_detail, src.order_info, day - dt.timedelta(days=58), day)
    rows = summaries.user_sku_order_nd_by_day(lines, src.sku_info, {day - dt.timedelta(days=i) for i in range(30)})
    above, copied, _ = rows._jdf.queryExecution().executedPlan().toString().partition("Generate")
    assert copied and "Exchange" not in above


def test_report_of_an_earlier_day_after_a_later_one(spark, scratch):
    root, name = data_dir("sf0.001"), "ads_order_to_pay_interval_avg"
    day = jobs.resolve_day(spark, root)
    wh = Warehouse(spark, root, os.path.join(scratch, "wh"))
    before = spark_rows(pipeline.run_job(wh, name, day - dt.timedelta(days=1)))
    pipeline.run_job(wh, name, day)
    assert spark_rows(pipeline.run_job(wh, name, day - dt.timedelta(days=1))) == before
