"""What jobs leave in the warehouse: partitions, whole tables of the newest day, and merges that survive a stop."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest

from mercato.functions.dates import OPEN_END
from mercato.plans import facts, jobs, pipeline, warehouse
from mercato.plans.pipeline import merge_trade_flow, run_jobs
from mercato.plans.warehouse import Warehouse
from mercato.sources.storage import read_table, write_table
from mercato.sources.versions import current_version, read_whole
from tests.helpers import data_dir, spark_rows

DAY = dt.date(2025, 6, 30)


@pytest.mark.parametrize("name, folder", [
    ("dim_promotion_pos_full", ""), ("dwd_trade_cart_add_inc", "ds=2025-06-30/date_id=2025-06-30"),
    ("dws_trade_user_order_1d", "ds=2025-06-30"), ("ads_coupon_stats", "dt=2025-06-30"),
    ("dwd_trade_trade_flow_acc", "ds=9999-12-31"), ("ods_quality_checks", "ds=2025-06-30")])
def test_job_writes_its_table(spark, name, folder):
    root = data_dir("sf0.001")
    rows = getattr(jobs, name)(spark, root, DAY)
    table = Warehouse(spark, root).path(name)
    table = current_version(spark, table)[1] or table
    assert any(f.endswith(".parquet") for f in os.listdir(os.path.join(table, folder)))
    assert spark_rows(read_table(spark, table).where("true" if folder.startswith("ds=9") or not folder else
                                                     f"{folder[:2]} = '2025-06-30'").select(*rows.columns)) == spark_rows(rows)


def test_day_without_rows_leaves_an_empty_partition(spark):
    root, day = data_dir("sf0.001"), dt.date(2031, 1, 1)
    assert jobs.dwd_trade_cart_add_inc(spark, root, day).count() == 0
    assert Warehouse(spark, root).has_partition("dwd_trade_cart_add_inc", day)


def test_earlier_day_does_not_replace_a_newer_table(spark):
    root = data_dir("sf0.001")
    newest = spark_rows(jobs.dim_user_zip(spark, root, DAY))
    earlier = jobs.dim_user_zip(spark, root, DAY - dt.timedelta(days=9))
    assert spark_rows(earlier) != newest
    assert spark_rows(read_whole(spark, Warehouse(spark, root).path("dim_user_zip"))) == newest


def test_finished_jobs_are_not_written_again(spark, scratch):
    root = data_dir("sf0.001")
    run_jobs(Warehouse(spark, root, scratch), DAY, ["dim_province_full"])
    folder = current_version(spark, f"{scratch}/dim_province_full")[1]
    files = {f: os.stat(os.path.join(folder, f)).st_mtime_ns for f in os.listdir(folder)}
    done = run_jobs(Warehouse(spark, root, scratch), DAY, ["dim_province_full", "dim_sku_full"])
    assert set(done) == {"dim_province_full", "dim_sku_full"}
    assert current_version(spark, f"{scratch}/dim_province_full") == (1, folder)
    assert files == {f: os.stat(os.path.join(folder, f)).st_mtime_ns for f in os.listdir(folder)}


def test_replaced_source_files_make_stored_tables_void(spark, scratch):
    root = os.path.join(scratch, "sources")
    shutil.copytree(data_dir("sf0.001"), root)
    wh = Warehouse(spark, root, os.path.join(scratch, "wh"))
    run_jobs(wh, DAY, ["dwd_trade_cart_full"])
    assert wh.recorded_days("dwd_trade_cart_full", DAY) == [DAY]
    later = os.stat(os.path.join(scratch, "wh", "_manifest", "dwd_trade_cart_full", str(DAY))).st_mtime + 5
    os.utime(os.path.join(root, "cart_info.parquet"), (later, later))
    again = Warehouse(spark, root, wh.target)
    assert again.completed(DAY) == {} and again.recorded_days("dwd_trade_cart_full", DAY) == []


def test_a_stopped_rerun_is_done_again_by_the_next_run(spark, scratch, monkeypatch):
    wh = Warehouse(spark, data_dir("sf0.001"), scratch)
    job = pipeline.JOBS_BY_NAME["dwd_trade_cart_full"]
    done = run_jobs(wh, DAY, [job.name])
    rows = wh.written(job, DAY)
    want = spark_rows(rows)
    with monkeypatch.context() as m:
        m.setattr(warehouse, "write_partition", lambda *_, **__: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            wh.write(job, rows, DAY)
    shutil.rmtree(os.path.join(scratch, job.name, f"ds={DAY}"))  # as if the stop came while the day was replaced
    assert wh.completed(DAY) == {}
    assert run_jobs(wh, DAY, [job.name]) == done and spark_rows(wh.written(job, DAY)) == want


def _orders(spark, root):
    """Made-up orders: 1 is paid late, 2 has an earlier finish logged late, 3 finishes on the last day, 4 stays open."""
    def at(day, hour=9):
        return dt.datetime(2025, 6, day, hour)

    def load(day):
        return dt.date(2025, 6, day)

    tables = {
        "order_info": ([(i, 7, 1, at(1), None, None, None, None, load(1)) for i in (1, 2, 3, 4)],
                       "id long, user_id long, province_id long, create_time timestamp_ntz, original_total_amount decimal(16,2), "
                       "activity_reduce_amount decimal(16,2), coupon_reduce_amount decimal(16,2), total_amount decimal(16,2), ds date"),
        "payment_info": ([(1, 1, 7, "1101", "1602", 5, at(1, 10), load(3))],
                         "id long, order_id long, user_id long, payment_type string, payment_status string, total_amount int, "
                         "callback_time timestamp_ntz, ds date"),
        "order_status_log": ([(1, 1, "1004", at(2), load(2)), (2, 2, "1004", at(2), load(2)), (3, 2, "1004", at(1, 20), load(3)),
                              (4, 3, "1004", at(3), load(3))],
                             "id long, order_id long, order_status string, create_time timestamp_ntz, ds date"),
    }
    for name, (rows, schema) in tables.items():
        df = spark.createDataFrame(rows, schema)
        if name == "payment_info":
            df = df.withColumn("total_amount", df.total_amount.cast("decimal(16,2)"))
        df.write.parquet(os.path.join(root, f"{name}.parquet"))


def test_merge_corrects_finished_orders_and_survives_a_stop(spark, scratch, monkeypatch):
    _orders(spark, scratch)
    wh = Warehouse(spark, scratch, os.path.join(scratch, "warehouse"))
    src, table, day = wh.src, wh.path("flow"), dt.date(2025, 6, 3)
    before, want = (facts.trade_flow_facts(src.order_info, src.payment_info, src.order_status_log, d) for d in (dt.date(2025, 6, 2), day))
    write_table(before, table, partition_by="ds")
    wh.mark_day(table, dt.date(2025, 6, 2))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(wh, "mark_day", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            merge_trade_flow(spark, wh, table, day)
    shutil.rmtree(os.path.join(table, f"ds={OPEN_END}"))  # as if the stop came while partitions were replaced
    merged = merge_trade_flow(spark, wh, table, day)
    assert spark_rows(merged) == spark_rows(want)
    assert {(r["order_id"], str(r["ds"]), float(r["payment_amount"])) for r in merged.collect()} == {
        (1, "2025-06-02", 5.0), (2, "2025-06-01", 0.0), (3, "2025-06-03", 0.0), (4, "9999-12-31", 0.0)}
    assert spark_rows(merge_trade_flow(spark, wh, table, day)) == spark_rows(want)
