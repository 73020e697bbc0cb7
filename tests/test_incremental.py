"""Incremental and merge variants give the same tables as a full rebuild."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mercato.functions.dates import OPEN_END
from mercato.plans import facts, jobs, summaries
from mercato.plans.pipeline import merge_trade_flow
from mercato.plans.warehouse import Warehouse
from mercato.sources.storage import read_table, write_table
from mercato.sources import clicklog
from mercato.sources.tables import Sources, loaded_until
from tests.helpers import data_dir, diff, spark_rows


def full_days(src, day):
    """Finish days, before ``day``, of orders still open the day before: the partitions a merge may touch
    besides day D and the open one, because their finish was logged late."""
    before = facts.trade_flow_facts(src.order_info, src.payment_info, src.order_status_log, day - dt.timedelta(days=1))
    now = facts.trade_flow_facts(src.order_info, src.payment_info, src.order_status_log, day)
    was_open = before.where(F.col("ds") == OPEN_END).select("order_id")
    return now.join(was_open, "order_id", "left_semi").where(F.col("ds") < day).select("ds").distinct().collect()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("day", [dt.date(2025, 6, 20), dt.date(2025, 6, 29)])
def test_trade_flow_merge_equals_rebuild(spark, scratch, scale, day):
    root = data_dir(scale)
    src = Sources(spark, root)
    wh = Warehouse(spark, root, scratch)
    table = wh.path("flow")
    previous = facts.trade_flow_facts(src.order_info, src.payment_info, src.order_status_log, day - dt.timedelta(days=1))
    write_table(previous, table, partition_by="ds")
    late = [r[0] for r in full_days(src, day)]
    untouched = spark_rows(read_table(spark, table).where(~F.col("ds").isin(day, OPEN_END, *late)))
    merged = merge_trade_flow(spark, wh, table, day)
    full = facts.trade_flow_facts(src.order_info, src.payment_info, src.order_status_log, day)
    got, want = spark_rows(merged.select(*full.columns)), spark_rows(full)
    assert got == want, diff(got, want)
    after = read_table(spark, table)
    assert spark_rows(after.where(~F.col("ds").isin(day, OPEN_END, *late))) == untouched
    # rerunning the day leaves the table unchanged
    again = merge_trade_flow(spark, wh, table, day)
    assert spark_rows(again.select(*full.columns)) == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("day", [dt.date(2025, 6, 20), dt.date(2025, 6, 29)])
def test_lifetime_summaries_incremental(spark, scale, day):
    root = data_dir(scale)
    src = Sources(spark, root)
    logins = facts.logins(clicklog.page_views(loaded_until(src.z_log, day)))
    for full, inc in ((summaries.user_order_td(facts.order_lines(src.order_detail, src.order_info, day)), jobs.dws_trade_user_order_td_incremental),
                      (summaries.user_login_td(src.user_info, logins, day), jobs.dws_user_user_login_td_incremental)):
        a, b = spark_rows(inc(spark, root, day)), spark_rows(full)
        assert a == b, diff(a, b)
