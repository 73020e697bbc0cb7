"""Approximate reports against the exact reports they estimate."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from mercato.functions.dates import epoch_seconds
from mercato.plans import jobs
from tests.helpers import data_dir


def _within(est, exact, rel=0.03, floor=3):
    return abs(est - exact) <= max(rel * exact, floor)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_channel_devices(spark, scale):
    root = data_dir(scale)
    exact = {(r["recent_days"], r["channel"]): r["uv_count"] for r in jobs.ads_traffic_stats_by_channel(spark, root).collect()}
    approx = {(r["recent_days"], r["channel"]): r["approx_uv_count"] for r in jobs.approx_channel_devices(spark, root).collect()}
    assert approx.keys() == exact.keys()
    assert all(_within(approx[k], exact[k]) for k in exact)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_category_buyers(spark, scale):
    root = data_dir(scale)
    cat = ["category1_id", "category2_id", "category3_id"]
    exact = {tuple(r[c] for c in cat): (r["order_count"], r["order_user_count"])
             for r in jobs.ads_order_stats_by_cate(spark, root).where("recent_days = 30").collect()}
    approx = {tuple(r[c] for c in cat): (r["order_count"], r["approx_user_count"])
              for r in jobs.approx_category_buyers_30d(spark, root).collect()}
    assert approx.keys() == exact.keys()
    for k, (n, users) in exact.items():
        assert approx[k][0] == n and _within(approx[k][1], users)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_order_to_pay_quantiles(spark, scale):
    root = data_dir(scale)
    flow = jobs.dwd_trade_trade_flow_acc(spark, root).where(F.col("payment_time").isNotNull())
    secs = flow.select("payment_date_id", (epoch_seconds("payment_time") - epoch_seconds("order_time")).alias("s"))
    by_day: dict = {}
    for r in secs.collect():
        by_day.setdefault(r["payment_date_id"], []).append(r["s"])
    out = {r["payment_date_id"]: r for r in jobs.approx_order_to_pay_quantiles(spark, root).collect()}
    assert out.keys() == by_day.keys()
    for day, values in by_day.items():
        values.sort()
        n = len(values)
        r = out[day]
        assert r["paid_order_count"] == n
        for q, col in ((0.5, "p50_sec"), (0.9, "p90_sec"), (0.99, "p99_sec")):
            target = math.ceil(q * n)
            tol = max(0.01 * n, 1)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and any(abs(rank - target) <= tol for rank in ranks)
