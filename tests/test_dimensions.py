"""User history merge against a day-by-day replay, and the promotion dimensions on rows built here."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pandas as pd
from pyspark.sql import functions as F

from mercato.functions.dates import OPEN_END
from mercato.functions.text import CASH_REDUCE, FLAT_DISCOUNT, MULTI_ITEM_DISCOUNT, SPEND_REDUCE
from mercato.plans import dimensions
from mercato.sources.tables import read_source
from tests.helpers import data_dir

OLDEST = pd.Timestamp.min


def _replay(rows: list[dict], first_day: dt.date, as_of: dt.date) -> set[tuple]:
    """The merge rule applied literally, one day at a time."""
    def newest(candidates):
        return max(candidates, key=lambda r: (r["operate_time"] is not None, r["operate_time"] or dt.datetime.min))

    by_id = defaultdict(list)
    for r in rows:
        if r["ds"] <= first_day:
            by_id[r["id"]].append(r)
    history = {i: [[newest(rs), first_day, OPEN_END]] for i, rs in by_id.items()}
    day = first_day + dt.timedelta(days=1)
    while day <= as_of:
        todays = defaultdict(list)
        for r in rows:
            if r["ds"] == day:
                todays[r["id"]].append(r)
        for i, rs in todays.items():
            cand = newest(rs)
            versions = history.setdefault(i, [])
            if versions:
                cur = versions[-1][0]
                key = lambda r: r["operate_time"] or dt.datetime.min
                if key(cand) < key(cur):
                    continue
                versions[-1][2] = day - dt.timedelta(days=1)
            versions.append([cand, day, OPEN_END])
        day += dt.timedelta(days=1)
    return {(i, r["operate_time"], s, e) for i, vs in history.items() for r, s, e in vs}


def test_user_zip_merge_matches_replay(spark):
    users = read_source(spark, data_dir("odd"), "user_info")
    first_day, as_of = dt.date(2025, 4, 30), dt.date(2025, 6, 30)
    got_df = dimensions.user_zip_merged(users, first_day, as_of)
    got = {(r["id"], r["operate_time"], r["start_date"], r["end_date"]) for r in got_df.collect()}
    rows = [r.asDict() for r in users.select("id", "operate_time", "ds").collect()]
    assert got == _replay(rows, first_day, as_of)
    # laws: one open version per id; versions of an id do not overlap and leave no gaps
    by_id = defaultdict(list)
    for i, _, s, e in got:
        by_id[i].append((s, e))
    for spans in by_id.values():
        spans.sort()
        assert sum(e == OPEN_END for _, e in spans) == 1
        for (_, e0), (s1, _) in zip(spans, spans[1:]):
            assert s1 == e0 + dt.timedelta(days=1)


def test_activity_and_coupon_dims(spark):
    dic = spark.createDataFrame(
        [("3101", "spend-reduce", "31"), ("3102", "multi-item", "31"), ("3103", "discount", "31"),
         ("3201", "spend-reduce", "32"), ("3203", "cash", "32"), ("3301", "category", "33")],
        "dic_code string, dic_name string, parent_code string",
    )
    rule = spark.createDataFrame(
        [(1, 10, "3101", 100.0, None, 10.0, None, 1), (2, 10, "3102", None, 2, None, 9.5, 1),
         (3, 11, "3103", None, None, None, 8.0, 1), (4, 12, "3199", 1.0, None, None, None, 1)],
        "id long, activity_id long, activity_type string, condition_amount double, condition_num long, "
        "benefit_amount double, benefit_discount double, benefit_level long",
    )
    ts = dt.datetime(2025, 6, 1)
    info = spark.createDataFrame([(10, "summer", "d", ts, ts, ts), (11, "autumn", "d", ts, ts, ts)],
                                 "activity_id long, activity_name string, activity_desc string, start_time timestamp_ntz, "
                                 "end_time timestamp_ntz, create_time timestamp_ntz")
    out = {r["activity_rule_id"]: r for r in dimensions.activity_dim(rule.join(info, "activity_id", "left"), dic).collect()}
    assert out[1]["benefit_rule"] == SPEND_REDUCE.format("100.0", "10.0")
    assert out[2]["benefit_rule"] == MULTI_ITEM_DISCOUNT.format(2, "9.5")
    assert out[3]["benefit_rule"] == FLAT_DISCOUNT.format("8.0")
    assert out[4]["benefit_rule"] is None and out[4]["activity_name"] is None and out[4]["activity_type_name"] is None
    coupon = spark.createDataFrame(
        [(1, "c1", "3201", 50.0, None, None, 5.0, None, "3301"), (2, "c2", "3203", None, None, None, 3.0, None, "3399")],
        "id long, coupon_name string, coupon_type string, condition_amount double, condition_num long, activity_id long, "
        "benefit_amount double, benefit_discount double, range_type string",
    )
    for c in ("limit_num", "taken_count"):
        coupon = coupon.withColumn(c, F.lit(None).cast("long"))
    for c in ("create_time", "start_time", "end_time", "operate_time", "expire_time"):
        coupon = coupon.withColumn(c, F.lit(ts).cast("timestamp_ntz"))
    cout = {r["id"]: r for r in dimensions.coupon_dim(coupon, dic).collect()}
    assert cout[1]["benefit_rule"] == SPEND_REDUCE.format("50.0", "5.0") and cout[1]["range_type_name"] == "category"
    assert cout[2]["benefit_rule"] == CASH_REDUCE.format("3.0") and cout[2]["range_type_name"] is None


def test_date_dim(spark):
    days = spark.createDataFrame([(dt.date(2025, 6, 28),), (dt.date(2025, 7, 2),)], "ds date")
    rows = dimensions.date_dim(days).orderBy("date_id").collect()
    assert [r["date_id"] for r in rows] == [dt.date(2025, 6, 28) + dt.timedelta(days=k) for k in range(5)]
    for r in rows:
        assert r["week_day"] == r["date_id"].isoweekday()
        assert r["week_id"] == r["date_id"].isocalendar()[1]
        assert r["is_workday"] == (r["date_id"].isoweekday() <= 5)
