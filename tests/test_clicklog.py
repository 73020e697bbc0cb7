"""Log lines: exactly one JSON object counts, and the plan parses each line once."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mercato.plans import quality
from mercato.sources import clicklog

LINE = '{"common":{"mid":"a","uid":5},"page":{"page_id":"home","during_time":3},"ts":1751212800000}'  # made up, as all here
DAY = dt.date(2025, 6, 30)


@pytest.mark.parametrize("log, reason", [
    (LINE, None), (f"  {LINE} \n", None), ('{"common":{},"ts":1}', None), ('{"common":{},"ts":1,"end":5}', None),
    (LINE + " x", "unparseable"), (LINE + LINE, "unparseable"), (f"{LINE},{LINE}", "unparseable"), (LINE + "]", "unparseable"),
    (LINE + "}", "unparseable"), (LINE + ",", "unparseable"), (f"[{LINE}]", "unparseable"), (LINE[:-4], "unparseable"),
    (LINE.replace('"', "'"), "unparseable"), ('{"common":{},"ts":1,"x":NaN}', "unparseable"), ("", "unparseable"),
    ("null", "unparseable"), ("5", "unparseable"), ('"text"', "unparseable"), (None, "unparseable"),
    ("{}", "no_common"), ('{"common":5,"ts":1}', "no_common"), ('{"common":null,"ts":1}', "no_common"),
    ('{"common":{}}', "no_ts"), ('{"common":{},"ts":"1"}', "no_ts"), ('{"common":{},"ts":1.5}', "no_ts")])
def test_only_one_object_is_usable(spark, log, reason):
    usable, bad = quality.quarantine(spark.createDataFrame([(log, DAY)], "log string, ds date"), DAY)
    assert [tuple(r) for r in bad.collect()] == ([] if reason is None else [(DAY, log, reason)])
    assert usable.count() == (reason is None)


def test_page_views_of_repeated_and_broken_lines(spark):
    rows = [(LINE, DAY), (LINE, DAY), (LINE, DAY - dt.timedelta(days=1)), (LINE + " ", DAY), (LINE + "x", DAY), (LINE + LINE, DAY)]
    views = clicklog.page_views(spark.createDataFrame(rows, "log string, ds date"))
    assert views.groupBy("ds", "user_id", "page_id").count().where(F.col("ds") == DAY).collect()[0]["count"] == 2
    assert views.count() == 3


def test_lines_are_parsed_once_and_their_text_stays_out_of_the_shuffle(spark, tables_dir):
    views = clicklog.page_views(spark.read.parquet(f"{tables_dir}/sf0.001/z_log.parquet"))
    plan = views._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
    exchange = next(line for line in views._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in line)
    assert "page_id" in exchange and "log#" not in exchange


def test_page_views_in_parts_are_shuffled_once(spark, tables_dir):
    log = spark.read.parquet(f"{tables_dir}/sf0.001/z_log.parquet")
    whole, parts = clicklog.page_views(log), clicklog.page_views(log.union(log), parts=3)
    assert parts.columns == whole.columns
    assert parts.exceptAll(whole).isEmpty() and whole.exceptAll(parts).isEmpty()
    assert parts._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_page_views_are_shuffled_with_one_hash(spark):
    views = clicklog.page_views(spark.createDataFrame([(LINE, DAY), (LINE, DAY), (LINE + " ", DAY)], "log string, ds date"), parts=2)
    plan = views._jdf.queryExecution().executedPlan().toString()
    assert clicklog.LINE_KEY[0] in plan and clicklog.LINE_KEY[1] not in plan
    assert views.count() == 2
