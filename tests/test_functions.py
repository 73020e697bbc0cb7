"""Column functions on small rows built here, including odd values, against plain Python."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from mercato.functions.dates import epoch_seconds, local_time_from_epoch_ms, on_day
from mercato.functions.masking import mask_email, mask_name, mask_phone
from mercato.functions.ratios import rounded_rate, truncated_div
from mercato.functions.text import SPEND_REDUCE, fill


def test_masking(spark):
    # Made-up personal data for the test.
    rows = [
        ("Alice", "13912345678", "alice@mail.example.com"),
        ("张三", "1391234567", "Bob.Smith@example.com"),
        (None, " 13912345678", "carol@localhost"),
        ("x", "12012345678", "DAVE@EXAMPLE.COM"),
        ("", None, None),
    ]
    df = spark.createDataFrame(rows, "name string, phone string, email string")
    out = df.select(mask_name("name").alias("n"), mask_phone("phone").alias("p"), mask_email("email").alias("e")).collect()
    assert [tuple(r) for r in out] == [
        ("A*", "139*", "*@mail.example.com"), ("张*", None, None), (None, None, None), ("x*", None, "*@EXAMPLE.COM"), ("*", None, None)]


def test_rounded_rate_and_truncated_div(spark):
    pairs = [(1, 3), (2, 3), (1, 8), (5, 200), (0, 7), (7, 0), (-7, 2), (10**12, 7), (None, 3)]
    df = spark.createDataFrame(pairs, "n long, d long")
    out = df.select(rounded_rate("n", "d").alias("r"), truncated_div("n", "d").alias("t")).collect()
    for (n, d), r in zip(pairs, out):
        if n is None or d == 0:
            assert r["r"] is None and r["t"] is None
            continue
        exact = decimal.Decimal(n) / decimal.Decimal(d)
        if n >= 0:
            assert r["r"] == exact.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
        assert r["t"] == int(exact)


def test_local_time_from_epoch_ms(spark):
    values = [0, 1751299199999, 1751299200000, None, 2**62]
    df = spark.createDataFrame([(v,) for v in values], "ms long")
    out = df.select(local_time_from_epoch_ms("ms").alias("t")).collect()
    for v, r in zip(values, out):
        if v is None or v > 253402300799999:
            assert r["t"] is None
        else:
            want = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=v, hours=8)
            assert r["t"] == want


def test_on_day_and_epoch_seconds(spark):
    ts = [dt.datetime(2025, 6, 29, 23, 59, 59), dt.datetime(2025, 6, 30, 0, 0), dt.datetime(2025, 7, 1, 0, 0)]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp_ntz")
    out = df.select(on_day("t", dt.date(2025, 6, 30)).alias("in"), epoch_seconds("t").alias("s")).collect()
    assert [r["in"] for r in out] == [False, True, False]
    assert [r["s"] for r in out] == [int((t - dt.datetime(1970, 1, 1)).total_seconds()) for t in ts]


def test_fill_template(spark):
    df = spark.createDataFrame([(100, 10), (None, 5)], "a int, b int")
    out = [r[0] for r in df.select(fill(SPEND_REDUCE, "a", F.col("b"))).collect()]
    assert out == [SPEND_REDUCE.format(100, 10), None]


def test_masks_refuse_a_line_break_after_the_value(spark):
    # phone numbers and addresses made up for the test
    rows = [("13912345678", "ab@cd.ef"), ("13912345678\n", "ab@cd.ef\n")]
    df = spark.createDataFrame(rows, "p string, e string").select(mask_phone("p"), mask_email("e"))
    assert [tuple(r) for r in df.collect()] == [("139*", "*@cd.ef"), (None, None)]
