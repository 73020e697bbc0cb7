"""The as-of join against a loop over all pairs."""

from __future__ import annotations

import random

import pytest

from mercato.operators.asof import latest_event


def plain(rows, events):
    out = []
    for key, time, name in rows:
        seen = [(-t, v is None, v or "", w) for k, t, v, w in events if None not in (k, t, key, time) and k == key and t <= time]
        best = min(seen, default=None)
        out.append((key, time, name, None if best is None or best[1] else best[2], best and best[3]))
    return sorted(out, key=repr)


@pytest.mark.parametrize("chunk", [1, 7, 50, 1000])
def test_equals_the_plain_version(spark, chunk):
    pick = random.Random(chunk)
    keys = ["busy"] * 10 + ["a", "b", "c", None]
    events = [(pick.choice(keys), pick.choice([None, *range(-100, 300)]), pick.choice([None, "x", "y", "z"]), 1) for _ in range(400)]
    events += [("late", 50, None, 1), ("late", 50, "v", 1), ("only null", 0, None, 1)]
    rows = [(pick.choice(keys), pick.choice([None, *range(-120, 320)]), str(i % 50)) for i in range(300)]
    rows += [("late", 49, "p"), ("late", 50, "q"), ("late", 9000, "q"), ("only null", 3, "r"), ("nobody", 1, "s")]
    got = latest_event(spark.createDataFrame(rows, "k string, t long, name string"),
                       spark.createDataFrame(events, "k string, t long, v string, w int"), ["k"], "t", ["v", "w"], chunk)
    assert got.columns == ["k", "t", "name", "v", "w"]
    assert sorted(map(tuple, got.collect()), key=repr) == plain(rows, events)


def test_empty_tables(spark):
    rows, events = spark.createDataFrame([("a", 1)], "k string, t long"), spark.createDataFrame([], "k string, t long, v string")
    assert [tuple(r) for r in latest_event(rows, events, ["k"], "t", ["v"], 5).collect()] == [("a", 1, None)]
    assert latest_event(rows.limit(0), events, ["k"], "t", ["v"], 5).count() == 0
