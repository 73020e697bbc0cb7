"""DataFrame operators against brute-force Python over small rows built here."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from mercato.operators.dedup import first_per_key, last_per_key
from mercato.operators.ranking import top_k_with_ties
from mercato.operators.sequences import number_and_next
from mercato.operators.streaks import day_runs
from mercato.operators.windows import expand_windows


def test_first_and_last_per_key(spark):
    rng = random.Random(7)
    rows = [(rng.choice([1, 2, 3, None]), rng.choice([None, 1, 2, 3, 4]), i) for i in range(200)]
    df = spark.createDataFrame(rows, "k int, t int, v int")
    first = {r["k"]: r["v"] for r in first_per_key(df, ["k"], ["t", "v"], ["v"]).collect()}
    last = {r["k"]: r["v"] for r in last_per_key(df, ["k"], ["t", "v"], ["v"]).collect()}
    groups = defaultdict(list)
    for k, t, v in rows:
        groups[k].append((t, v))
    for k, items in groups.items():
        # nulls sort last for "first" and count as oldest for "last"
        assert first[k] == min(items, key=lambda x: (x[0] is None, x[0] or 0, x[1]))[1]
        assert last[k] == max(items, key=lambda x: (x[0] is not None, x[0] or 0, x[1]))[1]


def test_top_k_with_ties(spark):
    rows = [("a", "x", 5), ("a", "y", 5), ("a", "z", 3), ("a", "w", 1), ("b", "x", 2), (None, "q", 9)]
    df = spark.createDataFrame(rows, "g string, item string, n int")
    got = sorted((r["g"] or "", r["item"], r["rk"]) for r in top_k_with_ties(df, ["g"], "n", 2).collect())
    assert got == [("", "q", 1), ("a", "x", 1), ("a", "y", 1), ("b", "x", 1)]


def test_number_and_next_matches_sorted_groups(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["s1", "s2", None]), rng.randint(0, 500), i) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, t int, v int")
    out = number_and_next(df, ["g"], ["t", "v"], "v", F.floor(F.col("t") / 50)).collect()
    got = {(r["g"], r["v"]): (r["step"], r["next_value"], r["has_next"]) for r in out}
    groups = defaultdict(list)
    for g, t, v in rows:
        groups[g].append((t, v))
    for g, items in groups.items():
        items.sort()
        for i, (_, v) in enumerate(items):
            nxt = items[i + 1][1] if i + 1 < len(items) else None
            assert got[(g, v)] == (i + 1, nxt, i + 1 < len(items))


def test_day_runs(spark):
    base = dt.date(2025, 6, 1)
    days = {"u1": [0, 1, 2, 4, 5], "u2": [3], "u3": [0, 2, 4]}
    rows = [(u, base + dt.timedelta(d)) for u, ds in days.items() for d in ds]
    out = day_runs(spark.createDataFrame(rows, "u string, d date"), ["u"], "d").collect()
    got = sorted((r["u"], (r["run_start"] - base).days, r["run_length"]) for r in out)
    assert got == [("u1", 0, 3), ("u1", 4, 2), ("u2", 3, 1), ("u3", 0, 1), ("u3", 2, 1), ("u3", 4, 1)]


def test_expand_windows(spark):
    as_of = dt.date(2025, 6, 30)
    rows = [(as_of - dt.timedelta(days=k),) for k in (0, 1, 6, 7, 29, 30)]
    out = expand_windows(spark.createDataFrame(rows, "d date"), "d", as_of).collect()
    got = sorted(((as_of - r["d"]).days, r["recent_days"]) for r in out)
    want = sorted((k, n) for (d,) in rows for n in (1, 7, 30) if (k := (as_of - d).days) < n)
    assert got == want


def test_side_by_side(spark):
    from mercato.operators.combine import side_by_side

    a = spark.createDataFrame([(1, 2), (3, None)], "x int, y int").agg(F.count("y").alias("n"), F.sum("x").alias("s"))
    b = spark.createDataFrame([], "z int").agg(F.count("z").alias("empty"), F.sum("z").alias("none"))
    row = side_by_side(a, b).collect()
    assert [tuple(r) for r in row] == [(1, 4, 0, None)]
