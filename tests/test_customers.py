"""Identity groups against a plain search, on made-up links and on the log."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from mercato.operators.components import connected_groups
from mercato.plans import jobs
from mercato.plans import reference_sql as R
from tests.helpers import data_dir, duck


def groups(links):
    """Every node with all nodes that it is joined with."""
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    found = {}
    for start in near:
        if start not in found:
            group, left = {start}, [start]
            while left:
                more = near[left.pop()] - group
                group |= more
                left += more
            found.update((node, group) for node in group)
    return found


@pytest.mark.parametrize("kind", ["chain", "star", "random", "self"])
def test_groups_of_links(spark, kind):
    pick = random.Random(1)
    order = pick.sample(range(1000), 200)
    links = {"chain": list(zip(order, order[1:])), "star": [(500, i) for i in order], "self": [(1, 1), (2, 2), (2, 3), (3, 2)],
             "random": [(pick.randrange(400), pick.randrange(400)) for _ in range(250)]}[kind]
    got = connected_groups(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == sorted((node, min(group)) for node, group in groups(links).items())


def test_no_links(spark):
    assert connected_groups(spark.createDataFrame([], "a string, b string")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_identity_groups_of_the_log(spark, scale):
    root = data_dir(scale)
    day = jobs.resolve_day(spark, root)
    sql = R.render(R.with_(R.VIEWS_UNTIL) + " SELECT DISTINCT user_id, mid_id FROM views WHERE user_id <> '' AND mid_id <> ''", day)
    found = groups([(("user", u), ("device", m)) for u, m in duck(root).sql(sql).fetchall()])
    want = []
    for (kind, name), group in found.items():
        users = [n for k, n in group if k == "user"]
        want.append((kind, name, min(users), len(users), len(group) - len(users)))
    assert sorted(map(tuple, jobs.log_to_identity_groups(spark, root, day).collect())) == sorted(want)


def test_lifecycle_reports_are_those_of_the_single_jobs(spark):
    root = data_dir("sf0.001")
    rows = {(r.report, r.metric, r.key): int(r.value) for r in jobs.users_to_lifecycle_reports(spark, root).collect() if r.metric != "retention_rate"}
    change = jobs.ads_user_change(spark, root).first()
    assert rows["ads_user_change", "user_churn_count", None] == change.user_churn_count
    assert rows["ads_user_change", "user_back_count", None] == change.user_back_count
    for r in jobs.ads_user_stats(spark, root).collect():
        assert rows["ads_user_stats", "active_user_count", str(r.recent_days)] == r.active_user_count
    for r in jobs.ads_user_retention(spark, root).collect():
        assert rows["ads_user_retention", "retention_count", str(r.create_date)] == r.retention_count
