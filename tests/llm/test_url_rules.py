"""URL verdicts: the parts of odd URLs, written rules, and mined ones."""

from __future__ import annotations

from mercato.llm import url_rules
from mercato.llm.jobs import URL_RULES

CASES = {
    "http://A.Example.NET/en/x?y#z": ("a.example.net", "/en/x", "example.net/en/", "allow"),
    "https://x.net/de": ("x.net", "/de", "net/", "block"),
    "https://notexample.com/de/1": ("notexample.com", "/de/1", None, None),
    "https://example.com/de/1": ("example.com", "/de/1", "example.com/de/", "block"),
    "https://x.net": ("x.net", "", None, None),
    "https://x.net?a=/b": ("x.net", "", None, None),
    "a://b.org/fr/://c": ("b.org", "/fr/://c", "org/fr/", "allow"),
    "net/": ("", "", None, None),
    "": ("", "", None, None),
    "://net/\n?": ("net", "/\n", "net/", "block"),
    None: ("", "", None, None),
}


def test_written_rules_and_parts(spark):
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(CASES)], "page_id long, url string, host string")
    rows = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge(pages, URL_RULES).collect()}
    assert len(rows) == len(CASES)
    for url, (host, path, rule, verdict) in CASES.items():
        assert rows[url][:3] == (host, path, rule)
        assert rows[url][3] == verdict if verdict else rows[url][3] in ("allow", "block")


def test_mined_rules_decide_the_rest(spark):
    urls = [f"http://shop{i}.net/casino/{i}" for i in range(30)] + [f"http://a{i}.example.net/en/news/{i}" for i in range(30)]
    urls += ["http://b.com/casino/7", "http://b.com/news/7", "http://b.com/else"] * 2
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    rows = url_rules.judge(pages, URL_RULES).where("rule is null").collect()
    assert sorted((r.path, r.verdict) for r in rows) == [("/casino/7", "block")] * 2 + [("/else", "allow")] * 2 + [("/news/7", "allow")] * 2


def test_nothing_to_learn_from(spark):
    pages = spark.createDataFrame([("http://a.com/x",)], "url string")
    assert [r.verdict for r in url_rules.judge(pages, URL_RULES).collect()] == ["allow"]
    assert url_rules.judge(pages.limit(0), URL_RULES).count() == 0


def test_rules_that_add_nothing_are_left_out(spark):
    rows = [(["a", "b", "c"], "block")] * 8 + [(["a", "d"], "block")] * 2 + [(["b"], "allow")] * 4 + [(["b", "c"], "allow")]
    rules = url_rules.mine(spark.createDataFrame(rows, "tokens array<string>, verdict string"), 0.1, 0.6).collect()
    # c alone is right in 8 of 9 cases, b in 8 of 13; b with c is no better than c
    assert sorted((r.needs, r.verdict) for r in rules) == [([t], "block") for t in "abcd"]
