"""Fingerprints: the edited texts exactly, and the estimates against the true similarity."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from mercato.llm import fingerprints
from tests.llm.test_jaccard_join import shingles


def jaccard(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def check(docs, rows, tolerance):
    rows = sorted(((i, t or "") for i, t in rows), key=lambda r: (r[0] is not None, r[0], r[1]))
    want = {}
    for n, (i, text) in enumerate(rows):
        after, m = rows[(n + 1) % len(rows)][1], len(text) // 4
        edited = text[: len(text) - m] + after[:m]
        want.setdefault(i, []).append((hashlib.sha256(edited.encode()).hexdigest(), len(text), jaccard(text, edited), jaccard(text, after)))
    found = {}
    for r in fingerprints.compare_edited(docs).collect():
        found.setdefault(r.doc_id, []).append((r.edited_sha256, r.n_chars, r.near_edited, r.near_next))
    assert found.keys() == want.keys()
    for i in want:
        assert len(found[i]) == len(want[i])
        for a, b in zip(sorted(found[i]), sorted(want[i])):
            assert a[:2] == b[:2]
            assert a[2:] == pytest.approx(b[2:], abs=tolerance)


def test_estimates_and_edited_texts(corpus, prose):
    texts = [prose(n, n // 2) for n in (5, 30, 60, 200, 900, 3000)] * 3
    texts += [prose(500, 7), prose(500, 7) + " end", prose(4000, 8), prose(4000, 8)[:9000]]
    rows = [(7 * i - 40, t) for i, t in enumerate(texts)]
    check(corpus(rows), rows, 0.2)


def test_odd_rows(corpus):
    rows = [(None, "É one"), (3, None), (4, ""), (5, "x"), (5, "x"), (9, "one two three"), (10, "ONE two  three"), (11, "four 日本語 six")]
    check(corpus(rows, _key="clash", fingerprint="clash"), rows, 0)
    check(corpus(rows[-1:]), rows[-1:], 0)
    assert fingerprints.compare_edited(corpus([])).count() == 0


def test_equal_texts_have_equal_fingerprints(corpus, prose):
    rows = fingerprints.compare_edited(corpus([prose(900, 1), "a b", prose(900, 1).upper(), prose(900, 2)])).collect()
    marks = {r.doc_id: r.fingerprint for r in rows}
    assert marks[0] == marks[2] != marks[3] and marks[1]


def test_short_text_in_a_long_one(corpus, prose):
    short = prose(100, 1)
    rows = fingerprints.compare_edited(corpus([short, f"{prose(9000, 2)} {short} {prose(11000, 3)}", prose(100, 4), ""])).collect()
    found = {r.doc_id: r for r in rows}
    assert found[0].near_next < 0.05 and found[0].within_next == 1
    assert found[1].within_next == 0 and found[2].within_next == found[3].within_next == 1
    assert 0.5 < found[1].within_edited < 1


def test_merged_parts_equal_the_whole(spark, prose):
    rows = []
    for n in (12, 70, 300, 900, 5000):
        words = prose(n, n).split()
        a, b = n // 10, n // 2
        # parts share four words, so that no shingle is lost between them
        rows.append([" ".join(w) for w in (words, words[: a + 4], words[a : b + 4], words[b:])])
    docs = spark.createDataFrame(rows, "whole string, a string, b string, c string")
    for name in docs.columns:
        docs = fingerprints.with_fingerprint(docs, name, f"_{name}")
    merged = fingerprints.merge(F.col("_a"), F.col("_b"), F.col("_c"))
    assert all(r.merged == r._whole for r in docs.select("_whole", merged.alias("merged")).collect())
