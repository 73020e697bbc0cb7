"""Substring removal against a plain scan that remembers every string."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from mercato.llm import substring_dedup


def plain(rows, length):
    """Texts without the repeated bytes, by looking up every string in a set."""
    seen, left = {}, []
    for number, (i, text) in enumerate(sorted(rows, key=lambda r: r[0])):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for s in range(len(raw) - length + 1):
            if raw[s : s + length] in seen:
                gone[s : s + length] = b"\1" * length
            seen.setdefault(raw[s : s + length], (number, s))
        left.append((i, bytes(b for b, g in zip(raw, gone) if not g).decode(errors="ignore")))
    return left


def found(docs, length):
    return sorted((r.doc_id, r.text) for r in substring_dedup.remove_repeats(docs, length).collect())


@pytest.mark.parametrize("length", [32, 100, 150])
def test_equals_plain_scan(corpus, prose, length):
    pick = random.Random(length)
    passages = [prose(40, 1000 + i) for i in range(6)]
    rows = []
    for i in range(60):
        parts = [prose(pick.randrange(1, 60), i), *pick.sample(passages, pick.randrange(3)), prose(9, 500 + i)]
        at = pick.randrange(60)
        rows.append((i, " ".join(parts)[at:] + "é" * pick.choice([0, 0, 80]) + "ab" * pick.choice([0, 0, 200])))
    rows += [(60, rows[3][1]), (61, rows[3][1]), (62, rows[4][1][5:] + "!"), (63, "x" * 5000)]
    assert found(corpus(rows), length) == plain(rows, length)


def test_odd_rows(corpus, prose):
    text = prose(30, 1)
    rows = [(None, text), (1, None), (2, ""), (3, "short"), (4, text), (5, "again " + text), (5, "again " + text)]
    docs = corpus(rows, start="clash", ranges="clash")
    result = substring_dedup.remove_repeats(docs)
    assert result.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in result.collect()), key=str) == sorted(
        [(None, text), (1, ""), (2, ""), (3, "short"), (4, ""), (5, "again "), (5, "again ")], key=str)


def test_empty_table(corpus):
    assert found(corpus([]), 100) == []


def test_later_steps_take_only_what_is_open(prose):
    texts = pa.array([prose(100, 1), prose(100, 2), prose(100, 3)])
    open_runs = [[], [{"start": 40, "count": 20}, {"start": 7, "count": 1}], [{"start": 0, "count": 3}]]
    runs = pa.array(open_runs, pa.list_(pa.struct([("start", pa.int32()), ("count", pa.int32())])))
    for block in (8, 1):
        found = substring_dedup._stretches(texts, 100, block, runs)
        starts = [(r, s + i) for r, s, n in zip(found["row"], found["start"], found["count"]) for i in range(n)]
        assert max(found["count"]) <= block
        assert sorted(starts) == [(1, 7), *((1, s) for s in range(40, 60)), (2, 0), (2, 1), (2, 2)]
