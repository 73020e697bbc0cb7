"""The Jaccard join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from mercato.llm import jaccard_join
from mercato.llm.jaccard_join import CountTree


def shingles(text: str | None) -> set:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def all_pairs(rows: list[tuple]) -> list[tuple]:
    sets = [(i, shingles(t)) for i, t in rows]
    low = {i: i for i, _ in rows if i is not None}

    def find(x):
        while low[x] != x:
            x = low[x]
        return x

    for a, (i, x) in enumerate(sets):
        for j, y in sets[:a]:
            if i is not None and j is not None and x and y and 100 * len(x & y) >= 75 * len(x | y):
                p, q = find(i), find(j)
                low[max(p, q)] = min(p, q)
    return sorted(((i, len(s), None if i is None else find(i)) for i, s in sets), key=str)


def found(docs) -> list[tuple]:
    return sorted((tuple(r) for r in jaccard_join.near_duplicates(docs).collect()), key=str)


def edited(text: str, share: float, seed: int) -> str:
    pick = random.Random(seed)
    return " ".join(f"x{pick.randrange(10**6)}" if pick.random() < share else w for w in text.split())


def test_equals_all_pairs(corpus, prose):
    passage = prose(60, 99)
    rows = []
    for g in range(12):
        base = prose(40 + 25 * g, g)
        rows += [base, base.upper()] + [edited(base, s, 100 * g + i) for i, s in enumerate((0.01, 0.02, 0.03, 0.04, 0.05))]
    rows += [f"{prose(30, 50 + i)} {passage}" for i in range(40)]
    rows = list(enumerate(rows))
    assert found(corpus(rows)) == all_pairs(rows)


def test_large_sets_of_all_sizes(corpus, monkeypatch):
    monkeypatch.setattr(jaccard_join, "DIMENSIONS", 4)
    words = [f"w{i}" for i in range(3000)]
    rows = [(i, " ".join(words[i % 3 : int(12 * 1.13**i)])) for i in range(45)]
    assert found(corpus(rows)) == all_pairs(rows)


def test_chain_of_near_copies_is_one_group(corpus):
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(words[12 * i : 12 * i + 130])) for i in range(20)]
    result = found(corpus(rows))
    assert result == all_pairs(rows)
    assert {r[2] for r in result} == {0}


def test_odd_rows(corpus, prose):
    long = prose(60_000, 1)
    rows = [(5, None), (6, ""), (7, " \t\n"), (8, "One two"), (9, "one  TWO"), (10, "two one"), (None, "one two"),
            (11, long), (12, long + " end"), (13, "É é"), (14, "é é"), (15, "same row"), (15, "same row")]
    assert found(corpus(rows, n="clash", component_id="clash")) == all_pairs(rows)


def test_empty_table(corpus):
    assert found(corpus([])) == []


def test_parts_of_large_groups_lose_no_pair(corpus, prose, monkeypatch):
    monkeypatch.setattr(jaccard_join, "MEMBERS", 3)
    base = prose(80, 3)
    rows = [(i, edited(base, 0.035, i)) for i in range(40)]
    assert found(corpus(rows)) == all_pairs(rows)


@pytest.mark.parametrize("n", [1, 15, 300])
def test_tree_finds_every_pair_that_may_overlap(n):
    pick = np.random.default_rng(n)
    counts = pick.poisson(pick.integers(1, 4, (n, 1)), (n, jaccard_join.DIMENSIONS)).astype(np.int32)
    sizes = counts.sum(1).astype(np.int64)
    q, p = CountTree(counts, sizes).search(counts, sizes, 75)
    overlap = np.minimum(counts[:, None], counts[None]).sum(2)
    union = sizes[:, None] + sizes[None] - overlap
    assert {(a, b) for a, b in np.argwhere(100 * overlap >= 75 * union)} <= set(zip(q.tolist(), p.tolist()))


def test_texts_that_share_an_id_are_kept_apart(corpus, prose):
    rows = [(1, prose(80, 1)), (9, prose(80, 2)), (9, prose(80, 3)), (9, prose(80, 3)), (9, prose(80, 1) + " end"), (None, prose(80, 1))]
    kept = jaccard_join.one_of_each(corpus(rows, _id="clash", _slot="clash", row="clash"))
    assert sorted(((r.doc_id or 0, r.text) for r in kept.collect())) == sorted([(0, prose(80, 1)), *rows[:3]])
    assert {"_id", "_slot", "row"} < set(kept.columns)
