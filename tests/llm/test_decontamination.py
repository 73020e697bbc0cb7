"""Decontamination against a comparison of every item with every window."""

from __future__ import annotations

import random
from collections import Counter

from mercato.llm import decontamination


def shingles(words):
    return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def plain(docs, items):
    found = set()
    for i, text in docs:
        words = (text or "").lower().split()
        for j, item in items:
            own = item.lower().split()
            theirs = shingles(own)
            for s in range(max(1, len(words) - len(own) + 1)):
                window = shingles(words[s : s + len(own)])
                if window and theirs and 4 * (window & theirs).total() >= 3 * (window | theirs).total():
                    found.add((i, j))
    return found


def test_equals_plain_search(spark, corpus, prose):
    pick = random.Random(5)
    items = [(i, prose(pick.randrange(12, 60), 900 + i)) for i in range(12)] + [(12, "too short here")]
    docs = []
    for i in range(80):
        words = pick.choice(items)[1].split()
        for _ in range(pick.choice([0, 0, 1, 1, 2, 5])):
            words[pick.randrange(len(words))] = "changed"
        words = words[pick.choice([0, 0, 2, 10]) :]
        docs.append((i, f"{prose(pick.randrange(40), i)} {' '.join(words).upper()} {prose(pick.randrange(40), 200 + i)}"))
    table = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_items(corpus(docs), table).collect()}
    assert found == plain(docs, items) and len(found) > 30
    clean = {r.doc_id for r in decontamination.without_items(corpus(docs), table).collect()}
    assert clean == {i for i, _ in docs} - {i for i, _ in found}


def test_items_in_several_blocks(spark, corpus, prose, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_ITEMS", 2)
    items = spark.createDataFrame([(i, prose(30, i)) for i in range(5)], "item_id long, text string")
    found = decontamination.find_items(corpus([prose(30, i) for i in range(7)]), items).collect()
    assert sorted((r.doc_id, r.item_id, r.similarity) for r in found) == [(i, i, 1.0) for i in range(5)]


def test_odd_rows(spark, corpus, prose):
    item = prose(30, 1)
    items = spark.createDataFrame([(1, item), (1, item), (2, None), (3, ""), (None, "a b c d e f")], "item_id long, text string")
    docs = corpus([(None, item), (1, None), (2, ""), (3, prose(60_000, 2) + " " + item), (4, "a b"), (4, "a b")], item_id="clash")
    found = decontamination.find_items(docs, items).collect()
    assert sorted((str(r.doc_id), r.item_id, r.first_word) for r in found) == [("3", 1, 60_000)] * 2 + [("None", 1, 0)] * 2
    clean = decontamination.without_items(docs, items)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [1, 2, 4, 4]
    assert decontamination.find_items(corpus([]), items).count() == 0
    assert decontamination.find_items(docs, items.limit(0)).count() == 0
