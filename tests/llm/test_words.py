"""Word hashes and shingle sets."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from mercato.llm.jaccard_join import shingle_sets
from mercato.llm.words import words


def test_hash_depends_on_the_word_alone():
    pick = random.Random(5)
    letters = "aZé漢[@\x1f"  # made up for the test, as are the texts
    texts = ["".join(pick.choice(letters + " \t\n") for _ in range(pick.randrange(2000))) for _ in range(20)] + [None, "", " ", letters * 500]
    found = words(pa.array(texts))
    ascii_lower = {i: i + 32 for i in range(65, 91)}
    expected = [w for t in texts for w in (t or "").translate(ascii_lower).replace("\t", " ").replace("\n", " ").split(" ") if w]
    alone = {w: words(pa.array([w])).hashes[0] for w in set(expected)}
    assert len(set(alone.values())) == len(alone)
    assert found.hashes.tolist() == [alone[w] for w in expected]


def test_shingle_sets_are_sorted_and_distinct_within_each_text():
    texts = ["a b c a b c a b", None, "x", "c b a c b a", "b c a b"]
    keys, owner, n = shingle_sets(pa.array(texts), 2)
    assert n.tolist() == [3, 0, 1, 3, 3]
    assert owner.tolist() == np.repeat(np.arange(5), n).tolist()
    sets = np.split(keys, np.cumsum(n)[:-1])
    assert all((np.diff(s.astype(object)) > 0).all() for s in sets)
    assert set(sets[0]) == set(sets[4]) and not set(sets[0]) & set(sets[3])
