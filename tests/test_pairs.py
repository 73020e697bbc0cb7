"""Pairs within groups: none is lost where large groups are cut into blocks."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest

from mercato.operators.pairs import pairs_within


@pytest.mark.parametrize("block", [1, 3, 100])
def test_every_pair_once_per_group(spark, block):
    groups = [list(range(20, 0, -1)), [5, 3], [3, 5], [7], [], list(range(0, 18, 3)), [-1, -2, 9]]
    got = pairs_within(spark.createDataFrame([(g,) for g in groups], "v array<long>"), "v", block)
    assert Counter(map(tuple, got.collect())) == Counter(p for g in groups for p in combinations(sorted(g), 2))
