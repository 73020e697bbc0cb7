"""Helpers for operators that work on rows the tests build."""

from __future__ import annotations

import random

import pytest


@pytest.fixture
def corpus(spark):
    """A function that makes ``documents`` rows from texts, or from (doc_id, text) pairs."""

    def make(rows, **extra):
        rows = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        columns = "".join(f", {name} string" for name in extra)
        return spark.createDataFrame([(*r, *extra.values()) for r in rows], f"doc_id long, text string{columns}")

    return make


@pytest.fixture
def prose():
    """A function that makes invented prose of so many words, the same for the same seed."""

    def make(n: int, seed: int, vocabulary: int = 5000) -> str:
        pick = random.Random(seed)
        return " ".join(f"w{pick.randrange(vocabulary)}" for _ in range(n))

    return make
