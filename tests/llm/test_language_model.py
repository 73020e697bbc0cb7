"""The language model against the same formulas over plain dictionaries, and its sum over all words."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from mercato.llm import language_model
from mercato.llm.scratch import Scratch
from mercato.llm.words import words


def plain(train, texts):
    """Scores by a plain implementation; words are compared in lower case."""
    tokens = lambda t: [*(t or "").lower().split(), "</s>"]
    runs = lambda t: list(zip(["<s>", "<s>", *tokens(t)], ["<s>", *tokens(t)], tokens(t)))
    triples = Counter(r for t in train for r in runs(t))
    pairs = Counter((v, w) for _, v, w in triples)
    count = Counter(w for t in train for w in tokens(t))
    preceded = Counter(w for _, w in pairs)
    after = defaultdict(list)
    for (*h, _), c in [*triples.items(), *pairs.items()]:
        after[tuple(h)].append(c)

    def discount(counts):
        n = Counter(counts)
        y = n[1] / max(n[1] + 2 * n[2], 1)
        d = [min(max(i - (i + 1) * y * n[i + 1] / n[i] if n[i] else i / 2, 0.1), i) for i in (1, 2, 3)]
        return lambda c: d[min(c, 3) - 1] if c else 0

    top, high, low = (discount(c.values()) for c in (triples, pairs, preceded))
    spare = sum(low(c) for c in preceded.values())

    def probability(u, v, w):
        own = (preceded[w] - low(preceded[w]) + spare / (len(count) + 1)) / len(pairs)
        for head, c, off in (((v,), pairs[v, w], high), ((u, v), triples[u, v, w], top)):
            if head in after:
                own = (c - off(c) + sum(map(off, after[head])) * own) / sum(after[head])
        return own

    total = count.total()
    for t in texts:
        own = tokens(t)
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in own)
        yield len(own), sum(count[w] > 0 for w in own), base, sum(math.log10(probability(*r)) for r in runs(t))


@pytest.mark.parametrize("held", [language_model.HELD_WORDS, 50])
def test_equals_plain_model(spark, corpus, prose, monkeypatch, held):
    monkeypatch.setattr(language_model, "HELD_WORDS", held)
    train = [prose(60, i, 40) for i in range(30)] + ["The the THE the"] * 3 + ["", None]
    texts = [*train, prose(50, 99, 80), "unseen words only", "the", prose(60_000, 5, 60)]
    with Scratch(spark) as scratch:
        rows = language_model.score(corpus(texts, score="clash"), language_model.train(corpus(train), scratch)).collect()
    for r, want in zip(sorted(rows, key=lambda r: r.doc_id), plain(train, texts), strict=True):
        assert (r.n_tokens, r.n_known, r.base_score, r.score) == pytest.approx(want)


def test_probabilities_sum_to_one(spark, corpus, prose):
    train = [prose(60, i, 40) for i in range(20)]
    with Scratch(spark) as scratch:
        model = language_model.train(corpus(train), scratch)
        kinds = np.append(np.unique(words(pa.array(train)).hashes), [language_model.END, np.uint64(99)])
        start, (first, before, _, _) = language_model.START, language_model.triples(pa.array(train))
        for head in [(start, start), (start, before[1]), (first[9], before[9]), (np.uint64(99), kinds[0]), (kinds[0], np.uint64(99))]:
            assert (10 ** model.log10(*(np.full(len(kinds), h) for h in head), kinds)[0]).sum() == pytest.approx(1)


def test_empty_tables(spark, corpus):
    with Scratch(spark) as scratch:
        model = language_model.train(corpus([]), scratch)
        rows = language_model.score(corpus([(None, "a b"), (1, None), (1, None)]), model).collect()
        assert len(rows) == 3 and all(r.n_known == 0 and math.isfinite(r.score) for r in rows)
        assert language_model.score(corpus([]), model).count() == 0


@pytest.mark.parametrize("n", [0, 1, 31, 5000])
def test_stored_keys_and_numbers_are_found_again(tmp_path, n):
    pick = np.random.default_rng(n)
    keys = np.unique(pick.integers(0, 2**64, n, np.uint64))
    numbers = pick.choice([0, 1, 254, 255, 256, 2**40], (len(keys), 3))
    language_model._save_keys(str(tmp_path), "keys", keys, 0)
    language_model._save_numbers(str(tmp_path), "numbers", numbers, 0)
    asked = np.concatenate([pick.integers(0, 2**64, 1000, np.uint64), pick.permutation(keys)])
    here, at = language_model._find_keys(str(tmp_path), "keys", asked)
    assert here.tolist() == list(range(1000, len(asked)))
    assert (keys[at] == asked[here]).all()
    assert (language_model._numbers(str(tmp_path), "numbers", at[:, None] * 3 + np.arange(3)) == numbers[at]).all()


@pytest.mark.parametrize("top", [3, 2**40, 2**64 - 1])
def test_order_of_keys_is_the_stable_one(top):
    pick = np.random.default_rng(0)
    for n in (0, 1, 2, 5000):
        keys = np.append(pick.integers(0, top, n, np.uint64), pick.integers(0, 5, n, np.uint64))  # some differ in low bits only
        assert (language_model._order(keys) == np.argsort(keys, kind="stable")).all()


def test_every_triple_is_counted_in_one_pass_and_no_pass_shuffles_all(corpus, prose):
    docs, shards, frequent = corpus([prose(500, i) for i in range(20)]), 8, np.array([language_model.START])
    passes = [{r.shard for r in language_model._count_triples(docs, shards, frequent, turn).collect()} for turn in range(language_model.PASSES)]
    assert len(passes) > 1 and sorted(s for found in passes for s in found) == list(range(shards))
