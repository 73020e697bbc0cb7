"""Packing: every token has exactly one place, and few places are padding."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from mercato.llm import packing
from mercato.llm.jobs import table, word_tokenizer


def check(docs, window):
    tokenizer = Tokenizer.from_str(word_tokenizer())
    pieces = packing.pack(docs, word_tokenizer(), window).collect()
    ids = [(r.doc_id, [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]) for r in docs.collect()]
    expected = defaultdict(int)
    for i, tokens in ids:
        for s in range(0, len(tokens), window):
            expected[i, s, zlib.crc32(np.array(tokens[s : s + window], "<u4")), len(tokens)] += 1
    got = defaultdict(int)
    sequences = defaultdict(list)
    for p in pieces:
        got[p.doc_id, p.start, p.ids_crc32, p.doc_tokens] += 1
        sequences[p.sequence_id].append((p.offset, p.length))
    assert got == expected
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= window
    return 1 - sum(len(t) for _, t in ids) / (window * max(len(sequences), 1))


def test_real_documents_have_little_padding(spark, tables_dir):
    assert check(table(spark, os.path.join(tables_dir, "sf0.01"), "documents"), 4096) < 0.01


def test_odd_rows(corpus, prose):
    check(corpus([(1, None), (1, ""), (None, "Á É don't  STOP<|endoftext|>x   y\x85z 12345"), (3, "\x1c a\x0bb\x00c"),
                  (4, prose(9000, 1)), (4, prose(9000, 1))], length="clash", offset="clash"), 64)


def test_words_are_encoded_as_in_their_text(monkeypatch):
    """Signs, apostrophes, digits, special tokens and the separator within words; most words are forgotten at times."""
    monkeypatch.setattr(packing, "KNOWN_WORDS", 40)
    pick = np.random.default_rng(5)
    parts = ["a", "It", "'s", "'", "\"", ",", "...", "½", "7", "é", "\u0301", "<|endoftext|>", "<|", "中文", "don't", " ", "\n", "-", "_"]
    texts = ["".join(pick.choice(parts, n)) for n in pick.integers(0, 60, 400)]
    tokens, plain = packing.WordTokens(word_tokenizer()), Tokenizer.from_str(word_tokenizer())
    for at in range(0, 400, 20):
        ids, sizes = tokens(pa.array(texts[at : at + 20]))
        expected = [e.ids for e in plain.encode_batch(texts[at : at + 20], add_special_tokens=False)]
        assert [len(e) for e in expected] == sizes.tolist()
        assert sum(expected, []) == ids.tolist()


def test_empty_table(corpus):
    assert packing.pack(corpus([]), word_tokenizer()).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_plan_uses_up_the_histogram(seed):
    pick = np.random.default_rng(seed)
    histogram = np.zeros(513, np.int64)
    np.add.at(histogram, np.minimum(pick.lognormal(4, 1, 20_000).astype(int) + 1, 512), 1)
    used = np.zeros(513, np.int64)
    for lengths, times in packing.plan(histogram, 512):
        assert sum(lengths) <= 512
        np.add.at(used, list(lengths), times)
    assert (used == histogram).all()
    assert sum(t for _, t in packing.plan(histogram, 512)) * 512 < 1.01 * (histogram * np.arange(513)).sum()
