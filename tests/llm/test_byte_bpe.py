"""Byte-level BPE: the ids of the public library, and texts that come back whole."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import tiktoken

from mercato.llm import byte_bpe, jobs


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("own", pat_str=jobs.PIECES, mergeable_ranks=byte_bpe.read_ranks(jobs.byte_tokenizer()), special_tokens={})


def encoded(docs):
    rows = byte_bpe.decode(byte_bpe.encode(docs, jobs.byte_tokenizer(), jobs.PIECES), jobs.byte_tokenizer()).collect()
    return [(r.text, np.frombuffer(r.ids, "<u4").tolist(), bytes(r.decoded)) for r in rows]


def test_odd_texts(corpus, library):
    pick = random.Random(3)
    parts = ["a", "th", "er", " the", "e", "é", "的", "मी", "🙂", "  ", "\n", "ing", "0", "'s", "\t", " ", "_", "<|endoftext|>", "\x1c"]
    mixed = ["".join(pick.choice(parts) for _ in range(pick.randrange(300))) for _ in range(300)]
    unbroken = ["".join(pick.choice("abcdeinrst") for _ in range(n)) for n in (5, 400, 3000)]
    texts = [None, "", " ", "a", *mixed, *mixed[:5], *unbroken, "a" * 5000, "ab" * 3000, " " * 5000 + "x"]
    for text, ids, decoded in encoded(corpus(texts)):
        assert ids == library.encode_ordinary(text or "")
        assert decoded == (text or "").encode()


def test_a_very_long_piece_takes_time_in_line_with_its_length():
    pick = random.Random(4)
    ranks = byte_bpe.read_ranks(jobs.byte_tokenizer())
    word = "".join(pick.choice("abcdefghij") for _ in range(300_000)).encode()
    ids = byte_bpe.merge([word], ranks)[0]  # minutes, if each merge looked at the whole piece
    tokens = {rank: token for token, rank in ranks.items()}
    assert b"".join(map(tokens.get, ids)) == word


def test_forgotten_pieces_are_merged_again(monkeypatch, library):
    monkeypatch.setattr(byte_bpe, "KNOWN_PIECES", 3)
    encoder = byte_bpe.Encoder(jobs.byte_tokenizer(), jobs.PIECES)
    for text in ["zqxj vwkq jjxz", "zqxj pqpq", "vwkq xxzzy qqkkj", "zqxj vwkq jjxz pqpq"] * 3:
        assert np.frombuffer(encoder([text])[0], "<u4").tolist() == library.encode_ordinary(text)


def test_other_columns_stay_and_empty_tables_work(corpus):
    docs = corpus(["one two"], ids="x", decoded="y", _at="z")
    rows = byte_bpe.decode(byte_bpe.encode(docs, jobs.byte_tokenizer(), jobs.PIECES), jobs.byte_tokenizer())
    assert [(r.doc_id, r._at, bytes(r.decoded)) for r in rows.collect()] == [(0, "z", b"one two")]
    assert byte_bpe.encode(docs.limit(0), jobs.byte_tokenizer(), jobs.PIECES).count() == 0


def test_every_document_has_the_library_s_digests(spark, tables_dir, library):
    root = f"{tables_dir}/sf0.001"
    texts = {r.doc_id: r.text or "" for r in jobs.table(spark, root, "documents").collect()}
    rows = jobs.token_round_trip(spark, root).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode_ordinary(texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_short_pieces_merged_together_equal_those_merged_alone():
    pick = random.Random(5)
    ranks = byte_bpe.read_ranks(jobs.byte_tokenizer())
    pieces = ["".join(pick.choice("aabeinrst é的") for _ in range(pick.randrange(1, 30))).encode() for _ in range(2000)]
    packed = byte_bpe.ShortPieces(ranks)(pieces)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in packed] == [byte_bpe.merge([piece], ranks)[0] for piece in pieces]
    assert byte_bpe.ShortPieces(ranks)([]) == []
