"""Byte-level BPE: texts to token ids and back, by a vocabulary of byte strings with merge ranks.

A text is cut by a split pattern, and each piece is merged by itself: while two neighbouring parts together are in the
vocabulary, those of the lowest rank are joined, the leftmost first. Short pieces are merged many at once, as rows of a
matrix. For long ones, which rank is next is read off a two-level bitmap, so a piece takes time in line with its length,
even where a whole text without spaces is one piece.

Ids are kept packed, as little-endian unsigned 32-bit integers in one binary value per text.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from itertools import accumulate, pairwise
from struct import pack

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from mercato.llm.columns import with_computed

LOW_BITS = 8  # ranks that share all but these bits share a bitmap
KNOWN_PIECES = 200_000  # and as many that were known before
SHORT_BYTES = 64  # longer pieces are merged one merge at a time
SHORT_PIECES = 20_000  # merged at once
NO_RANK = 1 << 32


def read_ranks(vocabulary: str) -> dict[bytes, int]:
    """Byte strings and their ranks: one pair a line, the string in base64."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, vocabulary.splitlines())}


class RankQueue:
    """Places by merge rank, in one bucket per rank; bitmaps of two levels tell which ranks have a bucket."""

    def __init__(self):
        self.buckets: dict[int, list[int]] = {}
        self.low: dict[int, int] = {}  # bit r of low[h]: there is a bucket for rank h * 256 + r
        self.high = 0  # bit h: low[h] isn't 0

    def open(self, rank: int) -> list[int]:
        """A new bucket for a rank that has none."""
        high = rank >> LOW_BITS
        self.low[high] = self.low.get(high, 0) | 1 << (rank & (1 << LOW_BITS) - 1)
        self.high |= 1 << high
        self.buckets[rank] = bucket = []
        return bucket

    def lowest(self) -> int:
        """The lowest rank with a bucket: the first bit set on each level."""
        high = (self.high & -self.high).bit_length() - 1
        low = self.low[high]
        return high << LOW_BITS | (low & -low).bit_length() - 1

    def close(self, rank: int) -> None:
        """Take out the rank's bucket."""
        del self.buckets[rank]
        high = rank >> LOW_BITS
        self.low[high] ^= 1 << (rank & (1 << LOW_BITS) - 1)
        if not self.low[high]:
            self.high ^= 1 << high


def merge(pieces: list[bytes], ranks: dict[bytes, int]) -> list[list[int]]:
    """Ids of each piece. No piece is empty.

    All pieces stand in one row and share the queue, but parts never join across their edges, so the order of merges
    within each is as if it were alone. Parts form a linked list over the places where they start. A place's entry in
    the queue is stale once the pair of parts that starts there has another rank.
    """
    row, n = b"".join(pieces), sum(map(len, pieces))
    edge = bytearray(n + 1)
    starts = [0, *accumulate(map(len, pieces))]
    for start in starts:
        edge[start] = 1
    after, before = list(range(1, n + 2)), list(range(-1, n))
    queue, rank_of = RankQueue(), ranks.get
    buckets = queue.buckets
    pair = [None if edge[i + 1] else rank_of(row[i : i + 2]) for i in range(n)]
    for i, rank in enumerate(pair):
        if rank is not None:
            (buckets.get(rank) or queue.open(rank)).append(i)
    while queue.high:
        rank = queue.lowest()
        bucket = buckets[rank]
        bucket.sort(reverse=True)
        lowest = rank
        while bucket and lowest == rank:
            i = bucket.pop()
            if pair[i] != rank:
                continue
            gone = after[i]
            end = after[i] = after[gone]
            before[end] = i
            pair[gone] = pair[i] = None
            if not edge[end]:
                new = pair[i] = rank_of(row[i : after[end]])
                if new is not None:
                    (buckets.get(new) or queue.open(new)).append(i)
                    if new < lowest:
                        lowest = new
            if not edge[i]:
                i = before[i]
                new = pair[i] = rank_of(row[i:end])
                if new is not None:
                    (buckets.get(new) or queue.open(new)).append(i)
                    if new < lowest:
                        lowest = new
        if not bucket:
            queue.close(rank)
    found = []
    for i, stop in pairwise(starts):
        ids = []
        while i < stop:
            ids.append(ranks[row[i : after[i]]])
            i = after[i]
        found.append(ids)
    return found


class ShortPieces:
    """Merges many short pieces at once: each step joins one pair of parts in every piece that still has one to join."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [(ranks[a] << 32 | ranks[b], rank) for token, rank in ranks.items() for i in range(1, len(token))
                 if (a := token[:i]) in ranks and (b := token[i:]) in ranks]
        self.pairs, self.joined = np.array([*sorted(pairs), (2**63 - 1, NO_RANK)], np.int64).T.copy()
        self.single = np.array([ranks[bytes([i])] for i in range(256)], np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of two neighbouring parts together, NO_RANK where the vocabulary lacks them."""
        pair = left << 32 | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.joined[at], NO_RANK)

    def __call__(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of each piece. No piece is empty.

        All rows of the matrix have the same number of parts. It falls by one with every step, and pieces of so many bytes
        join then.
        """
        of_size: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            of_size.setdefault(len(piece), []).append(i)
        found = [b""] * len(pieces)
        width = max(of_size, default=0)
        own, parts, ranks = np.zeros(0, np.int64), np.zeros((0, width), np.int64), np.zeros((0, max(width - 1, 0)), np.int64)
        for width in range(width, 0, -1):
            if new := of_size.get(width):
                fresh = self.single[np.frombuffer(b"".join([pieces[i] for i in new]), np.uint8)].reshape(-1, width)
                own, parts = np.append(own, new), np.concatenate([parts, fresh])
                ranks = np.concatenate([ranks, self._rank(fresh[:, :-1], fresh[:, 1:])])
            at = ranks.argmin(1) if width > 1 else np.zeros(len(own), np.int64)
            lowest = ranks[np.arange(len(own)), at] if width > 1 else np.full(len(own), NO_RANK)
            done = lowest == NO_RANK
            packed = parts[done].astype("<u4").tobytes()
            for k, i in enumerate(own[done].tolist()):
                found[i] = packed[4 * width * k : 4 * width * (k + 1)]
            if width == 1:
                break
            own, at, lowest = own[~done], at[~done], lowest[~done]
            parts = parts[~done][np.arange(width) != at[:, None] + 1].reshape(len(own), width - 1)
            ranks = ranks[~done][np.arange(width - 1) != at[:, None]].reshape(len(own), width - 2)
            parts[np.arange(len(own)), at] = lowest
            for rows, left in ((np.flatnonzero(at > 0), at - 1), (np.flatnonzero(at < width - 2), at)):
                ranks[rows, left[rows]] = self._rank(parts[rows, left[rows]], parts[rows, left[rows] + 1])
        return found


class Encoder:
    """Packed ids of texts. Pieces met of late aren't merged again; their number is bounded."""

    def __init__(self, vocabulary: str, pattern: str):
        self.ranks, self.cut = read_ranks(vocabulary), regex.compile(pattern).findall
        self.merge_short = ShortPieces(self.ranks)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        cuts = [self.cut(text or "") for text in texts]
        short, long = [], []
        for piece in set().union(*cuts).difference(self.known):
            if piece in self.older:
                self.known[piece] = self.older[piece]
            elif (raw := piece.encode()) in self.ranks:
                self.known[piece] = pack("<I", self.ranks[raw])
            else:
                (short if len(raw) <= SHORT_BYTES else long).append((piece, raw))
        for at in range(0, len(short), SHORT_PIECES):
            part = short[at : at + SHORT_PIECES]
            self.known.update(zip([piece for piece, _ in part], self.merge_short([raw for _, raw in part])))
        for (piece, _), ids in zip(long, merge([raw for _, raw in long], self.ranks)):
            self.known[piece] = pack(f"<{len(ids)}I", *ids)
        found = [b"".join(map(self.known.__getitem__, cut)) for cut in cuts]
        if len(self.known) > KNOWN_PIECES:
            self.known, self.older = {}, {piece: ids for piece, ids in self.known.items() if len(piece) < 100}
        return found


@lru_cache(maxsize=1)
def _encoder(vocabulary: str, pattern: str) -> Encoder:
    return Encoder(vocabulary, pattern)


@lru_cache(maxsize=1)
def _tokens(vocabulary: str) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(vocabulary).items()}


def encode(docs: DataFrame, vocabulary: str, pattern: str) -> DataFrame:
    """``docs`` with ``ids``, the packed ids of each ``text``.

    ``vocabulary`` is the text of a rank file (see :func:`read_ranks`); all single bytes must be in it. ``pattern`` cuts
    texts into pieces. Special tokens don't exist: their names are ordinary text. A null or empty text has no ids but an
    empty value. Every row is encoded, repeated rows too, and other columns are kept; one named ``ids`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return with_computed(docs, "ids", T.BinaryType(), lambda texts: _encoder(shared.value, pattern)(texts), "text")


def decode(rows: DataFrame, vocabulary: str) -> DataFrame:
    """``rows`` with ``decoded``, the bytes that the packed ids in ``ids`` stand for; null ids give no bytes.

    An id that isn't in the vocabulary raises. The bytes needn't be a valid text, as ids can end within a character.
    """
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)

    def convert(values: list[bytes | None]) -> list[bytes]:
        token = _tokens(shared.value).__getitem__
        return [b"".join(map(token, np.frombuffer(ids or b"", "<u4").tolist())) for ids in values]

    return with_computed(rows, "decoded", T.BinaryType(), convert, "ids")
