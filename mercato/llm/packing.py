"""Packing of tokenised documents into training sequences with little padding.

Documents are cut only where they exceed a sequence: into full sequences and one remainder. What is planned is
the histogram of the remainders' lengths, which has a fixed size however many documents there are:

1. Short combinations of lengths that fill a window are enumerated.
2. Non-negative least squares finds how often to repeat each so that together they use up the histogram.
3. The repeats are rounded down, and what is left is packed greedily, longest piece first.

Pieces then take the places planned for their length, in an order numbered in parts that tasks share.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mercato.llm.scratch import Scratch
from mercato.llm.words import map_texts, words

KNOWN_WORDS = 500_000
JOINED_WORDS = 64  # encoded at once: the tokenizer's own results take far more memory than the ids in them
MARK = "½"  # stands between words that are encoded together


# ------------------------------------------------------------------ tokens

def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places start, start + 1 and so on of every run, one run after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


class WordTokens:
    """Token ids of words, each distinct word encoded once while it is remembered.

    Fits tokenizers that lower-case, drop white space and never join what it separates, nor a letter with a sign such as a
    comma beside it. So words are parted there, and those with and without a comma are the same. Apostrophes and the signs of
    special tokens part nothing.
    New words are encoded many at once with MARK between them, whose id shows where each word ends. Words that hold MARK,
    or all if the tokenizer has no id for it or joins it with what stands beside it, are encoded one by one.
    """

    def __init__(self, model: str):
        tokenizer = Tokenizer.from_str(model)
        self.encode = tokenizer.encode_batch_fast
        special = "".join(token.content for token in tokenizer.get_added_tokens_decoder().values())
        self.kinds = np.zeros(256, np.uint8)
        self.kinds[[ord(c) for c in string.ascii_letters]] = 1
        self.kinds[[ord(c) for c in string.punctuation if c not in special + "'"]] = 2
        self.mark, trial = None, ["a", ".", "5", "'s", "é"]
        mark, joined, *apart = (e.ids for e in self.encode([MARK, MARK.join(trial), *trial], add_special_tokens=False))
        if len(mark) == 1 and joined == sum((mark + ids for ids in apart), [])[1:]:
            self.mark = mark[0]
        self.known, self.uses = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.at, self.sizes, self.pool = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def forget(self) -> None:
        """Keep the quarter of the words that was used most, and its ids."""
        kept = np.sort(np.argsort(-self.uses, kind="stable")[: KNOWN_WORDS // 4])
        self.known, self.uses, self.sizes = self.known[kept], self.uses[kept], self.sizes[kept]
        self.pool = self.pool[_runs(self.at[kept], self.sizes)]
        self.at = np.cumsum(self.sizes) - self.sizes

    def _apart(self, raw: np.ndarray) -> np.ndarray:
        """Whether each byte is a letter after a sign or a sign after a letter."""
        kinds = self.kinds[raw]
        return np.append(False, kinds[1:] + kinds[:-1] == 3)[: len(raw)]

    def _learn(self, kinds: np.ndarray, spelt: list[str]) -> None:
        alone = np.array([self.mark is None or MARK in word for word in spelt])
        order = np.argsort(alone, kind="stable")
        ids, sizes = [], []
        for at in range(0, len(order), JOINED_WORDS):
            part = order[at : at + JOINED_WORDS]
            joined = [spelt[i] for i in part[~alone[part]]]
            if joined:
                found = np.array(self.encode([MARK.join([*joined, ""])], add_special_tokens=False)[0].ids, np.uint32)
                sizes.append(np.diff(np.flatnonzero(found == self.mark), prepend=-1) - 1)
                ids.append(found[found != self.mark])
            for i in part[alone[part]]:
                found = np.array(self.encode([spelt[i]], add_special_tokens=False)[0].ids, np.uint32)
                sizes.append([len(found)])
                ids.append(found)
        size, start = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        size[order] = np.concatenate(sizes)
        start[order] = len(self.pool) + np.cumsum(size[order]) - size[order]
        place = np.searchsorted(self.known, kinds)
        self.pool = np.concatenate([self.pool, *ids])
        self.known, self.uses = np.insert(self.known, place, kinds), np.insert(self.uses, place, 0)
        self.at, self.sizes = np.insert(self.at, place, start), np.insert(self.sizes, place, size)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and each text's number of them."""
        found = words(texts, self._apart)
        if not len(found.hashes):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        kinds, first, each, uses = np.unique(found.hashes, return_index=True, return_inverse=True, return_counts=True)
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        place = np.searchsorted(self.known, kinds)
        new = np.ones(len(kinds), bool)
        inside = place < len(self.known)
        new[inside] = self.known[place[inside]] != kinds[inside]
        if new.any():
            raw = found.raw.tobytes()
            self._learn(kinds[new], [raw[found.starts[i] : found.ends[i]].decode() for i in first[new]])
            place = np.searchsorted(self.known, kinds)
        self.uses[place] += uses
        place = place[each]
        sizes = self.sizes[place]
        bounds = np.concatenate([[0], np.cumsum(sizes)])[found.first]
        return self.pool[_runs(self.at[place], sizes)], np.diff(bounds)


@lru_cache(maxsize=1)
def _tokens(model: str) -> WordTokens:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokens(model)


def cut(docs: DataFrame, tokenizer: str, window: int = 4096, end: int = 2) -> DataFrame:
    """Pieces of every row's token ids with ``end`` after them: full windows and one remainder.

    ``tokenizer`` is the text of a tokenizer's JSON file. A null or empty text is the one id ``end``.
    """
    model = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        flat, sizes = _tokens(model.value)(part["text"])
        rows, at = [], 0
        for i, n in enumerate(sizes.tolist()):
            ids = np.append(flat[at : at + n], np.uint32(end)).astype("<u4")
            at += n
            rows += [(i, s, min(window, n + 1 - s), zlib.crc32(ids[s : s + window]), n + 1) for s in range(0, n + 1, window)]
        i, *columns = zip(*rows)
        return pa.record_batch([part["doc_id"].take(pa.array(i)), *(pa.array(c, pa.int64()) for c in columns)],
                               ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return map_texts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), run,
                     "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


# ------------------------------------------------------------------ plan

def _combinations(histogram: np.ndarray, window: int, each: int, deepest: int) -> list[tuple[int, ...]]:
    """For every length that occurs, some sets of up to ``deepest`` lengths that fill a window or nearly do."""
    lengths = np.flatnonzero(histogram)
    share = np.cumsum(histogram[lengths]) / histogram.sum()
    draw = np.random.default_rng(0)
    found = set()
    for first in lengths:
        for _ in range(each):
            combination, left = [int(first)], window - int(first)
            while left and len(combination) < deepest:
                fits = np.searchsorted(lengths, left, "right")
                if not fits:
                    break
                close = lengths[fits - 1] == left or len(combination) == deepest - 1
                pick = fits - 1 if close else min(np.searchsorted(share, draw.random() * share[fits - 1]), fits - 1)
                combination.append(int(lengths[pick]))
                left -= int(lengths[pick])
            if left <= window // 256:
                found.add(tuple(sorted(combination, reverse=True)))
    return sorted(found, reverse=True)


def _repeats(combinations: list[tuple[int, ...]], histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """How often to repeat each combination: non-negative least squares against the histogram.

    Projected gradient steps with momentum; rows are scaled so that rare lengths count as much as common ones.
    """
    column = np.repeat(np.arange(len(combinations)), [len(c) for c in combinations])
    row = np.concatenate([np.array(c) for c in combinations])
    scale = 1 / np.sqrt(np.maximum(histogram, 1))
    uses = np.bincount(row, minlength=len(histogram))
    # the largest eigenvalue is at most the largest sum of a row times the largest of a column
    reach = np.bincount(column, weights=(scale**2 * uses)[row])
    pace = 1 / np.maximum(reach, 1e-12)
    x = y = np.zeros(len(combinations))
    for step in range(steps):
        miss = np.bincount(row, weights=y[column], minlength=len(histogram)) - histogram
        new = np.maximum(y - pace * np.bincount(column, weights=(scale**2 * miss)[row]), 0)
        x, y = new, new + step / (step + 3) * (new - x)
    return x


def plan(histogram: np.ndarray, window: int, each: int = 6, deepest: int = 12) -> list[tuple[tuple[int, ...], int]]:
    """Sets of lengths and how many sequences get each; together they hold ``histogram[n]`` pieces of every length n."""
    left = histogram.astype(np.int64).copy()
    found = [((window,), int(left[window]))] if left[window] else []
    left[window] = 0
    if left.any() and (combinations := _combinations(left, window, each, deepest)):
        repeats = _repeats(combinations, left)
        for i in np.argsort(-repeats, kind="stable"):
            need = np.unique(combinations[i], return_counts=True)
            times = min(int(repeats[i]), int((left[need[0]] // need[1]).min()))
            if times:
                left[need[0]] -= times * need[1]
                found.append((combinations[i], times))
    while left.any():
        pieces, room, free = [], window, left.copy()
        while len(fits := np.flatnonzero(free[: room + 1])):
            n = int(fits[-1])
            pieces.append(n)
            free[n] -= 1
            room -= n
        need = np.unique(pieces, return_counts=True)
        times = int((left[need[0]] // need[1]).min())
        left[need[0]] -= times * need[1]
        found.append((tuple(pieces), times))
    return found


# ------------------------------------------------------------------ placement

def place(pieces: DataFrame, window: int = 4096) -> DataFrame:
    """``pieces`` (doc_id, start, length and others) with sequence_id and offset. They must not change when read again."""
    counts = pieces.groupBy("length").count().collect()  # at most one row per length up to the window
    histogram = np.zeros(window + 1, np.int64)
    for n, count in counts:
        histogram[n] = count
    places, sequences = [], 0
    for lengths, times in plan(histogram, window):
        for n, offset in zip(lengths, np.cumsum((0, *lengths))):
            places.append((n, times, sequences, offset))
        sequences += times
    table = np.array(sorted(places), np.int64).reshape(-1, 4)
    lengths, times, base, offsets = table.T
    before = np.cumsum(times) - times  # places of shorter pieces and of earlier sets
    smaller = np.cumsum(histogram) - histogram
    shared = pieces.sparkSession.sparkContext.broadcast((before, base, offsets, smaller))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, base, offsets, smaller = shared.value
        for batch in batches:
            number = smaller[batch["length"].to_numpy()] + batch["_number"].to_numpy()
            at = np.searchsorted(before, number, "right") - 1
            yield pa.record_batch([*batch.columns[:-1], pa.array(base[at] + number - before[at]), pa.array(offsets[at])],
                                  [*batch.schema.names[:-1], "sequence_id", "offset"])

    parts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts)).cast("int"))
    sizes = dealt.groupBy("length", "_part").count()
    ahead = sizes.select(F.col("length").alias("_length"), F.col("_part").alias("_own"),
                         (F.sum("count").over(Window.partitionBy("length").orderBy("_part")) - F.col("count")).alias("_ahead"))
    number = F.row_number().over(Window.partitionBy("length", "_part").orderBy("doc_id", "start", "ids_crc32")) - 1
    numbered = (dealt.withColumn("_row", number)
                .join(ahead, (F.col("length") == F.col("_length")) & (F.col("_part") == F.col("_own")))
                .select(*pieces.columns, (F.col("_ahead") + F.col("_row")).alias("_number")))
    schema = type(pieces.schema)([*pieces.schema.fields]).add("sequence_id", "long").add("offset", "long")
    return numbered.mapInArrow(assign, schema)


def pack(docs: DataFrame, tokenizer: str, window: int = 4096, end: int = 2) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id and offset.

    Every row of ``docs`` is a document, repeated rows and null ids too; only doc_id and text are read.
    """
    with Scratch(docs.sparkSession) as scratch:
        return place(scratch.keep(cut(docs, tokenizer, window, end), "pieces"), window).checkpoint()
