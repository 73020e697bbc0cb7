"""Benchmark passages in documents, found by SimHash fingerprints of item-sized windows.

Every item and every window of as many words has a 64-bit fingerprint of its word shingles. An index of the
items' fingerprints by eight one-byte blocks, each searched up to two changed bits, finds all items within 23
bits of a window. Each candidate is then verified on the exact similarity of the two weighted shingle sets: the
sum of the smaller weights over the sum of the larger ones, where a shingle weighs as often as it stands there.

Windows with too few shingles of any item to reach that similarity aren't fingerprinted. Items are the query
set: they are sent to all tasks in blocks of bounded size, and documents never leave their task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.words import map_texts, words

RADIUS = 23
BLOCK_ITEMS = 4096
BLOCK_BYTES = 16 << 20
BITS = np.arange(64, dtype=np.uint64)
NEAR = np.array([[bin(a ^ b).count("1") <= 2 for b in range(256)] for a in range(256)])


def fingerprints(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of ``hashes[s:s + size]`` for every start, as eight bytes."""
    low = int(starts.min())
    votes = (hashes[low : int(starts.max()) + size, None] >> BITS & np.uint64(1)).astype(np.int32) * 2 - 1
    sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(votes, 0, dtype=np.int32)])
    return np.packbits(sums[np.minimum(starts - low + size, len(votes))] > sums[starts - low], axis=1)


class Items:
    """Benchmark items with their shingles and the index of their fingerprints."""

    def __init__(self, ids: list[int], texts: list[str], k: int, percent: int):
        hashes, owner = words(pa.array(texts, pa.string())).shingles(k)
        self.k, self.percent, self.ids = k, percent, ids
        self.sizes = np.bincount(owner, minlength=len(ids))
        self.sets = [np.unique(h, return_counts=True) for h in np.split(hashes, np.cumsum(self.sizes)[:-1])]
        self.prints = np.concatenate([fingerprints(h, np.zeros(1, np.int64), len(h)) for h in np.split(hashes, np.cumsum(self.sizes)[:-1])])
        self.index = NEAR[:, self.prints].transpose(2, 0, 1)  # block, its value in a window, item
        order = np.argsort(hashes, kind="stable")
        self.shingles, self.owner = hashes[order], owner[order]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[hashes & np.uint64((1 << 20) - 1)] = True

    def likeness(self, item: int, window: np.ndarray) -> float:
        theirs, times = self.sets[item]
        own, counts = np.unique(window, return_counts=True)
        _, a, b = np.intersect1d(theirs, own, assume_unique=True, return_indices=True)
        both = int(np.minimum(times[a], counts[b]).sum())
        return both / (int(times.sum()) + len(window) - both)

    def search(self, hashes: np.ndarray, hits: np.ndarray) -> list[tuple[int, int, int, float]]:
        """(item, first word, words, similarity) of the best window for every item in one document."""
        low, high = (np.searchsorted(self.shingles, hashes[hits], side) for side in ("left", "right"))
        count = high - low
        place = np.repeat(hits, count)
        item = self.owner[np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())]
        pairs = np.unique(np.stack([item, place]), axis=1)
        enough = 100 * np.bincount(pairs[0], minlength=len(self.sizes)) >= self.percent * self.sizes
        best: dict[int, tuple[int, int, int, float]] = {}
        for size in np.unique(self.sizes[np.unique(item)[enough[np.unique(item)]]]):
            marks = np.zeros(len(hashes) + 1, np.int64)
            marks[1 + np.unique(pairs[1][enough[pairs[0]] & (self.sizes[pairs[0]] == size)])] = 1
            marks = np.cumsum(marks)
            starts = np.arange(max(1, len(hashes) - size + 1))
            starts = starts[100 * (marks[np.minimum(starts + size, len(hashes))] - marks[starts]) >= self.percent * size]
            for some in np.array_split(starts, len(starts) // 1024 + 1):
                if not len(some):
                    continue
                prints = fingerprints(hashes, some, int(size))
                near = np.logical_or.reduce([self.index[b][prints[:, b]] for b in range(8)])
                for w, i in np.argwhere(near):
                    if int(np.bitwise_count(prints[w] ^ self.prints[i]).sum()) > RADIUS:
                        continue
                    window = hashes[some[w] : some[w] + size]
                    alike = self.likeness(i, window)
                    if 100 * alike >= self.percent and alike > best.get(i, (0, 0, 0, 0.0))[3]:
                        best[i] = (self.ids[i], int(some[w]), len(window) + self.k - 1, alike)
        return [best[i] for i in sorted(best)]

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, tuple[int, int, int, float]]]:
        """(row, match) for every text that holds an item."""
        hashes, owner = words(texts).shingles(self.k)
        maybe = np.flatnonzero(self.seen[hashes & np.uint64((1 << 20) - 1)])
        at = np.searchsorted(self.shingles, hashes[maybe])
        hits = maybe[self.shingles[np.minimum(at, len(self.shingles) - 1)] == hashes[maybe]]
        rows, first = np.unique(owner[hits], return_index=True)
        bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
        for row, own in zip(rows.tolist(), np.split(hits, first[1:])):
            start, end = bounds[row], bounds[row + 1]
            for match in self.search(hashes[start:end], own - start):
                yield row, match


def item_blocks(items: DataFrame, k: int, percent: int) -> Iterator[Items]:
    """The items in blocks of bounded number and size. Those of fewer than ``k`` words are too short to be recognised."""
    ids: list[int] = []
    texts: list[str] = []
    size = 0
    known = items.where("text is not null").select(F.col("item_id").cast("long"), "text").orderBy("item_id", "text")
    for i, text in known.toLocalIterator():
        if len(words(pa.array([text])).hashes) < k:
            continue
        if ids and (len(ids) == BLOCK_ITEMS or size + len(text) > BLOCK_BYTES):
            yield Items(ids, texts, k, percent)
            ids, texts, size = [], [], 0
        ids.append(i)
        texts.append(text)
        size += len(text)
    if ids:
        yield Items(ids, texts, k, percent)


def find_items(docs: DataFrame, items: DataFrame, k: int = 5, percent: int = 75) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, similarity): the best window of each document for each item it holds.

    ``docs`` needs doc_id and text, ``items`` item_id and text. Null and empty texts hold nothing; repeated rows
    of ``docs`` are reported each, and repeated items too.
    """
    schema = "doc_id long, item_id long, first_word long, n_words long, similarity double"
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = docs.sparkSession.createDataFrame([], schema)
    for block in item_blocks(items, k, percent):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def report(part: pa.RecordBatch, shared=shared) -> pa.RecordBatch:
            rows = [(part["doc_id"][row].as_py(), *match) for row, match in shared.value.matches(part["text"])]
            kinds = [pa.int64()] * 4 + [pa.float64()]
            columns = zip(*rows) if rows else [[]] * 5
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "item_id", "first_word", "n_words", "similarity"])

        found = found.union(map_texts(docs, report, schema))
    return found


def without_items(docs: DataFrame, items: DataFrame, k: int = 5, percent: int = 75) -> DataFrame:
    """The rows of ``docs`` whose text holds no item, with all their columns."""
    for block in item_blocks(items, k, percent):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def keep(part: pa.RecordBatch, shared=shared) -> pa.RecordBatch:
            clean = np.ones(part.num_rows, bool)
            clean[[row for row, _ in shared.value.matches(part["text"])]] = False
            return part.filter(pa.array(clean))

        docs = map_texts(docs, keep, docs.schema)
    return docs
