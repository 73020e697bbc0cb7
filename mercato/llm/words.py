"""Words and word shingles of many texts at once, as 64-bit hashes.

A word is a run of bytes other than space and tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. Null texts have no words. Work runs
over small slices so that memory does not follow the batch size.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(int(_BASE), -1, 2**64))
_VALUES = np.arange(1, 257, dtype=np.uint64)  # of each byte in a word's hash: A-Z count as a-z, white space as nothing
_VALUES[65:91] += np.uint64(32)
_VALUES[[32, *range(9, 14)]] = 0
_STEP = np.uint64(0xD1342543DE82EF95)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64. An outer product is faster than one long running product."""
    low = np.cumprod(np.concatenate([[np.uint64(1)], np.full(1023, base)]))
    high = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n // 1024, low[-1:] * base)]))
    return np.multiply.outer(high, low).reshape(-1)[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def release_memory() -> None:
    """Give memory that nothing uses any more back to the system; idle workers would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch of about ``limit`` bytes and at most a text per 512 of them; one longer text is a part by itself.

    Memory that the parts no longer use is released at the end.
    """
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = np.union1d(np.flatnonzero(np.diff(part)) + 1, np.arange(0, batch.num_rows, limit // 512))
    for a, b in zip(np.union1d(cuts, [0]), [*cuts[cuts > 0], batch.num_rows]):
        yield batch.slice(a, b - a)
    release_memory()


def map_texts(docs: DataFrame, compute: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str, limit: int = SLICE_BYTES) -> DataFrame:
    """Apply ``compute`` to slices of ``docs``, which has a ``text`` column; its rows have the given schema."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=limit):
                out = compute(part)
                if out.num_rows:
                    yield out

    return docs.mapInArrow(run, schema)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text starts (with the end as last entry)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return raw, at - at[0]


@dataclass
class Words:
    """Words of several texts: ``first[i]:first[i + 1]`` are the words of text i."""

    hashes: np.ndarray
    starts: np.ndarray  # byte offsets into ``raw``
    ends: np.ndarray
    first: np.ndarray
    raw: np.ndarray
    text_starts: np.ndarray

    def shingles(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``k`` words and the text of each; a text of 1 to k-1 words is one shingle."""
        n = len(self.hashes)
        counts = np.diff(self.first)
        runs = np.zeros(max(0, n - k + 1), np.uint64)
        for j in range(k if len(runs) else 0):
            runs = runs * _STEP + self.hashes[j : j + len(runs)]
        owner = np.repeat(np.arange(len(counts)), counts)
        whole = owner[: len(runs)] == owner[n - len(runs) :] if len(runs) else np.zeros(0, bool)
        hashes, texts = mix(runs[whole]), owner[: len(runs)][whole]
        short = np.flatnonzero((counts > 0) & (counts < k))
        if len(short):
            own = []
            for i in short:
                h = np.uint64(0)
                for w in self.hashes[self.first[i] : self.first[i + 1]]:
                    h = np.uint64((int(h) * int(_STEP) + int(w)) % 2**64)
                own.append(h ^ np.uint64(counts[i]))
            hashes = np.concatenate([hashes, mix(np.array(own, np.uint64))])
            texts = np.concatenate([texts, short])
            order = np.argsort(texts, kind="stable")
            hashes, texts = hashes[order], texts[order]
        return hashes, texts


def words(texts: pa.Array, apart: Callable[[np.ndarray], np.ndarray] | None = None) -> Words:
    """All words of the texts with their hashes and places.

    ``apart`` tells of all bytes whether a word begins there too, although no white space stands before.
    """
    raw, at = text_bytes(texts)
    n = len(raw)
    solid = (raw != 32) & ((raw < 9) | (raw > 13))
    begins = np.ones(n, bool)
    begins[1:] = ~solid[:-1]
    begins[at[:-1][at[:-1] < n]] = True
    if apart is not None:
        more = apart(raw)
        begins |= more
    starts = np.flatnonzero(begins & solid)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, starts, np.zeros(len(at), np.int64), raw, at)
    stops = np.zeros(n, bool)
    stops[:-1] = ~solid[1:]
    stops[-1] = True
    if apart is not None:
        stops[:-1] |= more[1:]
    inner = at[1:-1]
    stops[inner[(inner > 0)] - 1] = True
    ends = np.flatnonzero(stops & solid) + 1
    # a word's hash is a polynomial of its bytes; powers run on over all texts, and each word's sum is divided by that of its start
    values = _powers(_BASE, n)
    values *= _VALUES[raw]
    hashes = mix(np.add.reduceat(values, starts) * _powers(_UNBASE, n)[starts] * _BASE)
    return Words(hashes, starts, ends, np.searchsorted(starts, at), raw, at)
