"""Removal of long substrings that also stand earlier in the corpus, with refined suffix buckets.

Suffixes are sorted into buckets by their first bytes, and a bucket of depth d is refined with the bucket
identifiers of later offsets: the identifiers at i and i+d name the bucket of depth 2d at i. Each refinement
uses the identifiers that the last one made. Identifiers are 64-bit names drawn from the content, so buckets
made in different tasks agree without a global sort.

Most suffixes need no place in a shuffle. Every string of ``length`` bytes holds one anchor, the smallest
identifier of depth 32 in it, so equal strings have equal anchors, and consecutive starts mostly share one:

1. Stretches of starts with one anchor are dealt out by it. A stretch equal to an earlier one is repeated
   as a whole, and one that shares its anchor with no other text is unique.
2. The first of each of the other stretches, at the edges of repeated passages, are cut into blocks of eight
   starts, which are compared in the same way by the bytes that all eight strings share.
3. What is left open then is compared start by start, by the identifiers of full depth.

Between these steps every text is joined with its own open stretches, so what a task holds doesn't grow with the corpus.
The same search works on other units than bytes, such as the words of a text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from mercato.llm.scratch import Scratch, attach, keyed
from mercato.llm.words import map_texts, mix, text_bytes

DEPTH = 32
BLOCKS = (8, 1)
Units = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]  # the units of all texts in a row, and where each text starts
PLACE_BITS = np.uint64(28)


def _refine(bucket: np.ndarray, offset: int) -> np.ndarray:
    """Buckets named by the identifiers at each start and ``offset`` bytes later."""
    return mix(bucket[:-offset] * np.uint64(0x9E3779B97F4A7C15) + bucket[offset:])


def buckets(raw: np.ndarray, depths: list[int]) -> list[np.ndarray]:
    """Bucket identifiers of the given depths, each at least 1, at every start with as many bytes after it."""
    found, bucket, depth = {}, mix(raw.astype(np.uint64) + np.uint64(1)), 1
    for d in sorted(depths):
        while 2 * depth <= d:
            bucket, depth = _refine(bucket, depth), 2 * depth
        found[d] = _refine(bucket, d - depth) if d > depth else bucket
    return [found[d] for d in depths]


def _stretches(texts: pa.Array, length: int, block: int = 0, runs: pa.ListArray | None = None,
               units: Units = text_bytes) -> dict[str, np.ndarray]:
    """Runs of starts whose strings of ``length`` bytes, or other ``units``, have the same anchor.

    With ``runs``, every text's [start, count] of such runs, only those are taken. They are cut into blocks of ``block``
    starts, counted from the anchor, and ``anchor`` is then the identifier of the bytes that all strings of a whole block share.
    """
    raw, at = units(texts)
    n = len(raw) - length + 1
    if n < 1:
        return {k: np.zeros(0, np.int64) for k in ("row", "start", "count", "anchor", "content")}
    anchor, core, full = buckets(raw, [DEPTH, length - max(block, 1) + 1, length])
    low = (anchor >> PLACE_BITS << PLACE_BITS) | np.arange(len(anchor), dtype=np.uint64)
    width, span = length - DEPTH + 1, 1
    while 2 * span <= width:
        low, span = np.minimum(low[:-span], low[span:]), 2 * span
    if width > span:
        low = np.minimum(low[: span - width], low[width - span :])
    place = (low & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))[:n]
    if runs is None:
        good = np.arange(n) + length <= at[row + 1]
        new = np.ones(n, bool)
        new[1:] = (place[1:] != place[:-1]) | (row[1:] != row[:-1]) | (good[1:] != good[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], n) - 1
        first, last = first[good[first]], last[good[first]]
        key = anchor[place[first]]
    else:
        start, count = (runs.flatten().field(c).to_numpy() for c in ("start", "count"))
        first = np.repeat(at[:-1], runs.value_lengths().to_numpy()) + start
        each = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())
        part = (place[each] - each) // block
        new = np.ones(len(each), bool)
        new[1:] = (part[1:] != part[:-1]) | (np.diff(each) != 1) | (place[each[1:]] != place[each[:-1]])
        begin = np.flatnonzero(new)
        first, last = each[begin], each[np.append(begin[1:], len(each))[: len(begin)] - 1]
        key = core[place[first] - (place[first] - first) // block * block]
    content = mix(full[first] * np.uint64(0xD1342543DE82EF95) + full[last]) ^ mix(((last - first) * 256 + place[first] - first).astype(np.uint64))
    return {"row": row[first], "start": first - at[row[first]], "count": last - first + 1,
            "anchor": key.view(np.int64), "content": content.view(np.int64)}


def _mark_repeats(rows: DataFrame, whole: str, part: str) -> DataFrame:
    """Rows equal to an earlier one in both columns (``open`` false); rows that share only ``whole`` (``open`` true).

    Rows alone with their ``whole`` are left out. ``first`` is the _id of the earliest row equal in both columns.
    The last row whose fate is open is all that is held in memory.
    """

    def once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Without copies of the row before, which repeated rows of a document give."""
        last = None
        for batch in batches:
            rows = np.stack([batch[c].to_numpy().astype(np.int64) for c in (whole, part, "_id", "_copy", "start")], 1)
            new = np.ones(len(rows), bool)
            new[1:] = (rows[1:] != rows[:-1]).any(1)
            if len(rows):
                new[0] = last is None or (rows[0] != last).any()
                last = rows[-1]
            if new.any():
                yield batch.filter(pa.array(new))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, keys, mixed, origin = None, None, False, None
        for batch in once(batches):
            a, b = batch[whole].to_numpy(), batch[part].to_numpy()
            again, shared = np.zeros(len(a), bool), np.zeros(len(a), bool)
            same = a[1:] == a[:-1]
            again[1:] = same & (b[1:] == b[:-1])
            turn = np.zeros(len(a), bool)  # another content in the same group
            turn[1:] = same & (b[1:] != b[:-1])
            if keys is not None and a[0] == keys[0]:
                again[0], turn[0] = b[0] == keys[1], b[0] != keys[1]
            place = np.maximum.accumulate(np.where(again, 0, np.arange(len(a))))
            first = batch["_id"].to_numpy()[place]
            if again[0]:
                first[place == 0] = origin
            origin = first[-1]
            batch = batch.append_column("first", pa.array(first))
            group = np.cumsum(np.concatenate([[0], ~same]))
            turns = np.bincount(group, weights=turn) > 0
            shared = turns[group]
            if keys is not None and a[0] == keys[0]:
                shared |= (group == 0) & mixed
                if held is not None and turns[0]:
                    yield _flagged(held, np.ones(1, bool))
                    held = None
            elif held is not None:
                held = None
            last = group == group[-1]
            continues = len(turns) == 1 and keys is not None and a[0] == keys[0]
            mixed = bool(turns[-1]) or (continues and mixed)
            pending = np.flatnonzero(last & ~again & ~shared)
            out = again | shared
            if out.any():
                yield _flagged(batch.filter(pa.array(out)), ~again[out])
            if len(pending):
                held = batch.slice(pending[0], 1)
            keys = (a[-1], b[-1])

    schema = "_id long, _copy long, start int, count int, first long, open boolean"
    return rows.repartition(whole).sortWithinPartitions(whole, part, "_id", "_copy", "start").mapInArrow(run, schema)


def _flagged(batch: pa.RecordBatch, flags: np.ndarray) -> pa.RecordBatch:
    names = ["_id", "_copy", "start", "count", "first"]
    return pa.record_batch([*(batch[n] for n in names), pa.array(flags)], [*names, "open"])


def repeated_starts(docs: DataFrame, length: int = 100, units: Units = text_bytes, origins: bool = False) -> DataFrame:
    """(_id, _copy, ranges): where strings of ``length`` bytes, or other ``units``, start that also start earlier.

    Each range is [start, count], with ``origins`` also the _id of an earlier text that holds these strings, or of the text itself.

    Earlier means a smaller doc_id, or the same text at an earlier start. A null doc_id comes first. Rows that
    share a doc_id but not their text are ordered by a hash of it; rows that share both are one document.
    """
    if length < DEPTH:
        raise ValueError(f"length must be {DEPTH} or more")

    keys = keyed(docs)
    schema = "_id long, _copy long, start int, count int, anchor long, content long"

    def stretches(texts: DataFrame, block: int) -> DataFrame:
        def cut(part: pa.RecordBatch) -> pa.RecordBatch:
            found = _stretches(part["text"], length, block, part["_runs"] if block else None, units)
            row = pa.array(found["row"])
            return pa.record_batch([part["_id"].take(row), part["_copy"].take(row), pa.array(found["start"].astype(np.int32)),
                                    pa.array(found["count"].astype(np.int32)), pa.array(found["anchor"]), pa.array(found["content"])],
                                   ["_id", "_copy", "start", "count", "anchor", "content"])

        return map_texts(texts, cut, schema)

    def by_text(runs: DataFrame, name: str, *columns: str) -> DataFrame:
        return runs.groupBy("_id", "_copy").agg(F.collect_list(F.struct("start", "count", *columns)).alias(name))

    more = ["first"] if origins else []
    with Scratch(docs.sparkSession) as scratch:
        found, texts = [], keys
        for block in (0, *BLOCKS):
            marked = _mark_repeats(stretches(texts, block), "anchor", "content").select("_id", "_copy", "start", "count", *more, "open")
            marked = scratch.keep(marked, f"step-{block}", free=True)
            found.append(marked.where("not open").drop("open"))
            texts = keys.join(by_text(marked.where("open"), "_runs"), ["_id", "_copy"])
        return by_text(reduce(DataFrame.union, found), "ranges", *more).checkpoint()


def map_repeats(docs: DataFrame, compute: Callable[[bytes, np.ndarray], tuple], schema: T.StructType, length: int = 100) -> DataFrame:
    """Apply ``compute`` to every text's bytes and a mask of those that repeat earlier strings of ``length`` bytes.

    Its values are added to the columns of ``docs`` under the names of ``schema``, in place of columns named so.
    Null texts count as empty. Only texts with repeats are shuffled.
    """
    ranges = repeated_starts(docs, length)
    names = [f.name for f in schema]
    rest = [f for f in docs.schema if f.name not in names]

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text, found in zip(part["text"], part["_ranges"]):
            raw = text.as_py().encode() if text.is_valid else b""
            edge = np.zeros(len(raw) + 1, np.int32)
            if found.is_valid:
                start, count = (found.values.field(c).to_numpy() for c in ("start", "count"))
                np.add.at(edge, start, 1)
                np.add.at(edge, start + count + length - 1, -1)
            rows.append(compute(raw, np.cumsum(edge)[:-1] > 0))
        kinds = out.field
        columns = [part[f.name] for f in rest] + [pa.array(list(c), kinds(n).type) for c, n in zip(zip(*rows), names)]
        return pa.record_batch(columns, [f.name for f in rest] + names)

    out = to_arrow_schema(schema)
    both = attach(docs, ranges.withColumnRenamed("ranges", "_ranges"), "_ranges")
    return map_texts(both, run, T.StructType([*rest, *schema]))


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``docs`` with every byte removed from ``text`` that belongs to an earlier string of ``length`` bytes.

    A character that loses some of its bytes is removed whole. Rows stay, with an empty text if all of it repeats.
    """
    def cut(raw: bytes, repeated: np.ndarray) -> tuple:
        return (np.frombuffer(raw, np.uint8)[~repeated].tobytes().decode(errors="ignore"),)

    names = docs.columns
    return map_repeats(docs, cut, T.StructType([T.StructField("text", T.StringType())]), length).select(*names)
