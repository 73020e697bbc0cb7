"""Removal of lines and long passages that also stand earlier in the corpus.

Lines are normalised (lower case, single spaces) and known by a 128-bit digest. The earliest line of each digest
stays: the one in the document with the smallest doc_id, then the first in it. Passages are runs of words, whichever
way they are broken into lines. Offsets of what is removed refer to the original text.

Where texts are written without spaces (Chinese, Japanese, Korean, Thai, Lao), every character counts as a word.
"""

from __future__ import annotations

import re
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from mercato.llm.scratch import NULL_ID, attach, keyed
from mercato.llm.substring_dedup import repeated_starts
from mercato.llm.words import Words, map_texts, words

REMOVED = "array<struct<start:int,end:int,first_doc_id:bigint>>"
UNSPACED = re.compile("[\u0e00-\u0eff\u3000-\ud7ff]")


def passage_words(texts: pa.Array) -> Words:
    """Words of the texts; each character of :data:`UNSPACED` is one by itself."""

    def apart(raw: np.ndarray) -> np.ndarray:
        single = (raw >= 0xE3) & (raw <= 0xED)  # first bytes of these characters, all of three bytes
        single[:-1] |= (raw[:-1] == 0xE0) & (raw[1:] >= 0xB8) & (raw[1:] <= 0xBB)
        begins = single.copy()
        begins[3:] |= single[:-3]
        return begins

    return words(texts, apart)


def _word_units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    found = passage_words(texts)
    return found.hashes, found.first


def line_digests(docs: DataFrame, fewest_words: int) -> DataFrame:
    """(_id, _copy, start, end, a, b) of every line with so many words; offsets are in characters."""

    def split(part: pa.RecordBatch) -> pa.RecordBatch:
        rows, digests = [], []
        for i, text in enumerate(part["text"].to_pylist()):
            at = 0
            for line in (text or "").split("\n"):
                own = line.lower().split()
                if own and (len(own) >= fewest_words or len(own) + len(UNSPACED.findall(line)) >= fewest_words):
                    rows.append((i, at, at + len(line)))
                    digests.append(blake2b(" ".join(own).encode(), digest_size=16).digest())
                at += len(line) + 1
        row, start, end = np.array(rows, np.int32).reshape(-1, 3).T
        a, b = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        return pa.record_batch([part["_id"].take(pa.array(row)), part["_copy"].take(pa.array(row)), *map(pa.array, (start, end, a, b))],
                               ["_id", "_copy", "start", "end", "a", "b"])

    return map_texts(keyed(docs), split, "_id long, _copy long, start int, end int, a long, b long")


def _passages(texts: pa.Array, ranges: pa.Array, length: int) -> list[list[tuple[int, int, int | None]]]:
    """(start, end, first_doc_id) in characters of what the ``ranges`` of word runs of each text cover, without overlap."""
    found = passage_words(texts)
    chars = np.concatenate([[0], np.cumsum((found.raw & 0xC0) != 0x80)])
    result = []
    for i, own in enumerate(ranges.to_pylist()):
        spans: list[list[int]] = []
        for start, count, first in sorted((r["start"], r["count"], r["first"]) for r in own or ()):
            end = start + count + length - 1
            if spans and start <= spans[-1][1]:
                if first == spans[-1][2]:
                    spans[-1][1] = max(end, spans[-1][1])
                    continue
                start = spans[-1][1]
            if start < end:
                spans.append([start, end, first])
        word, text = found.first[i], chars[found.text_starts[i]]
        result.append([(int(chars[found.starts[word + a]] - text), int(chars[found.ends[word + b - 1]] - text), None if f == NULL_ID else f)
                       for a, b, f in spans])
    return result


def remove_repeated_lines(docs: DataFrame, fewest_words: int = 1, passage: int | None = None) -> DataFrame:
    """``docs`` without repeated lines of ``fewest_words`` or more in ``text``, and with ``removed``: start, end and first_doc_id.

    By default every line that isn't blank counts. With ``passage`` (32 or more), runs of so many words that also stand
    earlier are removed too, within lines and across them; their first_doc_id is an earlier document that holds them.
    A removed line goes with its line break. Every row stays; a null text stays null. A null doc_id comes first, rows
    that share a doc_id are ordered by a hash of their text, and rows that share both count as one document. A column
    named removed is replaced.
    """
    lines = line_digests(docs, fewest_words)
    place = F.struct("_id", "_copy", "start")
    firsts = lines.groupBy("a", "b").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last").drop("last")
    again = lines.join(firsts, ["a", "b"]).where(place != F.col("first")).select(
        "_id", "_copy", F.struct("start", "end", F.when(F.col("first._id") != NULL_ID, F.col("first._id")).alias("first_doc_id")).alias("line"))
    found = again.groupBy("_id", "_copy").agg(F.array_sort(F.collect_set("line")).cast(REMOVED).alias("lines"))
    if passage:
        found = found.join(repeated_starts(docs, passage, _word_units, origins=True), ["_id", "_copy"], "full")
    found = found.select("_id", "_copy", F.struct("lines", *(["ranges"] if passage else [])).alias("removed")).checkpoint()
    rows = attach(docs.drop("removed"), found, "removed")

    def cut(part: pa.RecordBatch) -> pa.RecordBatch:
        texts = part["text"].to_pylist()
        lines = [(f or {}).get("lines") or [] for f in part["removed"].to_pylist()]
        runs = _passages(part["text"], pc.struct_field(part["removed"], "ranges"), passage) if passage else [[]] * len(texts)
        left, removed = [], []
        for text, whole, inner in zip(texts, lines, runs):
            spans = sorted([(x["start"], x["end"], x["first_doc_id"], 1) for x in whole] + [(*x, 0) for x in inner], key=lambda x: x[:2])
            kept, gone, at, end = [], [], 0, 0
            for start, stop, first, line_break in spans:
                if start > at:
                    kept.append(text[at:start])
                if stop > end:
                    gone.append({"start": max(start, end), "end": stop, "first_doc_id": first})
                at, end = max(at, stop + line_break), max(end, stop)
            left.append("".join(kept) + text[at:] if spans else text)
            removed.append(gone or None)
        columns = {"text": pa.array(left, pa.string()), "removed": pa.array(removed, to_arrow_type(kind))}
        return pa.record_batch([columns.get(n, part[n]) for n in part.schema.names], part.schema.names)

    kind = T.ArrayType(T.StructType().add("start", T.IntegerType()).add("end", T.IntegerType()).add("first_doc_id", T.LongType()))
    return map_texts(rows, cut, T.StructType([f if f.name != "removed" else T.StructField("removed", kind) for f in rows.schema]))
