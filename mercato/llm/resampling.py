"""Importance resampling: draw the documents that look most like a target collection.

Texts are bags of hashed words (or runs of words). How much likelier a bucket is in the target than in the corpus is its
gain, and a document's weight is the mean gain of its features. Gumbel noise added to the weights turns "take the
highest" into a random draw without replacement in proportion to the weights, the same one on every run.

The cutoff is found without sorting all scores: a quantile sketch brackets it, exact counts outside the bracket show
whether it lies inside (if not, the bracket is widened), and only the scores inside are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.ordering import numbered
from mercato.llm.scratch import Scratch
from mercato.llm.words import map_texts, slices, text_bytes

LONG_WORD = 64  # bytes; longer features are hashed one by one


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, np.uint32(0xEDB88320) ^ (table >> 1), table >> 1)
    return table


CRC = _crc_table()


def crc32(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of many stretches of ``raw``, byte by byte for all of them at once."""
    sizes = ends - starts
    order = np.argsort(-np.minimum(sizes, LONG_WORD + 1), kind="stable")
    longest_first = sizes[order]
    state = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    at = starts[order]
    for k in range(min(int(longest_first[0]), LONG_WORD) if len(starts) else 0):
        n = np.searchsorted(-longest_first, -k) if longest_first[-1] <= k else len(at)
        state[:n] = CRC[(state[:n] ^ raw[at[:n] + k]) & 0xFF] ^ (state[:n] >> 8)
    found = np.empty(len(starts), np.uint32)
    found[order] = ~state
    for i in np.flatnonzero(sizes > LONG_WORD):
        found[i] = zlib.crc32(raw[starts[i] : ends[i]].tobytes())
    return found


def features(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every feature, the text it belongs to, and each text's number of words.

    Words are runs of ASCII letters, digits and all characters beyond ASCII; A-Z count as a-z. Features are all runs of
    1 to ``longest`` words, joined by one space.
    """
    raw, at = text_bytes(texts)
    solid = (raw >= 128) | ((raw >= 48) & (raw <= 57)) | ((raw >= 65) & (raw <= 90)) | ((raw >= 97) & (raw <= 122))
    edge = np.zeros(len(raw) + 1, bool)
    edge[at] = True
    after = np.concatenate([[False], solid[:-1]]) if len(raw) else solid
    starts = np.flatnonzero(solid & (edge[:-1] | ~after))
    before = np.concatenate([solid[1:], [False]]) if len(raw) else solid
    ends = np.flatnonzero(solid & (edge[1:] | ~before)) + 1
    owner = np.searchsorted(at, starts, "right") - 1
    lower = raw + np.where((raw >= 65) & (raw <= 90), np.uint8(32), np.uint8(0))
    if longest > 1 and len(starts):  # close up all words to one space between them
        sizes = ends - starts
        new = np.cumsum(sizes + 1) - sizes - 1
        row = np.full(int(new[-1] + sizes[-1]), 32, np.uint8)
        row[np.arange(sizes.sum()) + np.repeat(np.arange(len(sizes)), sizes)] = lower[solid]
        lower, starts, ends = row, new, new + sizes
    found, texts_of = [], []
    for k in range(min(longest, len(starts))):
        same = owner[: len(owner) - k] == owner[k:]
        found.append(crc32(lower, starts[: len(starts) - k][same], ends[k:][same]) % np.uint32(buckets))
        texts_of.append(owner[: len(owner) - k][same])
    empty = np.zeros(0, np.int64)
    return (np.concatenate([empty, *found]).astype(np.int64), np.concatenate([empty, *texts_of]).astype(np.int64),
            np.bincount(owner, minlength=len(texts)))


def bucket_counts(docs: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all texts; every task adds up its own texts first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch):
                total += np.bincount(features(part["text"], longest, buckets)[0], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    rows = docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for bucket, n in rows.collect():  # at most one row per bucket
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between each bucket's share of the target and of the corpus, with one count added."""
    n, s, t = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1) * (s + n) / ((a + 1) * (t + n))))
                     for a, b in zip(corpus.tolist(), target.tolist())])


def weigh(docs: DataFrame, gain: np.ndarray, longest: int) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every row; the weight is the mean gain, rounded down, or 0 without words."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        gain, rows = shared.value, part.num_rows
        found, owner, n_words = features(part["text"], longest, len(gain))
        n = np.bincount(owner, minlength=rows)
        total = np.zeros(rows, np.int64)
        np.add.at(total, owner, gain[found])
        return pa.record_batch([part["doc_id"], *map(pa.array, (n_words, n, total // np.maximum(n, 1)))],
                               ["doc_id", "n_words", "n_features", "weight"])

    return map_texts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), run,
                     "doc_id long, n_words long, n_features long, weight long")


def gumbel(key: Column, seed: int) -> Column:
    """Thousandths of a Gumbel draw that depends on ``key`` and ``seed`` alone; a null key counts as an empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(float(1 << 32))
    return F.floor(F.lit(-1000.0) * F.log(-F.log(even)))


def by_score() -> list[Column]:
    """Highest score first, ties by rising doc_id with null first."""
    return [F.col("score").desc(), F.col("doc_id").asc_nulls_first()]


def cutoff(scores: DataFrame, n: int, scratch: Scratch) -> tuple[int, int | None]:
    """Score and doc_id of the n-th row of ``scores`` (doc_id, score) in the order of :func:`by_score`.

    There must be ``n`` rows at least. They are read several times and must not change.
    """
    total, slack = scores.count(), 0.001
    while True:
        share = 1 - n / total
        low, high = scores.agg(F.percentile_approx("score", [max(0.0, share - slack), min(1.0, share + slack)], 10_000)).first()[0]
        inside = F.col("score").between(low, high)
        above, within = scores.agg(F.count_if(F.col("score") > high), F.count_if(inside)).first()
        if above < n <= above + within:
            break
        slack *= 8
    bracket = numbered(scores.where(inside).select("score", "doc_id"), by_score(), scratch, "bracket")
    return tuple(bracket.where(F.col("number") == n - above - 1).first())[:2]


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 2, buckets: int = 10_000,
             fewest_words: int = 20, seed: int = 0) -> DataFrame:
    """Draw ``percent`` of the documents so that the draw resembles ``target``.

    Returns doc_id, n_features, weight, score and rank, one row per row of ``docs`` (doc_id, text); ``target`` needs only
    text. ``rank`` is 1 for the highest score and null for rows not drawn. Rows of fewer than ``fewest_words`` words are
    never drawn and don't count towards the percentage. Null and empty texts have no features and weight 0. Repeated rows
    each take part; rows that share a doc_id share their noise. Other columns are not read.
    """
    with Scratch(docs.sparkSession) as scratch:
        gain = gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
        rows = weigh(docs, gain, longest).withColumn("score", F.col("weight") + gumbel(F.col("doc_id"), seed))
        rows = scratch.keep(rows, "scores")
        fit = F.col("n_words") >= fewest_words
        n = percent * rows.where(fit).count() // 100
        drawn = F.lit(False)
        if n:
            score, last = cutoff(rows.where(fit), n, scratch)
            upto = F.col("doc_id").isNull() if last is None else F.coalesce(F.col("doc_id") <= last, F.lit(True))
            drawn = fit & ((F.col("score") > score) | ((F.col("score") == score) & upto))
        columns = ["doc_id", "n_features", "weight", "score"]
        ranked = numbered(rows.where(drawn).select(*columns), by_score(), scratch, "drawn")
        rank = F.when(F.col("number") < n, F.col("number") + 1)  # rows equal to the last one may be too many
        rest = rows.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank"))
        return ranked.select(*columns, rank.alias("rank")).union(rest).checkpoint()
