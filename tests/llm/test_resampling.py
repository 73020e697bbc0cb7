"""Importance resampling against a plain version that scores and sorts everything in one place."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mercato.llm import jobs, resampling
from mercato.llm.scratch import Scratch

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(docs, target, percent, longest, buckets, fewest, seed):
    def found(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    s, t = (Counter(b for text in texts for b in found(text)[1]) for texts in ([x for _, x in docs], target))
    S, T = s.total(), t.total()
    gain = [math.floor(1000 * math.log((t[b] + 1) * (S + buckets) / ((s[b] + 1) * (T + buckets)))) for b in range(buckets)]
    rows = []
    for i, text in docs:
        n_words, f = found(text)
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words))
    fit = sorted((r for r in rows if r[4] >= fewest), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    drawn = Counter((*r[:4], k + 1) for k, r in enumerate(fit[: percent * len(fit) // 100]))
    rest = Counter((*r[:4], None) for r in rows) - Counter((*r[:4], None) for r in (k[:4] for k in drawn.elements()))
    return drawn + rest


def check(spark, docs, target, **how):
    rows = resampling.resample(spark.createDataFrame(docs, "doc_id long, text string"),
                               spark.createDataFrame([(t,) for t in target], "text string"), **how).collect()
    how = {"percent": 10, "longest": 2, "buckets": 10_000, "fewest_words": 20, "seed": 0, **how}
    assert Counter(map(tuple, rows)) == plain(docs, target, *how.values())


@pytest.mark.parametrize("longest", [1, 3])
def test_equals_the_plain_version(spark, prose, longest):
    docs = [(i, prose(5 + i % 60, i, 300)) for i in range(400)]
    docs += [(7, prose(30, 7, 300)), (7, prose(30, 7, 300)), (None, prose(40, 1, 300)), (None, None), (500, ""), (501, "Ünïcode, WORDS-and 7 的词 " * 9),
             (502, "x" * 3000 + " " + "y" * 64 + " " + "z" * 65), (503, "--")]
    check(spark, docs, [prose(50, 1, 40), None, "", "的词"], percent=25, longest=longest, buckets=1000, seed=5)


def test_ties_and_small_tables(spark):
    same = [(3, "a b c")] * 10 + [(2, "a b c"), (None, "a b c")]
    check(spark, same, ["a"], percent=50, fewest_words=1)
    check(spark, same, [], percent=100, fewest_words=3)
    check(spark, same, ["a"], percent=50, fewest_words=4)
    check(spark, [], ["a"])


def test_cutoff_lies_in_the_bracket_whatever_the_distribution(spark):
    scores = spark.range(5000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 4000, 7).otherwise(F.col("id") % 900).alias("score"))
    order = sorted(scores.collect(), key=lambda r: (-r.score, r.doc_id))
    for n in (1, 2, 999, 1000, 3500, 4999, 5000):
        with Scratch(spark) as scratch:
            assert resampling.cutoff(scores, n, scratch) == (order[n - 1].score, order[n - 1].doc_id)


def test_sample_of_the_documents(spark, tables_dir):
    root = f"{tables_dir}/sf0.001"
    docs = [(r.doc_id, r.text) for r in jobs.table(spark, root, "documents").collect()]
    target = [r.text for r in jobs.table(spark, root, "benchmark").collect()]
    assert Counter(map(tuple, jobs.benchmark_like_sample(spark, root).collect())) == plain(docs, target, 10, 1, 10_000, 20, 2024)
