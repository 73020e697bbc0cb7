"""The quality classifier: held-out accuracy on made-up clean and junk texts, and odd rows."""

from __future__ import annotations

import random
import tracemalloc

from mercato.llm import quality


def rows(n, prose):
    """Every third text is junk made up for the test: words cut by symbols."""
    junk = lambda t, i: " ".join(w + random.Random(i).choice(["%%%", "###"]) for w in t.split())
    return [(i, junk(prose(80, i), i) if i % 3 == 0 else prose(80, i)) for i in range(n)]


def test_held_out_accuracy(spark, corpus, prose):
    docs = corpus(rows(240, prose))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(160)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.score(docs, quality.fit(docs, labels)).collect()}
    right = sum((scores[i] >= 0.5) == (i % 3 > 0) for i in range(160, 240))
    assert right >= 76


def test_odd_rows_and_clashing_columns(spark, corpus, prose):
    docs = corpus([(1, None), (2, ""), (None, "ab"), (4, prose(50_000, 1)), (4, prose(50_000, 1))], score="clash", labels="x")
    labels = spark.createDataFrame([(4, 1), (2, 0), (2, 1), (None, 1), (1, None)], "doc_id long, quality int")
    result = quality.score(docs, quality.fit(docs, labels))
    assert result.columns == ["doc_id", "text", "labels", "score"]
    scores = [(r.doc_id, r.score) for r in result.collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for _, s in scores)
    assert [s for i, s in scores if i in (1, 2)] == [0.5, 0.5]


def test_no_labels_and_no_documents(spark, corpus):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in quality.score(corpus(["a b c"]), quality.fit(corpus(["a b c"]), labels)).collect()] == [0.5]
    assert quality.score(corpus([]), quality.fit(corpus([]), labels)).count() == 0


def test_learning_holds_term_counts_once(spark):
    docs = spark.range(3000).selectExpr("id doc_id", "sha2(string(id), 256) text", "int(id % 2) quality")
    tracemalloc.start()
    model = quality.fit(docs, docs)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(model.labels) == 3000
    assert peak < 4.5 * 3000 * quality.TERMS * 4
