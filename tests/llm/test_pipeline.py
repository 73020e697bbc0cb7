"""The corpus pipeline over real and odd tables: every stage keeps the columns, and each token has one place."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from mercato.llm.jobs import table


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_pipeline(spark, tables_dir, size):
    root = os.path.join(tables_dir, size)
    pieces = corpus_pipeline.run(spark, root)
    rows = pieces.groupBy("doc_id", "doc_tokens").agg({"length": "sum"}).collect()
    assert rows and all(r["sum(length)"] % r.doc_tokens == 0 for r in rows)


def test_stages_keep_columns_and_clean_documents(spark, corpus, tables_dir, prose):
    root = os.path.join(tables_dir, "sf0.001")
    docs = table(spark, root, "documents").limit(0)
    leak = table(spark, root, "benchmark").first().text
    texts = [prose(100, i) for i in range(5)]
    rows = [*enumerate(texts), (5, texts[0] + " end"), (6, f"{prose(50, 9)} {leak}"), (7, texts[1]), (7, texts[2])]
    docs = docs.unionByName(corpus(rows), allowMissingColumns=True)
    near, cut, clean = (f for _, f in corpus_pipeline.STAGES[1:4])
    one = near(spark, docs, root)
    assert sorted(r.doc_id for r in one.collect()) == [0, 1, 2, 3, 4, 6]
    assert one.columns == cut(spark, docs, root).columns == docs.columns
    assert sorted(r.doc_id for r in clean(spark, docs, root).collect()) == [0, 1, 2, 3, 4, 5, 7, 7]
