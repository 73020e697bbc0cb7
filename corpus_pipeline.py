"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before kept, with all columns of the
``documents`` table, and is stored before the next one starts:

1. quality: documents that the classifier scores below 0.5 go.
2. near_duplicates: one document of each group of near copies stays.
3. repeated_substrings: strings of 100 bytes that also start earlier are cut out.
4. decontamination: documents that hold a benchmark item go.
5. packing: what is left is tokenised and placed in sequences of 4096 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import decontamination, jaccard_join, packing, quality, substring_dedup
from mercato.llm.jobs import table, word_tokenizer
from mercato.llm.scratch import Scratch


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    scored = quality.score(docs, quality.fit(docs, table(spark, root, "labels")))
    return scored.where("score >= 0.5").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return jaccard_join.one_of_each(docs)


def cut_repeated_substrings(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    cut = substring_dedup.remove_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return decontamination.without_items(docs, table(spark, root, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return packing.pack(docs, word_tokenizer())


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_substrings", cut_repeated_substrings),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``root``; the result is the packed pieces."""
    docs = table(spark, root, "documents")
    with Scratch(spark) as scratch:
        for name, stage in STAGES:
            docs = scratch.keep(stage(spark, docs, root), name)
        return docs.checkpoint()
