"""The corpus operators applied to whole tables: each job takes (spark, source folder)."""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.llm import (
    byte_bpe,
    decontamination,
    fingerprints,
    jaccard_join,
    language_model,
    license_scan,
    line_dedup,
    merkle,
    packing,
    quality,
    resampling,
    substring_dedup,
    url_rules,
)
from mercato.llm.scratch import Scratch


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt from two thirds of the labelled ones.

    Documents whose id has a CRC-32 of 1 modulo 3 are held out: their labels are never used.
    """
    docs = table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = quality.fit(docs, table(spark, root, "labels").where(~held_out))
    return quality.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.75 or more of their five-word shingles."""
    return jaccard_join.near_duplicates(table(spark, root, "documents"))


def repeated_substrings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that also start earlier in the corpus."""
    def digest(raw: bytes, repeated: np.ndarray) -> tuple:
        spans = int(repeated[:1].sum() + (repeated[1:] & ~repeated[:-1]).sum())
        kept = np.frombuffer(raw, np.uint8)[~repeated].tobytes()
        return len(raw), int(repeated.sum()), spans, hashlib.sha256(kept).hexdigest()

    schema = (T.StructType().add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept_sha256", "string"))
    docs = table(spark, root, "documents").select("doc_id", "text")
    return substring_dedup.map_repeats(docs, digest, schema).drop("text")


def word_tokenizer() -> str:
    """The lower-casing word tokenizer in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Places of all documents' tokens in training sequences of 4096."""
    return packing.pack(table(spark, root, "documents"), word_tokenizer())


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that stand in documents, word for word or nearly so, with their place."""
    return decontamination.find_items(table(spark, root, "documents"), table(spark, root, "benchmark"))


#: Hosts with the start of a path, and the verdict on their pages.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_rules.judge(table(spark, root, "pages").select("page_id", "url"), URL_RULES).drop("url")


def text_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, compared with their edited texts and with the next document."""
    return fingerprints.compare_edited(table(spark, root, "documents"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License notices in all documents, with their place and how much of the notice is there."""
    return license_scan.find_notices(table(spark, root, "documents"), license_scan.templates())


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines and passages that also stand earlier, and where those stood.

    Only repeats of 50 words or more count: shorter lines recur in texts that have nothing else in common.
    """
    return line_dedup.remove_repeated_lines(table(spark, root, "documents").select("doc_id", "text"), fewest_words=50, passage=50)


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a model of nine tenths of them.

    Documents whose id has a CRC-32 divisible by 10 are held out of training.
    """
    docs = table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    with Scratch(spark) as scratch:
        model = language_model.train(docs.where(~held_out), scratch)
        return language_model.score(docs, model).select(
            "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
            "base_score", "score").checkpoint()


#: How texts are cut into pieces for the byte-level vocabularies: English endings, words, numbers, signs and white space.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_tokenizer() -> str:
    """The vocabulary for many languages in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), encoding="ascii") as file:
        return file.read()


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    vocabulary = byte_tokenizer()
    ids = byte_bpe.encode(table(spark, root, "documents").select("doc_id", "text"), vocabulary, PIECES).drop("text")
    return byte_bpe.decode(ids, vocabulary).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_like_sample(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents of 20 words or more, drawn by how much their words resemble the benchmark's."""
    return resampling.resample(table(spark, root, "documents"), table(spark, root, "benchmark"), percent=10, longest=1,
                               buckets=10_000, fewest_words=20, seed=2024)


def manifest_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Every document's proof against the root of the corpus, checked on rows half of which lost their line breaks.

    Those are the rows whose id has an even CRC-32.
    """
    docs = table(spark, root, "documents")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    damaged = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    rows = docs.select("source", "doc_id", merkle.record_digest(*fields).alias("leaf"),
                       merkle.record_digest(*fields[:-1], damaged).alias("found"))
    return merkle.prove(rows, "source", "doc_id", "leaf").select(
        "doc_id", "leaf", "subroot", "root", merkle.digest(merkle.siblings("proof")).alias("proof_sha256"),
        merkle.fold(F.col("found"), "proof").alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
