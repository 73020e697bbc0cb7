"""Fingerprints of documents: every hash of a five-word shingle below a fixed fraction of the hash range.

The size of a fingerprint follows the document's, so a short text can be compared with one that contains it, and
fingerprints of parts merge into that of the whole. Short texts also keep their smallest hashes up to FEWEST, as
otherwise few or none would remain. Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARE = 8
FEWEST = 64
RANGE = 1 << 48
WHITE = r"[\x20\x09-\x0D]+"


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with the sorted hashes kept of column ``text`` as an array column ``name``; empty without words."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.transform(F.filter(F.split(lower, WHITE), lambda w: w != ""), lambda w: F.xxhash64(w))
    runs = "if(size(_words) = 0, array(), transform(sequence(0, greatest(size(_words) - 5, 0)), i -> " \
        "xxhash64(_words[i], get(_words, i + 1), get(_words, i + 2), get(_words, i + 3), get(_words, i + 4)) & 281474976710655L))"
    below = F.array_sort(F.array_distinct(F.filter("_runs", lambda h: h < RANGE // SHARE)))
    return (docs.withColumn("_words", words).withColumn("_runs", F.expr(runs).cast("array<bigint>")).withColumn("_below", F.sort_array(below))
            .withColumn(name, F.when(F.size("_below") >= FEWEST, F.col("_below"))
                        .otherwise(F.slice(F.sort_array(F.array_distinct("_runs")), 1, FEWEST)))
            .drop("_words", "_runs", "_below"))


def merge(*parts: Column) -> Column:
    """The fingerprint of all shingles behind the given ones together: the same as if they had been hashed at once."""
    hashes = F.sort_array(F.array_distinct(F.flatten(F.array(*parts))))
    below = F.filter(hashes, lambda h: h < RANGE // SHARE)
    return F.when(F.size(below) >= FEWEST, below).otherwise(F.slice(hashes, 1, FEWEST))


def _compared(a: Column, b: Column) -> tuple[Column, Column, Column]:
    """How many hashes are shared, and how many each has, up to the smaller of the bounds to which both hold all."""
    def bound(x: Column) -> Column:
        return F.when(F.size(x) < FEWEST, F.lit(RANGE)).otherwise(F.greatest(F.lit(RANGE // SHARE - 1), F.element_at(x, -1)))

    both = F.least(bound(a), bound(b))
    shared = F.size(F.filter(F.array_intersect(a, b), lambda h: h <= both))
    return shared, F.size(F.filter(a, lambda h: h <= both)), F.size(F.filter(b, lambda h: h <= both))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of the shingle sets behind two fingerprints; 1 for two empty ones."""
    shared, own, other = _compared(a, b)
    total = own + other - shared
    return F.when(total == 0, F.lit(1.0)).otherwise(shared / total)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the smaller text's shingles that the other text has too, however much longer that is.

    1 if a text is empty; null if the smaller one is so short that none of its hashes can be compared.
    """
    shared, own, other = _compared(a, b)
    fewer = F.least(own, other)
    return F.when((F.size(a) == 0) | (F.size(b) == 0), F.lit(1.0)).when(fewer > 0, shared / fewer)


def as_text(fingerprint: Column) -> Column:
    """The hashes as twelve hexadecimal digits each, in order."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lower(F.lpad(F.hex(h), 12, "0"))), "")


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited text, whose last quarter is the start of the next document.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next (likeness),
    within_edited and within_next (containment), one row per row of ``docs`` (doc_id, text). The next document has the next doc_id; the first one follows the last. Null texts
    are empty, a null doc_id comes first, and rows that share a doc_id are ordered by their text.

    Documents are dealt into ranges of ids, and the first of each range is also sent, as a guest, to the end of the
    range before it. So texts are shuffled once and no range grows with the corpus.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("_key"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 2
    found = keyed.agg(F.percentile_approx("_key", [i / parts for i in range(parts + 1)], 10 * parts).alias("cuts"),
                      F.min("_key").alias("low")).first()
    firsts = sorted({found.low, *(found.cuts or [])} - {None}) or [0]
    bounds = F.array(*(F.lit(b) for b in firsts))
    part = F.size(F.filter(bounds, lambda b: b <= F.col("_key"))) - 1
    own = F.struct(part.alias("part"), F.lit(0).alias("guest"))
    guest = F.struct(F.when(part == 0, F.lit(len(firsts) - 1)).otherwise(part - 1).alias("part"), F.lit(1).alias("guest"))
    first = F.array_contains(bounds, F.col("_key"))
    dealt = (keyed.withColumn("_at", F.explode(F.when(first, F.array(own, guest)).otherwise(F.array(own))))
             .select("doc_id", "text", "_key", F.col("_at.part").alias("_part"), F.col("_at.guest").alias("_guest")))
    order = Window.partitionBy("_part").orderBy("_guest", "_key", "text")

    rows = with_fingerprint(dealt.withColumn("_next", F.lead("text").over(order)), "text", "_own")
    rows = rows.withColumn("_follower", F.lead("_own").over(order)).where("_guest = 0")
    rows = rows.withColumn("n_chars", F.length("text").cast("long")).withColumn("_edited", F.expr(
        "concat(left(text, int(n_chars - n_chars div 4)), left(_next, int(n_chars div 4)))"))
    rows = with_fingerprint(rows, "_edited", "_other")
    return rows.select(
        "doc_id", "n_chars", F.sha2("_edited", 256).alias("edited_sha256"), as_text(F.col("_own")).alias("fingerprint"),
        as_text(F.col("_other")).alias("edited_fingerprint"), likeness(F.col("_own"), F.col("_other")).alias("near_edited"),
        likeness(F.col("_own"), F.col("_follower")).alias("near_next"),
        containment(F.col("_own"), F.col("_other")).alias("within_edited"), containment(F.col("_own"), F.col("_follower")).alias("within_next"))
