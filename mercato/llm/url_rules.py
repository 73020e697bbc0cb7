"""Verdicts on URLs: written rules first, and rules mined from what those decide for the rest.

FP-growth finds combinations of URL tokens that mostly go with one verdict. Rules with enough support and
confidence are kept in an inverted index: each under its rarest token, so that a URL meets only rules for
tokens that it has.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case, and the path without query and fragment; both empty without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.array_join(F.slice(F.split(url, "://"), 2, 2**30), "://")).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def written_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (like ``example.net/en/``) that fits: its host or a subdomain, and the start of its path."""
    fit = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        fit = F.when(fits, F.lit(rule)).otherwise(fit)
    return fit


def tokens(host: Column, path: Column) -> Column:
    """Names in the host and in the path, marked by where they stand; numbers in the path count as one token."""
    names = F.transform(F.split(host, r"\."), lambda t: F.concat(F.lit("host:"), t))
    parts = F.transform(F.split(path, "[/._-]+"), lambda t: F.concat(F.lit("path:"), F.regexp_replace(t, "^[0-9]+$", "0")))
    return F.array_sort(F.array_distinct(F.filter(F.concat(names, parts), lambda t: ~t.isin("host:", "path:"))))


def mine(labelled: DataFrame, support: float, confidence: float) -> DataFrame:
    """(token, needs, verdict, confidence, support) from ``labelled`` (tokens, verdict), indexed by the rarest token.

    A rule is left out if a part of its tokens has a rule with the same verdict and at least its confidence.
    """
    label = F.concat(F.lit("verdict:"), "verdict")
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(
        labelled.select(F.concat("tokens", F.array(label)).alias("items")))
    rules = (model.associationRules.where("consequent[0] like 'verdict:%' and not exists(antecedent, t -> t like 'verdict:%')")
             .select(F.array_sort("antecedent").alias("needs"), F.substring(F.col("consequent")[0], 9, 100).alias("verdict"), "confidence", "support"))
    single = model.freqItemsets.where("size(items) = 1").select(F.col("items")[0].alias("token"), "freq")
    keyed = (rules.withColumn("token", F.explode("needs")).join(single, "token")
             .groupBy("needs", "verdict", "confidence", "support").agg(F.min_by("token", F.struct("freq", "token")).alias("token")))
    index = keyed.select("token", "needs", "verdict", "confidence", "support").checkpoint()
    part = index.select("token", F.col("needs").alias("fewer"), "verdict", F.col("confidence").alias("reached"))
    spare = (index.select(F.explode("needs").alias("token"), "needs", "verdict", "confidence").join(part, ["token", "verdict"])
             .where((F.size("fewer") < F.size("needs")) & (F.col("reached") >= F.col("confidence")) & (F.size(F.array_except("fewer", "needs")) == 0)))
    return index.join(spare.select("needs", "verdict").distinct(), ["needs", "verdict"], "left_anti").select(index.columns)


def judge(pages: DataFrame, rules: dict[str, str], support: float = 0.01, confidence: float = 0.8, otherwise: str = "allow") -> DataFrame:
    """``pages`` (with url) plus host, path, rule and verdict, in place of columns named so.

    Where no written rule fits, ``rule`` is null and the most confident mined rule decides (then the best supported,
    then the longest); where none fits either, the verdict is ``otherwise``. Every row stays, repeated ones too.
    """
    verdict = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)) if rules else F.lit(None).cast("map<string,string>")
    host, path = host_and_path(F.col("url"))
    known = pages.drop("host", "path", "rule", "verdict").withColumn("host", host).withColumn("path", path)
    known = known.withColumn("rule", written_rule(F.col("host"), F.col("path"), rules)).withColumn("_written", verdict[F.col("rule")])
    asked = known.withColumn("_tokens", tokens(F.col("host"), F.col("path")))
    labelled = asked.where("_written is not null").select(F.col("_tokens").alias("tokens"), F.col("_written").alias("verdict"))
    if labelled.isEmpty():
        return known.withColumn("verdict", F.coalesce("_written", F.lit(otherwise))).drop("_written")
    index = mine(labelled, support, confidence).checkpoint()
    # support bounds how many tokens can stand in rules, so this list stays small whatever the input
    used = F.array(*(F.lit(t) for t in sorted({t for (needs,) in index.select("needs").collect() for t in needs}))).cast("array<string>")
    asked = asked.withColumn("_tokens", F.array_intersect("_tokens", used))
    kinds = asked.where("_written is null").select("_tokens").distinct()
    best = F.struct("confidence", "support", F.size("needs").alias("size"), "verdict")
    mined = (kinds.withColumn("token", F.explode("_tokens")).join(index, "token")
             .where(F.size(F.array_except("needs", "_tokens")) == 0)
             .groupBy(F.col("_tokens").alias("_kind")).agg(F.max(best)["verdict"].alias("_mined")))
    return (asked.join(mined, F.col("_tokens") == F.col("_kind"), "left")
            .withColumn("verdict", F.coalesce("_written", "_mined", F.lit(otherwise))).drop("_written", "_mined", "_tokens", "_kind"))
