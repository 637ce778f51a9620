"""URL filters: explicit rules, and association rules mined from the URLs they decide.

An explicit rule names a host with its subdomains and the beginning of a path; the longest
that fits a URL wins. URLs that no rule fits are judged by what they have in common
with decided ones: Spark's FP-growth finds combinations of URL tokens that go with one
verdict, confidence and support prune them, and an inverted index, from a combination's
rarest token to the combination, finds those that a URL holds in full.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.llm.common import read, stored


@dataclass(frozen=True)
class UrlRule:
    verdict: str
    host: str
    path: str = ""


RULES = (UrlRule("allow", "org", "/"), UrlRule("block", "example.org", "/es/"), UrlRule("block", "example.org", "/en/1"),
         UrlRule("allow", "com", "/fr/"), UrlRule("block", "com", "/de/"))

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """The longest rule that fits, as struct (rule, verdict), or NULL. Of equally long ones the first wins."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """At most eight tokens that describe a URL from its scheme to its fragment: top-level domain,
    domain, subdomains, first folder, number of folders, file ending, query names, fragment."""
    part = lambda name, value: F.when(value != "", F.concat(F.lit(name + "="), value))
    folders = F.split(path, "/")
    return F.array_compact(F.array(
        part("tld", F.regexp_extract(host, r"([^.]*)$", 1)), part("domain", F.regexp_extract(host, r"([^.]*\.[^.]*)$", 1)),
        part("sub", F.regexp_extract(host, r"^(.*)\.[^.]*\.[^.]*$", 1)), part("folder", F.regexp_extract(path, r"^/([^/]*)/", 1)),
        part("depth", F.size(folders).cast("string")), part("ending", F.regexp_extract(path, r"\.([A-Za-z0-9]+)$", 1)),
        part("query", F.array_join(F.regexp_extract_all(F.regexp_extract(url, r"(?s)\?([^#]*)", 1), F.lit(r"(?:^|&)([^=&]*)"), F.lit(1)), "&")),
        F.when(url.contains("#"), F.lit("fragment"))))


def mine_rules(judged: DataFrame, support: float = 0.01, confidence: float = 0.8) -> DataFrame:
    """(tokens, verdict, confidence, support, rarest) for the token combinations that tell a verdict.

    ``judged`` has ``tokens`` and ``verdict``. With at most eight tokens a URL, at most
    2^8 / ``support`` combinations can be frequent, so the result is bounded for any input.
    A combination stays only if no part of it tells the same verdict as surely.
    """
    baskets = judged.select(F.concat("tokens", F.array(F.concat(F.lit("verdict="), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    rules = stored(model.associationRules.where(F.col("consequent")[0].startswith("verdict=") & ~F.exists(
        "antecedent", lambda t: t.startswith("verdict="))).select(
        F.array_sort("antecedent").alias("tokens"), F.regexp_replace(F.col("consequent")[0], "^verdict=", "").alias("verdict"),
        "confidence", "support"), "mined-rules")
    parts = rules.select(F.col("tokens").alias("part"), F.col("verdict").alias("_v"), F.col("confidence").alias("_c"))
    pruned = rules.join(F.broadcast(parts), (F.col("verdict") == F.col("_v")) & (F.size("part") < F.size("tokens")) & (
        F.col("_c") >= F.col("confidence")) & (F.size(F.array_except("part", "tokens")) == 0), "left_anti")
    counts = model.freqItemsets.where("size(items) = 1").select(F.col("items")[0].alias("token"), "freq")
    rarest = pruned.select("tokens", "verdict", F.explode("tokens").alias("token")).join(F.broadcast(counts), "token").groupBy(
        "tokens", "verdict").agg(F.min_by("token", F.struct("freq", "token")).alias("rarest"))
    return pruned.join(F.broadcast(rarest), ["tokens", "verdict"])


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES, key: str = "page_id", url: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """One row per page: ``key``, ``host``, ``path``, ``rule``, ``verdict``, ``mined``.

    ``rule`` is the explicit rule that decides, else NULL. ``mined`` holds the tokens of the
    association rule that decides where no explicit one fits: the surest, then the best
    supported. URLs that neither covers get ``otherwise``. NULL URLs and those without
    ``://`` have an empty host and path. Repeated rows are judged alike and all returned.
    An empty table gives an empty result. Other columns are ignored.
    """
    link = F.coalesce(F.col(url), F.lit(""))
    split = pages.select(F.col(key).alias("_key"), link.alias("_url"), host_of(link).alias("host"), path_of(link).alias("path"))
    known = stored(split.withColumn("_fit", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "tokens", url_tokens(F.col("_url"), F.col("host"), F.col("path"))).select(
        "_key", "host", "path", "_fit.rule", "_fit.verdict", "tokens"), "urls")
    mined = stored(mine_rules(known.where("verdict is not null").select("tokens", "verdict")), "url-rules")

    # Pages without a rule, once for each distinct set of tokens, against the index.
    kinds = known.where("verdict is null").select("tokens").distinct()
    index = mined.select(F.col("rarest").alias("_token"), F.col("tokens").alias("_all"), F.col("verdict").alias("_verdict"),
                         "confidence", "support")
    best = stored(kinds.withColumn("_token", F.explode("tokens")).join(F.broadcast(index), "_token").where(
        F.size(F.array_except("_all", "tokens")) == 0).groupBy("tokens").agg(
        F.max(F.struct("confidence", "support", F.col("_verdict").alias("verdict"), F.col("_all").alias("mined"))).alias("_best")),
        "url-verdicts")
    ruled = known.where("verdict is not null").select(
        "_key", "host", "path", "rule", "verdict", F.lit(None).cast("array<string>").alias("mined"))
    judged = known.where("verdict is null").join(best, "tokens", "left").select(
        "_key", "host", "path", "rule", F.coalesce("_best.verdict", F.lit(otherwise)).alias("verdict"), "_best.mined")
    return ruled.union(judged).withColumnRenamed("_key", key)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL under the given rules, and the rule behind it."""
    return judge_urls(read(spark, data_dir, "pages"))
