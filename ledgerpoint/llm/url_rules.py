"""URL filter: fixed host and path rules, then association rules mined from labelled URLs.

FP-growth finds token combinations that are frequent among URLs of rejected
pages.  Combinations with enough support and confidence become rules.  They are
matched through an inverted index: each rule is filed under its rarest token, so
a URL only meets the rules of tokens it has.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgerpoint.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
REJECTED = "page rejected"
# A mined rule holds for this many labelled URLs, and this share of all of them, at least.
LEAST_URLS, LEAST_SHARE = 20, 0.0005
# It is right for this share of the labelled URLs that it fits.
CONFIDENCE = 0.8

# Fixed rules of the page filter: verdict, host (with its subdomains), start of the path.
PAGE_RULES = [
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct words of host and path, marked by where they stand; numbers are left out."""
    parts = lambda text, mark: F.transform(
        F.filter(F.split(text, "[^\\p{L}\\p{N}]+"), lambda x: x.rlike("\\p{L}")), lambda x: F.concat(F.lit(mark), x))
    return F.array_sort(F.array_distinct(F.concat(parts(host, "host:"), parts(F.lower(path), "path:"))))


def fixed_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest fitting rule, or NULL.

    A rule fits its host and all subdomains of it if the path starts with the rule's.
    """
    longest_first = sorted(rules, key=lambda rule: -len(rule[1] + rule[2]))
    return F.coalesce(*(
        F.when(((host == rule_host) | F.endswith(host, F.lit(f".{rule_host}"))) & F.startswith(path, F.lit(rule_path)),
               F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict")))
        for verdict, rule_host, rule_path in longest_first), F.lit(None))


def mine_rules(labelled: DataFrame, confidence: float = CONFIDENCE) -> DataFrame:
    """Token combinations that mark rejected URLs: ``tokens``, ``anchor`` (the rarest), ``confidence``.

    ``labelled`` has ``tokens`` (array of strings) and ``rejected`` (boolean).
    """
    baskets = labelled.select(F.when(F.col("rejected"), F.array_append("tokens", F.lit(REJECTED)))
                              .otherwise(F.col("tokens")).alias("items")).cache()
    urls = baskets.count()
    model = FPGrowth(minSupport=min(1.0, max(LEAST_URLS / max(1, urls), LEAST_SHARE)),
                     minConfidence=confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent")[0] == REJECTED).select(
        F.col("antecedent").alias("tokens"), "confidence")
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    found = (rules.withColumn("token", F.explode("tokens")).join(single, "token")
             .groupBy("tokens", "confidence").agg(F.min_by("token", F.struct("freq", "token")).alias("anchor")))
    return found


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], mined: DataFrame) -> DataFrame:
    """Verdict on every row of ``pages`` (``page_id``, ``url``).

    Returns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.  A fixed rule
    decides where one fits.  Elsewhere a URL is blocked if it has all tokens of a
    mined rule, and allowed if not.  A NULL url, or one without ``://``, has an
    empty host and path, so no rule fits it.
    """
    urls = (pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
            .withColumn("fixed", fixed_rule(F.col("host"), F.col("path"), rules))
            .withColumn("tokens", url_tokens(F.col("host"), F.col("path"))))
    # URLs with the same tokens share a verdict, so only distinct combinations are matched.
    combinations = urls.where("fixed IS NULL").select("tokens").distinct()
    matched = (combinations.withColumn("anchor", F.explode("tokens"))
               .join(mined.select("anchor", F.col("tokens").alias("needed")), "anchor")
               .where(F.size(F.array_except("needed", "tokens")) == 0)
               .select("tokens").distinct().withColumn("mined", F.lit(BLOCK)))
    return (urls.join(matched, "tokens", "left")
            .select("page_id", "host", "path", F.col("fixed.rule").alias("rule"),
                    F.coalesce("fixed.verdict", "mined", F.lit(ALLOW)).alias("verdict")))


def run_judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on all pages.  A page's URL ends in the id of its document, whose labels say if it was rejected."""
    pages, labels = read_table(spark, data_dir, "pages"), read_table(spark, data_dir, "labels")
    document = F.regexp_extract(F.col("url"), "/([0-9]{1,18})(?:[^0-9]|$)", 1).try_cast("long")
    labelled = (pages.select(document.alias("doc_id"), url_tokens(url_host(F.col("url")), url_path(F.col("url")))
                             .alias("tokens"))
                .join(labels.select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("rejected")),
                      "doc_id").where("rejected IS NOT NULL"))
    return judge_urls(pages, PAGE_RULES, mine_rules(labelled))
