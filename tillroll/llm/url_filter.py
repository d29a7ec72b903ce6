"""Allow or block web addresses: by list where a rule fits, else by two character language models.

One model is learned from the addresses that the rules allow, one from those
they block.  Each is a variable-order Markov model: the chance of a character
after its last four characters, smoothed by the chance after the last three,
and so on down (Witten-Bell).  An address without a rule is judged by the mean
log-ratio of the two models per character.  The threshold lies where both
groups of listed addresses would be misjudged equally often.

Everything is counted once per distinct run of characters, so hosts with very
many pages cost no more than others.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import stored

# (verdict, host/path): fits the host and its subdomains where the path starts with the rule's.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
ORDER = 4
# Chance of a character of which nothing is known: one in as many as a byte can tell apart.
UNSEEN = 1 / 256


def host_of(url: Column) -> Column:
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """Struct (verdict, rule) of the longest fitting rule, or null."""
    found = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        found.append(F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*found)


def _grams(form: Column) -> Column:
    """Every character of ``form``, and its end, with the ORDER characters before it."""
    padded = F.concat(F.lit("\x02" * ORDER), form, F.lit("\x03"))
    return F.transform(F.sequence(F.lit(1), F.length(form) + 1), lambda i: F.substring(padded, i, F.lit(ORDER + 1)))


def log_ratios(grams: DataFrame) -> DataFrame:
    """From (gram, allow, block) counts to (gram, log_ratio) of the gram's last character in the two models."""
    known = None
    for order in range(ORDER + 1):
        tail = F.substring("gram", ORDER + 1 - order, order + 1)
        level = grams.groupBy(tail.alias("tail")).agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
        context = F.substring("tail", 1, order)
        totals = level.groupBy(context.alias("context")).agg(
            *[f(c).alias(f"{c}_{n}") for c in ("allow", "block")
              for n, f in (("all", F.sum), ("kinds", lambda c: F.count(F.when(F.col(c) > 0, 1))))])
        level = level.withColumn("context", context).join(totals, "context")
        if known is None:
            level = level.withColumn("allow_p", F.lit(UNSEEN)).withColumn("block_p", F.lit(UNSEEN))
        else:
            level = level.join(known, F.substring("tail", 2, order) == F.col("shorter"))
        smooth = [
            F.when(F.col(f"{c}_all") > 0, (F.col(c) + F.col(f"{c}_kinds") * F.col(f"{c}_p"))
                   / (F.col(f"{c}_all") + F.col(f"{c}_kinds"))).otherwise(F.col(f"{c}_p")).alias(f"{c}_p")
            for c in ("allow", "block")]
        known = level.select(F.col("tail").alias("shorter"), *smooth)
    return known.select(F.col("shorter").alias("gram"), F.log(F.col("allow_p") / F.col("block_p")).alias("log_ratio"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Add host, path, rule, verdict and log_ratio to every row of ``pages``, which has a column url.

    Other columns stay, except those named as the added ones.  A null url, or
    one without ``://``, has empty host and path and no rule.  The models see
    the whole url in lower case with every digit as 0, so page numbers don't
    matter; a null url counts as empty.  Repeated rows are judged alike and all count in the models.  If
    the rules give only one kind of example, addresses without a rule are
    allowed.
    """
    url = F.col("url")
    rule = F.col("_rule")
    listed = pages.drop("host", "path", "rule", "verdict", "log_ratio").withColumn("host", host_of(url)).withColumn(
        "path", path_of(url)).withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "_form", F.translate(F.lower(F.coalesce(url, F.lit(""))), "123456789", "0" * 9))
    forms = stored(listed.groupBy(F.col("_form").alias("form")).agg(
        F.count(F.when(rule.verdict == "allow", 1)).alias("allow"),
        F.count(F.when(rule.verdict == "block", 1)).alias("block")), "url-forms")
    counted = forms.select("allow", "block", F.explode(_grams(F.col("form"))).alias("gram")).groupBy("gram").agg(
        F.sum("allow").alias("allow"), F.sum("block").alias("block"))
    ratios = stored(log_ratios(stored(counted, "url-grams")), "url-model")
    scored = stored(
        forms.select("form", "allow", "block", F.explode(_grams(F.col("form"))).alias("gram")).join(ratios, "gram")
        .groupBy("form", "allow", "block").agg(F.avg("log_ratio").alias("log_ratio")), "url-scores")
    threshold = equal_error_threshold(scored)
    judged = listed.join(scored.select(F.col("form").alias("_scored"), "log_ratio"), F.col("_form") == F.col("_scored"), "left")
    by_model = F.when(F.col("log_ratio") < F.lit(threshold), "block").otherwise("allow")
    return (judged.withColumn("verdict", F.coalesce(rule.verdict, by_model)).withColumn("rule", rule.rule)
            .drop("_rule", "_form", "_scored"))


def equal_error_threshold(scored: DataFrame) -> float:
    """Where the listed addresses' two score distributions, taken as normal, are cut at equal error rates."""
    def moments(weight: str) -> list[Column]:
        w, x = F.col(weight), F.col("log_ratio")
        mean = F.try_divide(F.sum(w * x), F.sum(w))
        return [mean, F.sqrt(F.greatest(F.try_divide(F.sum(w * x * x), F.sum(w)) - mean * mean, F.lit(1e-12)))]

    allow, allow_sd, block, block_sd = scored.where("allow + block > 0").select(*moments("allow"), *moments("block")).first()
    return float("-inf") if allow is None or block is None else (allow * block_sd + block * allow_sd) / (allow_sd + block_sd)


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the address of every crawled page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "log_ratio")
