"""URL filtering by rules and by a character language-model ratio.

Rules name hosts and paths to allow or to block.  The URLs they decide train two
character models, one of allowed and one of blocked URLs.  A URL without a rule
is judged by how much better one of them predicts it, per character.

The models have variable order: the chance of a character after the longest
context is smoothed with its chance after each shorter one.  They are count
tables that Spark aggregates and joins, and grow with the URLs.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.sources.reports import read_table
from panelcast.storage import stored

LONGEST_CONTEXT = 5
CHARACTERS = 256
# How many observations a context needs to weigh as much as the next shorter one.
SMOOTHING = 2.0
# Log ratios are summed as whole millionths, so that sums don't depend on their order.
UNITS = 1_000_000


@dataclass(frozen=True)
class Rule:
    """Allow or block a host, its subdomains and all paths that start with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null and for text without ``://``."""
    split = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = [F.coalesce(F.regexp_extract(url, split, part), F.lit("")) for part in (1, 2)]
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def fitting_rule(rules: tuple[Rule, ...]) -> Column:
    """``(rule, verdict)`` of the longest rule that fits the columns ``host`` and ``path``, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == rule.host) | F.endswith("host", F.lit("." + rule.host))) & F.startswith(
            "path", F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def _shuffled(table: DataFrame) -> DataFrame:
    """A table that joins by shuffling: short texts are many times larger in memory than the file size that a broadcast goes by."""
    return table.hint("merge")


def _steps(urls: DataFrame, *columns: str) -> DataFrame:
    """Each character of each URL with the characters before it, at most the longest context."""
    marked = F.concat(F.lit("\n" * LONGEST_CONTEXT), "host", "path", F.lit("\n"))
    return urls.select(*columns, F.explode(F.transform(
        F.sequence(F.lit(1), F.char_length(F.concat("host", "path")) + 1),
        lambda at: F.substring(marked, at, F.lit(LONGEST_CONTEXT + 1)))).alias("step"))


def step_ratios(urls: DataFrame) -> DataFrame:
    """``step, ratio``: the log of how much likelier each step is in allowed than in blocked URLs.

    ``urls`` has ``host, path, verdict`` and ``copies``; rows without a verdict
    are scored, but don't train the models.
    """
    steps = stored(_steps(urls, "verdict", "copies").groupBy("step").agg(*[
        F.coalesce(F.sum(F.when(F.col("verdict") == verdict, F.col("copies"))), F.lit(0)).alias(verdict)
        for verdict in ("allow", "block")]), "url-steps")
    orders = steps.select("*", F.explode(F.sequence(F.lit(0), F.lit(LONGEST_CONTEXT))).alias("order"))
    orders = orders.withColumn("gram", F.expr("right(step, order + 1)")).withColumn(
        "context", F.expr("left(gram, order)"))
    grams = orders.groupBy("order", "context", "gram").agg(
        F.sum("allow").alias("allow_gram"), F.sum("block").alias("block_gram"))
    contexts = grams.groupBy("order", "context").agg(
        F.sum("allow_gram").alias("allow_context"), F.sum("block_gram").alias("block_context"))
    counts = grams.join(_shuffled(contexts), ["order", "context"]).select(
        "gram", F.struct("order", "allow_gram", "allow_context", "block_gram", "block_context").alias("counts"))
    seen = orders.select("step", "gram").join(_shuffled(counts), "gram").groupBy("step").agg(
        F.array_sort(F.collect_list("counts")).alias("counts"))

    def chance(verdict: str) -> Column:
        return F.aggregate("counts", F.lit(1.0 / CHARACTERS), lambda shorter, c: (
            (c[f"{verdict}_gram"] + SMOOTHING * shorter) / (c[f"{verdict}_context"] + SMOOTHING)))

    return seen.select("step", F.round(F.log(chance("allow") / chance("block")) * UNITS).cast("long").alias("ratio"))


def judged_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict, score``.

    ``score`` is the mean log ratio per character.  The cut between the verdicts
    lies between the mean scores of allowed and blocked URLs, nearer to the class
    that varies less.  If the rules decide no URL of either kind, URLs without a
    rule are allowed.  Null and malformed URLs have an empty host and path and are
    judged like any other; repeated rows are judged alike.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = stored(parts.groupBy("host", "path").agg(F.count("*").alias("copies"))
                  .withColumn("found", fitting_rule(rules)).select("host", "path", "copies", "found.*"), "urls")
    scores = _steps(urls, "host", "path").join(_shuffled(stored(step_ratios(urls), "step-ratios")), "step").groupBy(
        "host", "path").agg((F.sum("ratio") / F.count("*") / UNITS).alias("score"))
    scored = stored(_shuffled(urls).join(scores, ["host", "path"]), "scored-urls")

    means = {row["verdict"]: row for row in scored.where("verdict IS NOT NULL").groupBy("verdict").agg(
        F.round(F.avg("score"), 6).alias("mean"), F.round(F.stddev_pop("score"), 6).alias("spread")).collect()}
    cut = float("-inf")
    if len(means) == 2:
        allow, block = means["allow"], means["block"]
        both = allow["spread"] + block["spread"]
        cut = (allow["mean"] * block["spread"] + block["mean"] * allow["spread"]) / both if both else block["mean"]
    verdict = F.coalesce("verdict", F.when(F.col("score") >= cut, "allow").otherwise("block"))
    judged = scored.select("host", "path", "rule", verdict.alias("verdict"), "score")
    return parts.join(_shuffled(judged), ["host", "path"]).select(
        "page_id", "host", "path", "rule", "verdict", "score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the URLs of all pages of a folder of tables."""
    return judged_urls(read_table(spark, folder, "pages"))
