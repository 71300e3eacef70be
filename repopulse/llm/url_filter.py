"""URL filters: host and path rules, then the likelihood ratio of two character models.

URLs that a rule allows or blocks are the examples of a variable-order Markov model each.  A URL
without a rule is judged by the difference of its log-likelihoods per character: the longest
context seen counts most, and shorter ones smooth it.  The threshold is set on examples that the
models did not see.  Counts are exact and stay in tables that grow with the URLs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.session import cut_lineage

LONGEST = 5
VERDICTS = ("block", "allow")
PRIOR = 4.0
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """A host (with all its subdomains) and the start of a path, and what they mean."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def split_url(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path; both empty for a null URL or one without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def match_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Name and verdict of the longest rule that fits, or null.

    Rules are part of the query, so a list of up to some hundreds is meant.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def _grams(url: Column) -> Column:
    """Every character of a URL and its end, each after the ``LONGEST`` characters before it."""
    chars = F.split(F.concat(F.lit("\x02" * LONGEST), url, F.lit("\x03")), "")
    return F.transform(F.sequence(F.lit(0), F.length(url)), lambda at: F.concat(
        *[F.get(chars, at + i) for i in range(LONGEST + 1)]))


def count_grams(urls: DataFrame) -> DataFrame:
    """(gram, block, allow): how often each n-gram of ``urls`` stands in blocked and allowed ones.

    ``urls`` has url, n and allowed (0, 1 or null).  N-grams of URLs without a verdict are there too.
    """
    seen = [F.sum(F.when(F.col("allowed") == i, F.col("n")).otherwise(0)).alias(v) for i, v in enumerate(VERDICTS)]
    return urls.select("n", "allowed", F.explode(_grams(F.col("url"))).alias("gram")).groupBy("gram").agg(*seen)


def gram_ratios(counts: DataFrame) -> DataFrame:
    """(gram, ratio): log-likelihood of the last character, allowed model less blocked model.

    From no context up to the longest, each estimate smooths the next one.
    """
    smooth = None
    for length in range(LONGEST + 1):
        level = (counts.groupBy(F.substring("gram", LONGEST + 1 - length, length + 1).alias("gram"))
                 .agg(*[F.sum(v).alias(v) for v in VERDICTS]))
        context = Window.partitionBy(F.substring("gram", 1, length))
        level = level.withColumns({f"{v}_context": F.sum(v).over(context) for v in VERDICTS})
        if smooth is None:
            level = level.withColumns({f"{v}_shorter": F.lit(1 / 257) for v in VERDICTS})
        else:
            level = level.withColumn("shorter", F.substring("gram", 2, length)).join(smooth, "shorter")
        chance = [((F.col(v) + PRIOR * F.col(f"{v}_shorter")) / (F.col(f"{v}_context") + PRIOR)).alias(f"{v}_shorter")
                  for v in VERDICTS]
        smooth = level.select(F.col("gram").alias("shorter"), *chance)
    return smooth.select(F.col("shorter").alias("gram"),
                         (F.log("allow_shorter") - F.log("block_shorter")).alias("ratio"))


def score_urls(urls: DataFrame) -> tuple[DataFrame, float]:
    """(url, score) of the URLs without a verdict, and the score from which on they are allowed.

    ``urls`` has distinct urls, their number n, and allowed (0, 1 or null).  The score is the
    log-likelihood ratio per character.  A fifth of the URLs with a verdict, chosen by hash, is kept
    from the counts.  The threshold is the score at which as large a share of kept allowed URLs
    lies below as of blocked ones above.  Without examples of both verdicts it is zero.
    """
    held = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    # URLs are small but their n-grams are not, so they are dealt to as many tasks as there may be.
    tasks = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    urls = cut_lineage(urls.select("url", "n", "allowed").repartition(tasks, "url")
                       .withColumn("id", F.monotonically_increasing_id()))
    ratios = gram_ratios(cut_lineage(count_grams(urls.withColumn("allowed", F.when(~held, F.col("allowed"))))))
    sums = (urls.where(F.col("allowed").isNull() | held).select("id", F.explode(_grams(F.col("url"))).alias("gram"))
            .join(ratios, "gram").groupBy("id").agg(F.avg("ratio").alias("score")))
    scored = cut_lineage(urls.join(sums, "id").select("url", "allowed", "score"))
    steps = [i / 100 for i in range(101)]
    reached = {r["allowed"]: r["q"] for r in scored.where("allowed IS NOT NULL").groupBy("allowed")
               .agg(F.percentile_approx("score", steps, 10_000).alias("q")).collect()}
    unknown = scored.where("allowed IS NULL").select("url", "score")
    if len(reached) < 2:
        return unknown, 0.0
    gap, threshold = min((abs(share - (1 - np.searchsorted(reached[0], low) / 100)), low)
                         for share, low in zip(steps, reached[1]))
    return unknown, float((threshold + min(reached[0][-1], threshold)) / 2)


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """``pages`` with host, path, rule and verdict.

    A rule that fits decides; URLs without one are allowed from the model's threshold on.  The
    model learns from the URLs that rules decide.  URLs are judged from their host on, because
    the scheme says nothing about a page.
    """
    host, path = split_url(F.col("url"))
    judged = (pages.withColumns({"host": host, "path": path})
              .withColumn("__rule", match_rule(F.col("host"), F.col("path"), rules)))
    judged = judged.withColumn("__address", F.concat("host", "path"))
    allowed = (F.col("__rule.verdict") == "allow").cast("int")
    unknown, threshold = score_urls(judged.groupBy(F.col("__address").alias("url")).agg(
        F.count("*").alias("n"), F.max(allowed).alias("allowed")))
    by_model = F.when(F.col("__score") >= threshold, "allow").otherwise("block")
    return (judged.join(unknown.toDF("__address", "__score"), "__address", "left")
            .withColumns({"rule": F.col("__rule.rule"), "verdict": F.coalesce("__rule.verdict", by_model)})
            .drop("__rule", "__address", "__score"))
