"""URL filter: block and allow rules, and gradient-boosted trees for what no rule covers.

The trees learn from the URLs that rules decide, and see lexical features only: lengths, depth, digit
share, character entropy, parameter counts and how often URLs with the same host suffix are blocked.
Everything runs as Spark SQL expressions and Spark's own tree learner.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (verdict, host, path start). A rule fits its host and all subdomains.
Rule = tuple[str, str, str]
BLOCK, ALLOW = "block", "allow"
FEATURES = ("length", "host_length", "depth", "labels", "digits", "entropy", "parameters", "suffix_blocked", "suffix_seen")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, "^(?s:.*?)://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """(rule, verdict) of the longest rule that fits, or null. Of equally long rules the first counts."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, of_host, start in sorted(rules, key=lambda r: -len(r[1] + r[2]))[::-1]:
        fits = ((host == of_host) | host.endswith("." + of_host)) & path.startswith(start)
        this = F.struct(F.lit(of_host + start).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, this).otherwise(found)
    return found


def _lexical(urls: DataFrame) -> DataFrame:
    """Adds the lexical features of (url, host, path)."""
    url, host = F.coalesce("url", F.lit("")), F.col("host")
    length = F.greatest(F.char_length(url), F.lit(1))
    share = lambda c: (length - F.char_length(F.replace(url, c, F.lit("")))) / length
    shares = F.transform(F.array_distinct(F.split(url, "")), share)
    entropy = F.aggregate(shares, F.lit(0.0), lambda total, s: total - F.when(s > 0, s * F.log2(s)).otherwise(0.0))
    count = lambda of, pattern: F.regexp_count(of, F.lit(pattern)).cast("double")
    return urls.withColumns({
        "length": F.char_length(url).cast("double"),
        "host_length": F.char_length(host).cast("double"),
        "depth": count(F.col("path"), "/"),
        "labels": count(host, r"\."),
        "digits": count(url, "[0-9]") / length,
        "entropy": entropy,
        "parameters": count(url, "[?&][^=&#]*="),
        "suffix": F.substring_index(host, ".", -2),
    })


def judge_urls(pages: DataFrame, rules: Sequence[Rule], sampled: int = 20_000, trees: int = 10) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url).

    A URL without a rule gets the trees' verdict. They are trained on ``sampled`` URLs at most that a
    rule decides, chosen by hash. With no such URL everything else is allowed; with one kind of
    verdict only, the others get it too. Repeated rows each get a verdict.
    """
    urls = pages.select("page_id", "url")
    host, path = host_and_path(F.col("url"))
    urls = urls.withColumns({"host": host, "path": path})
    urls = urls.withColumn("found", matching_rule(rules, F.col("host"), F.col("path")))

    label = (F.col("found.verdict") == BLOCK).cast("double")
    suffix = F.substring_index("host", ".", -2)
    decided = urls.where("found is not null").groupBy(suffix.alias("suffix")).agg(F.sum(label).alias("blocked"), F.count("*").alias("n"))
    totals = decided.agg(F.sum("blocked"), F.sum("n")).first()
    blocked, n = totals[0] or 0, totals[1] or 0
    if blocked in (0, n):
        judged = F.lit(BLOCK if blocked else ALLOW)
        scored = urls
    else:
        # Shares lean to one half, so that a suffix seen once says little.
        decided = decided.select("suffix", ((F.col("blocked") + 1) / (F.col("n") + 2)).alias("suffix_blocked"), F.log1p("n").alias("suffix_seen"))
        features = _lexical(urls).join(decided, "suffix", "left").fillna({"suffix_blocked": 0.5, "suffix_seen": 0.0})
        rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(features)
        sample = rows.where("found is not null").select("features", label.alias("label"), F.xxhash64("url").alias("order"))
        sample = sample.orderBy("order").limit(sampled).repartition(4)
        model = GBTClassifier(maxIter=trees, maxDepth=3, seed=1, stepSize=0.3, minInstancesPerNode=5).fit(sample)
        scored = model.transform(rows)
        judged = F.when(vector_to_array("probability")[1] >= 0.5, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce("found.verdict", judged)
    return scored.select("page_id", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"))
