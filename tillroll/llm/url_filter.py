"""Allowing and blocking URLs: host and path rules first, then gradient-boosted trees
on lexical features.  Everything runs as DataFrame expressions and ``pyspark.ml`` stages."""

from __future__ import annotations

import string

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import saved

#: Labelled URLs that the trees are fitted on at most, chosen by a hash of the URL.
MAX_LABELLED = 20_000
#: Words in host names that mark a URL as unwanted when no other labels are given.
UNWANTED_WORDS = ("casino", "pills", "bets", "ads")
FEATURES = ("length", "host_length", "depth", "host_labels", "digit_ratio", "hyphens", "parameters", "entropy", "suffix_length", "suffix_rate")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits a URL, or null.  A rule fits its host
    and all subdomains, if the URL's path starts with the rule's."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits) if fits else F.lit(None).cast("string")


def lexical_features(urls: DataFrame) -> DataFrame:
    """Adds the features of ``url`` that need no statistics, and its host's ``suffix``."""
    url, n = F.coalesce(F.col("url"), F.lit("")), F.greatest(F.length(F.coalesce(F.col("url"), F.lit(""))), F.lit(1))
    host, path = host_and_path(url)
    count = lambda col, chars: F.length(col) - F.length(F.regexp_replace(col, chars, ""))
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / n
    entropy = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), lambda total, c: total - F.when(share(c) > 0, share(c) * F.log2(share(c))).otherwise(0.0))
    return urls.withColumns({
        "length": F.length(url), "host_length": F.length(host), "depth": count(path, "/"), "host_labels": count(host, "[.]"),
        "digit_ratio": count(url, "[0-9]") / n, "hyphens": count(host, "-"), "parameters": count(url, "[&?]"), "entropy": entropy,
        "suffix": F.substring_index(host, ".", -1), "suffix_length": F.length(F.substring_index(host, ".", -1))})


class UrlModel:
    """Fitted trees and each suffix's share of unwanted URLs."""

    def __init__(self, stages: PipelineModel | None, suffixes: DataFrame, rate: float):
        self.stages, self.suffixes, self.rate = stages, suffixes, rate

    def judge(self, urls: DataFrame) -> DataFrame:
        """Adds ``unwanted`` (0 or 1) to rows with a ``url``."""
        if self.stages is None:
            return urls.withColumn("unwanted", F.lit(float(self.rate >= 0.5)))
        rows = _with_rates(lexical_features(urls.select("url", F.struct("*").alias("_row"))), self.suffixes, self.rate)
        return self.stages.transform(rows).select("_row.*", F.col("prediction").alias("unwanted"))


def _with_rates(rows: DataFrame, suffixes: DataFrame, rate: float) -> DataFrame:
    # Mostly a short table, which the planner broadcasts; odd hosts can make it long.
    return rows.join(suffixes, "suffix", "left").fillna({"suffix_rate": rate})


def fit(labelled: DataFrame) -> UrlModel:
    """Fits the trees to ``url`` and ``label`` (1: unwanted), of which they see
    MAX_LABELLED at most; the suffixes' rates are those of all labelled URLs.  Null URLs and labels are left out.  If all labels agree, or there
    are none, every URL gets the more frequent one, or 0."""
    known = labelled.dropna(subset=["url", "label"]).select("url", F.col("label").cast("double").alias("label")).dropDuplicates(["url"])
    known = saved(known, "known-urls")
    rate = known.agg(F.avg("label")).first()[0] or 0.0
    # Ten more URLs with the overall rate keep rare suffixes near it.
    suffixes = saved(lexical_features(known).groupBy("suffix").agg(((F.sum("label") + 10 * rate) / (F.count(F.lit(1)) + 10)).alias("suffix_rate")), "suffix-rates")
    if not 0 < rate < 1:
        return UrlModel(None, suffixes, rate)
    rows = saved(lexical_features(known.orderBy(F.xxhash64("url"), "url").limit(MAX_LABELLED)), "labelled-urls")
    points = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    trees = GBTClassifier(maxIter=15, maxDepth=4, seed=5)
    data = saved(points.transform(_with_rates(rows, suffixes, rate)).select("features", "label"), "url-features")
    return UrlModel(PipelineModel([points, trees.fit(data)]), suffixes, rate)


def labelled_by_words(urls: DataFrame, words: tuple[str, ...] = UNWANTED_WORDS) -> DataFrame:
    """URLs labelled 1 if a part of their host name, between dots and hyphens, is one of ``words``."""
    host, _ = host_and_path(F.col("url"))
    return urls.select("url", F.arrays_overlap(F.split(host, "[.-]"), F.array(*[F.lit(w) for w in words])).cast("int").alias("label"))


def verdicts(pages: DataFrame, rules: dict[str, str], model: UrlModel) -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that fits (or null) and the ``verdict``
    (``allow`` or ``block``) of every row: the rule's, else the model's."""
    host, path = host_and_path(F.col("url"))
    judged = model.judge(pages.select("page_id", "url")).select("page_id", "unwanted", host.alias("host"), path.alias("path"))
    ruled = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    own = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])[F.col("rule")] if rules else F.lit(None)
    return ruled.select("page_id", "host", "path", "rule", F.coalesce(own, F.when(F.col("unwanted") == 1, "block").otherwise("allow")).alias("verdict"))
