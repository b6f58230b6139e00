"""Decide by its URL alone whether a page is worth fetching: rules first, then a learned filter.

The filter is a logistic regression on hashed character n-grams of host and path, fitted on a
small table of labelled URLs. Rules for hosts and paths that people maintain overrule it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idsift.llm.tables import small_side
from idsift.session import saved

#: Lengths of the character n-grams, and the numbers that they are hashed to.
GRAMS = (3, 4, 5)
FEATURES = 1 << 16
ALLOW, BLOCK = "allow", "block"
#: Probability from which a URL is blocked: a page lost weighs more than one fetched in vain.
LEAST = 0.8


@dataclass
class UrlFilter:
    model: LogisticRegressionModel
    features: int

    def blocks(self, urls: DataFrame, name: str, least: float = LEAST) -> DataFrame:
        """Add ``name``: whether a row's ``host`` and ``path`` look like those of blocked URLs.

        Without a host and a path there is nothing to judge by, and nothing is blocked.
        """
        scored = self.model.transform(_with_features(urls, self.features))
        told = (F.col("host") != "") | (F.col("path") != "")
        return scored.select(*urls.columns, (told & (vector_to_array("_probability")[1] >= least)).alias(name))


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _with_features(urls: DataFrame, features: int) -> DataFrame:
    """Add ``_features``: which n-grams of ``host`` and ``path`` occur, at a length of one."""

    def grams(text: Column, mark: str) -> list[Column]:
        # A look-ahead finds the n-grams at every character, in one pass over texts of any length.
        marked = F.concat(F.lit("^"), text, F.lit("$"))
        found = [F.regexp_extract_all(marked, F.lit(f"(?s)(?=(.{{{n}}}))"), 1) for n in GRAMS]
        return [F.transform(f, lambda gram: F.concat(F.lit(mark), gram)) for f in found]

    listed = urls.withColumn("_grams", F.concat(*grams(F.col("host"), "h"), *grams(F.col("path"), "p")))
    hashed = HashingTF(inputCol="_grams", outputCol="_hashed", numFeatures=features, binary=True).transform(listed)
    return Normalizer(inputCol="_hashed", outputCol="_features").transform(hashed)


def learn_url_filter(labelled: DataFrame, features: int = FEATURES, penalty: float = 1e-3) -> UrlFilter:
    """Fit a filter on ``labelled`` (``url``, ``blocked``), a small table that one task can hold.

    Rows with a null in either column don't count. The fit goes over the rows in the order of
    their URLs, so that repeated fits agree. Raises ``ValueError`` unless there are blocked and
    allowed URLs.
    """
    known = labelled.filter("url is not null and blocked is not null").select("url", F.col("blocked").cast("double").alias("label"))
    kinds = known.agg(F.count_distinct("label")).first()[0]
    if kinds != 2:
        raise ValueError("labelled URLs must hold blocked and allowed ones")
    rows = known.coalesce(1).sort("url", "label").select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "label")
    fit = LogisticRegression(featuresCol="_features", labelCol="label", probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_predicted", regParam=penalty, maxIter=50)
    return UrlFilter(fit.fit(_with_features(rows, features).select("_features", "label")), features)


def _host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """The rules that fit each ``host`` or a domain above it, longest first: ``host``, ``_rules``."""
    known = rules.filter("host is not null and verdict is not null").select(
        F.col("host").alias("_domain"), F.coalesce("path", F.lit("")).alias("_start"), F.col("verdict").alias("_verdict")
    )
    labels = known.agg(F.max(F.size(F.split("_domain", r"\.")))).first()[0] or 0  # no rule names a longer domain
    domains = F.array_distinct(F.array(*[F.substring_index("host", ".", -n) for n in range(1, labels + 1)]).cast("array<string>"))
    rule = F.concat("_domain", "_start")
    rank = F.struct(
        (-F.length(rule)).alias("a"), (-F.length("_domain")).alias("b"), (F.col("_verdict") != BLOCK).alias("c"), F.col("_start").alias("start"), rule.alias("rule"), F.col("_verdict").alias("verdict")
    )
    return (
        hosts.filter("host <> ''")
        .select("host", F.explode(domains).alias("_domain"))
        .join(small_side(known), "_domain")
        .groupBy("host")
        .agg(F.array_sort(F.collect_set(rank)).alias("_rules"))
    )


def judge_urls(pages: DataFrame, rules: DataFrame, url_filter: UrlFilter) -> DataFrame:
    """Say for every row of ``pages`` whether to ``allow`` or ``block`` its ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all hosts below
    it if the URL's path starts with the rule's. The longest one that fits decides; of equally
    long ones, that with the longer host, then one that blocks. The filter decides where none
    fits. Returns ``page_id``, ``host``, ``path``, ``rule`` (host and path of the rule, or null)
    and ``verdict``. A null URL, or one without ``://``, has neither host nor path and is
    allowed. Repeated rows are all returned; other columns are ignored.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = small_side(saved(_host_rules(urls.select("host").distinct(), rules), "url-rules"))
    rule = F.get(F.filter("_rules", lambda r: F.col("path").startswith(r["start"])), 0)
    told = url_filter.blocks(urls, "_blocked").join(ruled, "host", "left").withColumn("_rule", rule)
    learned = F.when(F.col("_blocked"), BLOCK).otherwise(ALLOW)
    return told.select("page_id", "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", learned).alias("verdict"))
