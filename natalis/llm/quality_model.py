"""A quality classifier that knows where a document comes from.

A logistic model on shares measured in the text gives each document its own
evidence. Sites add what they are known for: the expected share of good documents is
summed by host and by path within the host. A host's share is shrunk towards that of
the whole corpus, and a path's share towards its host's, each by a beta prior fitted
to the corpus, so a sparse site says little and a large one speaks for itself. A document
is left out of the shares that it is judged by, so its own evidence counts once. By
Bayes' rule the site's log-odds then replace the corpus-wide ones in the document's
evidence.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalis.llm.expressions import bind
from natalis.llm.site_rates import fit_prior
from natalis.llm.text_measures import count_characters, words
from natalis.operators.joins import join_small
from natalis.sources.tables import checkpoint

# The classifier is fitted on at most this many labelled documents, chosen by a hash of their id.
MAX_LABELLED = 20_000
FEATURES = ("symbols", "capitals", "distinct", "echoes", "length", "digits")


def features(text: Column) -> Column:
    """Struct of FEATURES, each between 0 and 1; a null or blank text gives zeros."""
    whole = F.coalesce(text, F.lit(""))

    def shares(w: Column) -> Column:
        n, length = F.greatest(F.size(w), F.lit(1)), F.greatest(F.length(whole), F.lit(1))
        echoes = F.size(F.filter(w, lambda x, i: F.coalesce(F.get(w, i - 1) == x, F.lit(False))))
        return F.struct(
            F.least(count_characters(whole, "#*$%&|<>!=~^_{}[]\\") / n, F.lit(1.0)).alias("symbols"),
            (F.length(F.regexp_replace(whole, r"\P{Lu}+", "")) / length).alias("capitals"),
            # Long texts use their words again; the share is taken of what a text of its length may repeat.
            F.least(F.size(F.array_distinct(w)) / F.pow(n.cast("double"), F.lit(0.9)), F.lit(1.0)).alias("distinct"),
            (echoes / n).alias("echoes"),
            F.least(length / n / 20, F.lit(1.0)).alias("length"),
            (count_characters(whole, "0123456789") / length).alias("digits"))

    return bind(words(whole), shares)


@dataclass(frozen=True)
class QualityModel:
    """Weights on FEATURES and an intercept, in log-odds of a good document."""

    weights: tuple[float, ...]
    intercept: float

    def log_odds(self, found: Column) -> Column:
        return sum((w * found[name] for w, name in zip(self.weights, FEATURES)), F.lit(self.intercept))


def fit_quality_model(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
                      label: str = "quality", max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Fit on at most ``max_labelled`` documents that ``labels`` marks 0 or 1.

    Labels with a null key or mark are left out. With labels of one kind only, or none,
    the model gives every document the same odds: those of the labels, smoothed.
    """
    chosen = (labels.filter(F.col(key).isNotNull() & F.col(label).isin(0, 1)).groupBy(key).agg(F.max(label).alias("_label"))
              .orderBy(F.xxhash64(key), key).limit(max_labelled))
    rows = checkpoint(join_small(docs.select(key, text), chosen, key, "inner", max_labelled)
                      .select(features(F.col(text)).alias("f"), F.col("_label").cast("double").alias("_label"))
                      .select("f.*", "_label"))
    good, count = rows.agg(F.sum("_label"), F.count("*")).first()
    if not count or good in (0, count):
        return QualityModel((0.0,) * len(FEATURES), math.log(((good or 0) + 0.5) / (count - (good or 0) + 0.5)))
    fitted = LogisticRegression(labelCol="_label", regParam=1e-4, maxIter=50).fit(
        VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows))
    return QualityModel(tuple(map(float, fitted.coefficients)), float(fitted.intercept))


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def _path_strength(sites: DataFrame, rate: float) -> float:
    """How many documents a host's share weighs in those of its paths.

    It follows from the spread of paths around their hosts, less what chance alone gives.
    """
    apart = F.col("good") / F.col("n") - F.col("host_good") / F.col("host_n")
    documents, squares, free = sites.agg(F.sum("n"), F.sum(F.col("n") * apart * apart), F.count("*") - F.count_distinct("_host")).first()
    between = (squares - rate * (1 - rate) * free) / documents if documents else 0.0
    return min(max(rate * (1 - rate) / between - 1, 2.0), 1000.0) if between > 1e-9 else 1000.0


def judge_quality(scored: DataFrame, evidence: str = "evidence", host: str = "source", path: str = "lang",
                  threshold: float = 0.5, max_broadcast_rows: int = 100_000) -> DataFrame:
    """``scored`` with ``site_quality`` (the shrunk share of good ones among the other documents on its path),
    ``quality`` (probability that the document is good) and ``kept``.

    ``evidence`` is the classifier's log-odds. Null hosts and paths form sites of their
    own. Repeated rows get equal results; an empty table gives an empty result.
    """
    site = {"_host": F.xxhash64(F.col(host).cast("string"), F.col(host).isNull()),
            "_path": F.xxhash64(F.col(path).cast("string"), F.col(path).isNull())}
    keyed = scored.withColumns(site)
    good = 1 / (1 + F.exp(-F.col(evidence)))
    paths = checkpoint(keyed.groupBy("_host", "_path").agg(F.sum(good).alias("good"), F.count("*").alias("n")))
    hosts = checkpoint(paths.groupBy("_host").agg(F.sum("good").alias("host_good"), F.sum("n").alias("host_n")))
    over_hosts = fit_prior(hosts, "host_good", "host_n")
    sites = checkpoint(paths.join(hosts, "_host"))
    weight = _path_strength(sites, over_hosts.rate)
    packed = sites.select("_host", "_path", F.struct("good", "n", "host_good", "host_n").alias("_site"))
    joined = join_small(keyed.drop("site_quality"), packed, ["_host", "_path"], "left", max_broadcast_rows)
    others = lambda total: F.greatest(F.col(f"_site.{total}") - good, F.lit(0.0))
    host_rate = over_hosts.shrink(others("host_good"), F.col("_site.host_n") - 1)
    joined = joined.withColumn("site_quality", (others("good") + host_rate * weight) / (F.col("_site.n") - 1 + weight)).drop("_site")
    odds = F.col(evidence) + _log_odds(F.col("site_quality")) - _log_odds(F.lit(over_hosts.rate))
    quality = 1 / (1 + F.exp(-odds))
    return joined.withColumn("quality", quality).withColumn("kept", F.col("quality") >= threshold).drop("_host", "_path")
