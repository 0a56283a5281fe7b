"""Risk-model classifiers as Spark ML estimators, their scores, and persistence.

Every model is a ``PipelineModel``: the fitted feature preparation followed by
the classifier, so one ``save`` writes both and one ``load`` restores both. The
tuned decision threshold is stored beside the pipeline in the same folder.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from multiprocessing.pool import ThreadPool
from typing import Any

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis.operators.boosting import HistogramBoostedTrees
from natalis.operators.features import feature_pipeline

LABEL = "PESO_BAIXO"
SEED = 42
FITS_AT_ONCE = 5
# Distinct feature combinations in one task of a tree fit: fits that run side by side take fewer, larger tasks.
TASK_ROWS, SHARED_TASK_ROWS = 100_000, 500_000


def boosted_trees(weight_col: str | None = None, rounds: int = 100, max_leaves: int = 31,
                  learning_rate: float = 0.1, task_rows: int = TASK_ROWS) -> HistogramBoostedTrees:
    """The chosen model: trees grown leaf by leaf on log loss."""
    return HistogramBoostedTrees(labelCol=LABEL, weightCol=weight_col, rounds=rounds, maxLeaves=max_leaves, learningRate=learning_rate,
                                 rowsPerTask=task_rows)


DEEP_TREES = {"symmetricDepth": 6, "smoothing": 3.0}


def boosted_trees_deep() -> HistogramBoostedTrees:
    """Second boosting candidate: symmetric trees of depth 6, with smoothed leaf values."""
    return HistogramBoostedTrees(labelCol=LABEL, rowsPerTask=TASK_ROWS, **DEEP_TREES)


def random_forest() -> RandomForestClassifier:
    """100 bootstrapped trees; each split considers sqrt(#features) features."""
    return RandomForestClassifier(
        labelCol=LABEL, featuresCol="features", numTrees=100, featureSubsetStrategy="sqrt",
        bootstrap=True, maxDepth=12, seed=SEED,
    )


def positive_probability(col: str = "probability") -> Column:
    return vector_to_array(F.col(col))[1]


def fit_pipeline(train: DataFrame, classifier) -> PipelineModel:
    """Fit feature preparation and a classifier on ``train`` as one pipeline."""
    stages = feature_pipeline().getStages() + [classifier]
    return Pipeline(stages=stages).fit(train)


def side_by_side(spark: SparkSession, fits: Iterable[Callable[[], Any]]) -> list:
    """The results of ``fits`` in order. They run at the same time, since one fit seldom keeps a cluster busy."""
    with ThreadPool(FITS_AT_ONCE) as pool:
        return pool.map(inheritable_thread_target(spark)(lambda fit: fit()), fits, chunksize=1)


def score(model: PipelineModel, df: DataFrame, keep=("record_id", LABEL)) -> DataFrame:
    """Class-1 probability of each row as ``score``; a row-wise map, no shuffle."""
    cols = [c for c in keep if c in df.columns]
    return model.transform(df).select(*cols, positive_probability().alias("score"))


# ---------------------------------------------------------------- naive Bayes


def fit_naive_bayes(features: DataFrame, label: str = LABEL) -> dict:
    """Multinomial naive Bayes with add-one smoothing and an unsmoothed prior.

    MLlib's fit gives the smoothed log-likelihoods; the prior is each class's
    plain share of rows. Returns log prior and log theta per class.
    """
    nb = NaiveBayes(featuresCol="features", labelCol=label, modelType="multinomial", smoothing=1.0).fit(features)
    counts = {int(r[0]): r[1] for r in features.groupBy(label).count().collect()}
    n = sum(counts.values())
    theta = nb.theta.toArray()
    # Rows of theta are the classes 0 and 1 in order.
    by_class = {c: theta[c] for c in (0, 1)}
    return {
        "log_prior": {c: float(np.log(counts.get(c, 0) / n)) if counts.get(c) else float("-inf") for c in (0, 1)},
        "log_theta": {c: by_class[c].tolist() for c in (0, 1)},
    }


def naive_bayes_score(features: DataFrame, params: dict, col: str = "features") -> Column:
    """P(class 1 | x) from the fitted parameters, as native array arithmetic."""
    arr = vector_to_array(F.col(col))

    def log_joint(c: int) -> Column:
        theta = F.array(*[F.lit(float(v)) for v in params["log_theta"][c]])
        dot = F.aggregate(F.zip_with(arr, theta, lambda x, t: x * t), F.lit(0.0), lambda a, b: a + b)
        return F.lit(params["log_prior"][c]) + dot

    return F.lit(1.0) / (F.lit(1.0) + F.exp(log_joint(0) - log_joint(1)))


def fit_sigmoid(scored: DataFrame, label: str = LABEL, score_col: str = "score") -> tuple[float, float]:
    """Platt's sigmoid 1 / (1 + exp(A s + B)) fitted on held-out scores.

    Platt's smoothed targets (N1 + 1) / (N1 + 2) and 1 / (N0 + 2) enter as two
    weighted copies of each row (label 1 with weight t, label 0 with 1 - t);
    an unpenalized logistic regression on the score then gives -A and -B.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    counts = {int(r[0]): r[1] for r in scored.groupBy(label).count().collect()}
    n1, n0 = counts.get(1, 0), counts.get(0, 0)
    hi, lo = (n1 + 1.0) / (n1 + 2.0), 1.0 / (n0 + 2.0)
    target = F.when(F.col(label) == 1, F.lit(hi)).otherwise(F.lit(lo))
    doubled = scored.select(score_col, target.alias("_t")).select(
        score_col,
        F.inline(F.array(
            F.struct(F.lit(1.0).alias("_y"), F.col("_t").alias("_w")),
            F.struct(F.lit(0.0).alias("_y"), (F.lit(1.0) - F.col("_t")).alias("_w")),
        )),
    )
    data = VectorAssembler(inputCols=[score_col], outputCol="_x").transform(doubled)
    lr = LogisticRegression(featuresCol="_x", labelCol="_y", weightCol="_w", regParam=0.0, maxIter=100, tol=1e-10)
    fitted = lr.fit(data)
    return -float(fitted.coefficients[0]), -float(fitted.intercept)


# ---------------------------------------------------------------- persistence


def save_model(model: PipelineModel, threshold: float, path: str, spark: SparkSession) -> None:
    """Write pipeline and tuned threshold to one folder, replacing older ones."""
    model.write().overwrite().save(os.path.join(path, "pipeline"))
    spark.createDataFrame([(float(threshold),)], "threshold double").coalesce(1).write.mode("overwrite").parquet(
        os.path.join(path, "threshold")
    )


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, float]:
    """Load pipeline and threshold written by ``save_model``."""
    model = PipelineModel.read().session(spark).load(os.path.join(path, "pipeline"))
    threshold = spark.read.parquet(os.path.join(path, "threshold")).first()["threshold"]
    return model, float(threshold)
