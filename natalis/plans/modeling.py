"""Risk-model jobs: candidate models, the tuned and saved model, scoring.

Training rows are the deduplicated 2022-23 births with a positive weight; the
seeded 80/20 split is written once to the shared checkpoint folder so every fit
reads materialized rows instead of recomputing the deduplication.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis.functions import codes
from natalis.functions.registry import age_band, cap_count, nan_to_null
from natalis.operators import metrics, models, sampling
from natalis.operators.features import feature_pipeline
from natalis.operators.risk_factors import adjusted_odds
from natalis.plans.training_data import SEED, patient_sheet_rows, train_rows
from natalis.sources.registry import one_per_key, registry_exports, with_nan_as_null
from natalis.sources.registry import birth_records
from natalis.sources.tables import checkpoint, path_exists, table_version, work_dir

LABEL = models.LABEL


def split_training_rows(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Training rows with ``is_validation``, materialized and lineage cut.

    The deduplicated rows are written once; the split's histogram and flag
    passes then read that copy instead of deduplicating the registry again.
    """
    rows = checkpoint(train_rows(spark, tables_dir))
    return checkpoint(sampling.train_validation_split(rows, "record_id", 0.2, seed))


def _scored_validation(model: PipelineModel, split: DataFrame) -> DataFrame:
    return models.score(model, split.filter("is_validation"))


def train_boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chosen boosted-tree model fitted on the training part; validation scores."""
    split = split_training_rows(spark, tables_dir)
    model = models.fit_pipeline(split.filter(~F.col("is_validation")), models.boosted_trees())
    return _scored_validation(model, split)


def train_boosted_trees_deep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symmetric boosted trees of depth 6 fitted on the training part; validation scores."""
    split = split_training_rows(spark, tables_dir)
    model = models.fit_pipeline(split.filter(~F.col("is_validation")), models.boosted_trees_deep())
    return _scored_validation(model, split)


def train_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100-tree random forest candidate fitted on the training part; validation scores."""
    split = split_training_rows(spark, tables_dir)
    model = models.fit_pipeline(split.filter(~F.col("is_validation")), models.random_forest())
    return _scored_validation(model, split)


def train_naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes fitted on all training rows, scoring the patient sheets."""
    rows = checkpoint(train_rows(spark, tables_dir))
    prep = feature_pipeline().fit(rows)
    params = models.fit_naive_bayes(prep.transform(rows))
    sheets = prep.transform(patient_sheet_rows(spark, tables_dir))
    return sheets.select("sheet_id", "row_no", models.naive_bayes_score(sheets, params).alias("score"))


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each candidate on the same split and features (fitted once), validation
    metrics of class 1 at threshold 0.5."""
    split = split_training_rows(spark, tables_dir)
    train = split.filter(~F.col("is_validation"))
    prep = feature_pipeline().fit(train)
    feats = checkpoint(prep.transform(split).select("record_id", LABEL, "is_validation", "features"))
    ftrain, fvalid = feats.filter(~F.col("is_validation")), feats.filter("is_validation")
    # Both kinds of boosted trees start from the same counted rows.
    trees = models.boosted_trees(task_rows=models.SHARED_TASK_ROWS).fits(ftrain, [{}, models.DEEP_TREES])
    candidates = dict(zip(("boosted_trees", "boosted_trees_deep", "random_forest"), [*trees, partial(models.random_forest().fit, ftrain)]))
    *fitted, nb = models.side_by_side(spark, [*candidates.values(), partial(models.fit_naive_bayes, ftrain)])
    scored = [m.transform(fvalid).select(F.lit(name).alias("model"), LABEL, models.positive_probability().alias("score"))
              for name, m in zip(candidates, fitted)]
    scored.append(fvalid.select(F.lit("naive_bayes").alias("model"), LABEL, models.naive_bayes_score(fvalid, nb).alias("score")))
    allscores = scored[0]
    for s in scored[1:]:
        allscores = allscores.unionByName(s)
    counts = metrics.confusion_counts(allscores, ["model"], 0.5, label_col=LABEL)
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return counts.select(
        "model", "tp", "fp", "fn", "tn", *metrics.class_one_metrics(tp, fp, fn),
        metrics.safe_ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
    )


# ------------------------------------------------------------------ the saved model


def model_dir(spark: SparkSession, tables_dir: str) -> str:
    """Where the risk model of the present registry table is stored; other content, other folder."""
    return work_dir(spark, tables_dir, "risk_model", table_version(spark, tables_dir, "birth_records"))


def fit_risk_model(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Fit, tune the threshold on validation rows, save, and report."""
    path = path or model_dir(spark, tables_dir)
    split = split_training_rows(spark, tables_dir)
    model = models.fit_pipeline(split.filter(~F.col("is_validation")), models.boosted_trees())
    valid = checkpoint(_scored_validation(model, split))
    best = metrics.threshold_grid_best(valid, [], label_col=LABEL).first()
    threshold = float(best["threshold"])
    models.save_model(model, threshold, path, spark)
    counts = metrics.confusion_counts(valid, [], threshold, label_col=LABEL)
    err = F.col("score") - F.col(LABEL)
    brier = valid.agg(F.avg(err * err).alias("brier"))
    n_train = split.filter(~F.col("is_validation")).count()
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    report = counts.select(
        F.lit(n_train).cast("bigint").alias("rows_train"),
        (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).cast("bigint").alias("rows_validation"),
        F.lit(threshold).alias("threshold"),
        *metrics.class_one_metrics(tp, fp, fn),
    )
    report = report.select("rows_train", "rows_validation", "threshold", "precision", "recall", "f1")
    return _with_brier(report, brier)


def _with_brier(report: DataFrame, brier: DataFrame) -> DataFrame:
    value = brier.first()["brier"]
    return report.withColumn("brier", F.lit(value).cast("double"))


def train_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, tune and save the risk model; one report row."""
    return fit_risk_model(spark, tables_dir)


def saved_model(spark: SparkSession, tables_dir: str) -> tuple[PipelineModel, float]:
    """The saved risk model of these tables, trained first if there is none."""
    path = model_dir(spark, tables_dir)
    if not path_exists(spark, path + "/threshold"):
        fit_risk_model(spark, tables_dir, path)
    return models.load_model(spark, path)


def predict_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every 2022-23 record (no weight filter) with the saved model."""
    model, threshold = saved_model(spark, tables_dir)
    rows = with_nan_as_null(
        one_per_key(
            birth_records(spark, tables_dir)
            .filter(F.col("source_file").isin(codes.TRAINING_FILES))
            .select("record_id", *codes.SHEET_FEATURES),
            "record_id",
        )
    )
    scored = models.score(model, rows, keep=("record_id",))
    return scored.select("record_id", "score", metrics.predicted("score", threshold).alias("predicted"))


def score_sheets(model: PipelineModel, sheets: DataFrame) -> DataFrame:
    """Name, probability and risk band of each sheet line; a row-wise map."""
    from natalis.functions.registry import risk_band, risk_band_order

    scored = model.transform(sheets).select(
        "sheet_id", "row_no", "NOME_PACIENTE", models.positive_probability().alias("probability")
    )
    return scored.withColumn("band", risk_band("probability")).withColumn("band_order", risk_band_order("probability"))


def score_patient_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each uploaded sheet line scored by the saved model, with its name and risk band."""
    model, _ = saved_model(spark, tables_dir)
    return score_sheets(model, patient_sheet_rows(spark, tables_dir))


def model_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of a just fitted risk model against the same model written with
    its threshold and reloaded in a new session."""
    path = work_dir(spark, tables_dir, "round_trip_model")
    split = split_training_rows(spark, tables_dir)
    model = models.fit_pipeline(split.filter(~F.col("is_validation")), models.boosted_trees())
    threshold = metrics.threshold_grid_best(checkpoint(_scored_validation(model, split)), [], label_col=LABEL).first()["threshold"]
    models.save_model(model, threshold, path, spark)
    fresh = spark.newSession()
    reloaded, stored_threshold = models.load_model(fresh, path)
    sheets = patient_sheet_rows(spark, tables_dir)
    before = models.score(model, sheets, keep=("sheet_id", "row_no")).withColumnRenamed("score", "score_before")
    after = models.score(reloaded, sheets, keep=("sheet_id", "row_no")).withColumnRenamed("score", "score_after")
    return before.join(after, ["sheet_id", "row_no"], "inner").withColumn("threshold", F.lit(stored_threshold))


# Settings that ``tune_risk_model`` tries: rounds, most leaves of a tree, learning rate.
TREE_SETTINGS = ((100, 31, 0.1), (50, 31, 0.1), (100, 15, 0.1), (100, 7, 0.1), (100, 31, 0.05))


def tune_risk_model(spark: SparkSession, tables_dir: str, settings: tuple[tuple[int, int, float], ...] = TREE_SETTINGS) -> DataFrame:
    """Boosted trees with each of ``settings``, judged on validation rows at their best threshold.

    The model with the highest F1 (then the lowest Brier score, then the earlier setting) is
    saved with its preparation and threshold.
    """
    split = split_training_rows(spark, tables_dir)
    prep = feature_pipeline().fit(split.filter(~F.col("is_validation")))
    feats = checkpoint(prep.transform(split).select(LABEL, "is_validation", "features"))
    train, valid = feats.filter(~F.col("is_validation")), feats.filter("is_validation")
    trees = models.boosted_trees(task_rows=models.SHARED_TASK_ROWS)
    fitted = models.side_by_side(spark, trees.fits(train, [dict(zip(("rounds", "maxLeaves", "learningRate"), setting)) for setting in settings]))
    scored = checkpoint(reduce(DataFrame.unionByName, [
        m.transform(valid).select(F.lit(i).alias("setting"), LABEL, models.positive_probability().alias("score")) for i, m in enumerate(fitted)]))
    error = F.col("score") - F.col(LABEL)
    rest = scored.groupBy("setting").agg(F.avg(error * error).alias("brier"), F.count("*").alias("n"))
    tried = checkpoint(metrics.threshold_grid_best(scored, ["setting"], label_col=LABEL).join(rest, "setting"))
    best = tried.orderBy(F.desc("f1"), "brier", "setting").first()
    path = work_dir(spark, tables_dir, "tuned_risk_model", table_version(spark, tables_dir, "birth_records"))
    models.save_model(PipelineModel(stages=[*prep.stages, fitted[best["setting"]]]), best["threshold"], path, spark)
    used = spark.createDataFrame([(i, *setting) for i, setting in enumerate(settings)],
                                 "setting int, rounds int, max_leaves int, learning_rate double")
    return tried.join(used, "setting").select(
        "rounds", "max_leaves", "learning_rate", "threshold", *[F.col(c).cast("bigint").alias(c) for c in ("tp", "fp", "fn")],
        (F.col("n") - F.col("tp") - F.col("fp") - F.col("fn")).cast("bigint").alias("tn"), "f1", "brier",
        (F.col("setting") == best["setting"]).alias("chosen"))


# ------------------------------------------------------------------ out of time


def out_of_time_rows(spark: SparkSession, tables_dir: str, weight_filter: bool = True) -> DataFrame:
    """2024 export rows, one per running number, labelled; positive weight by default."""
    from natalis.functions.registry import low_weight_flag, valid_weight

    rows = one_per_key(registry_exports(spark, tables_dir), "record_id")
    if weight_filter:
        rows = rows.filter(valid_weight("PESO"))
    return rows.withColumn(LABEL, low_weight_flag("PESO"))


def out_of_time_evaluation(spark: SparkSession, tables_dir: str, weight_filter: bool = True) -> DataFrame:
    """Confusion cells of the saved model and threshold on the 2024 rows."""
    model, threshold = saved_model(spark, tables_dir)
    scored = models.score(model, out_of_time_rows(spark, tables_dir, weight_filter))
    counts = metrics.confusion_counts(scored.withColumn("_all", F.lit(0)), ["_all"], threshold, label_col=LABEL)
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    counts = counts.withColumn("recall", metrics.safe_ratio(tp, tp + fn)).withColumn(
        "precision", metrics.safe_ratio(tp, tp + fp)
    )
    return metrics.confusion_cells(counts, ["recall", "precision"]).select(
        "actual", "predicted", "rows", "recall", "precision"
    )


def out_of_time_risk_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk-band report of the saved model on the 2024 export rows."""
    model, _ = saved_model(spark, tables_dir)
    scored = models.score(model, out_of_time_rows(spark, tables_dir))
    return metrics.risk_band_report(scored, [], label_col=LABEL).select(
        "band", "band_order", "positives", "total", "pct"
    )


# ------------------------------------------------------------------ rebalancing and calibration


def compare_balancing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refit per rebalancing strategy on the training part; tune and evaluate
    each on the same untouched validation rows."""
    split = split_training_rows(spark, tables_dir)
    train = split.filter(~F.col("is_validation")).drop("is_validation")
    valid = split.filter("is_validation")
    strategies = {
        "none": (train, None),
        "undersample": (sampling.undersample(train, "record_id", LABEL, SEED), None),
        "oversample": (sampling.oversample(train, "record_id", LABEL, SEED).drop("copy_no"), None),
        "class_weights": (sampling.balanced_weights(train, LABEL, "weight"), "weight"),
    }
    fitted = models.side_by_side(spark, [
        partial(lambda rows, weight: models.fit_pipeline(checkpoint(rows), models.boosted_trees(weight, task_rows=models.SHARED_TASK_ROWS)), *strategy) for strategy in strategies.values()])
    scored = checkpoint(reduce(DataFrame.unionByName, [
        models.score(model, valid).withColumn("strategy", F.lit(name)) for name, model in zip(strategies, fitted)]))
    best = metrics.threshold_grid_best(scored, ["strategy"], label_col=LABEL)
    return best.select(
        "strategy", "threshold",
        F.col("tp").cast("bigint").alias("tp"), F.col("fp").cast("bigint").alias("fp"),
        F.col("fn").cast("bigint").alias("fn"),
        (F.lit(valid.count()) - F.col("tp") - F.col("fp") - F.col("fn")).cast("bigint").alias("tn"),
        "precision", "recall", "f1",
    )


def calibrate_platt(spark: SparkSession, tables_dir: str, folds: int = 5) -> DataFrame:
    """Sigmoid calibration with stratified folds of the training part.

    Each fold refits preparation and boosted trees on the other folds and a
    sigmoid on its own held-out scores; a validation record's calibrated score
    is the mean over the folds' calibrated predictions.
    """
    split = split_training_rows(spark, tables_dir)
    train = split.filter(~F.col("is_validation"))
    valid = split.filter("is_validation")
    # Stratified folds: within each class, position in seeded order modulo k.
    parts = []
    for label in (0, 1):
        cls = train.filter(F.col(LABEL) == label)
        parts.append(sampling.positions(cls, "record_id", SEED + 7, "_pos").withColumn("_fold", F.pmod("_pos", F.lit(folds))))
    folded = checkpoint(parts[0].unionByName(parts[1]).drop("_pos"))

    def calibrated_by(k: int) -> DataFrame:
        model = models.fit_pipeline(folded.filter(F.col("_fold") != k), models.boosted_trees(task_rows=models.SHARED_TASK_ROWS))
        # The sigmoid's fit reads the scores many times.
        held = checkpoint(models.score(model, folded.filter(F.col("_fold") == k)))
        a, b = models.fit_sigmoid(held, LABEL)
        return models.score(model, valid).select(
            "record_id", LABEL, (F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(a) * F.col("score") + F.lit(b)))).alias("c")
        )

    calibrated = reduce(DataFrame.unionByName, models.side_by_side(spark, [partial(calibrated_by, k) for k in range(folds)]))
    return calibrated.groupBy("record_id", LABEL).agg(F.avg("c").alias("calibrated"))


# ------------------------------------------------------------------ risk factors


def estimate_risk_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Odds of low birth weight at each level of every parental attribute, the other
    attributes held equal, with 95% limits."""
    def level(name: str) -> Column:
        if name in codes.AGE_FEATURES:
            return age_band(name)
        value = cap_count(name) if name in codes.COUNT_FEATURES else nan_to_null(name)
        return F.coalesce(value.cast("long").cast("string"), F.lit(codes.UNKNOWN_BAND))

    rows = train_rows(spark, tables_dir).select(LABEL, *[level(c).alias(c) for c in codes.SHEET_FEATURES])
    return adjusted_odds(rows, codes.SHEET_FEATURES, LABEL)
