"""Jobs over logged model scores (``prediction_log``).

Scored rows are one per ``pred_id`` (rows logged twice are dropped) with a
non-null score; every metric is computed per ``model_version``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis.functions import codes
from natalis.functions.registry import age_band, nan_to_null, region_of_state, state_abbreviation, state_code
from natalis.operators import calibration as cal
from natalis.operators import metrics
from natalis.operators.joins import join_small
from natalis.plans.sql_fragments import NORMALIZED_BIRTHS_CTE, SCORED_ROWS_CTE
from natalis.sources.registry import birth_records, one_per_key
from natalis.sources.tables import checkpoint, path_exists, read_table, table_version, work_dir

GROUP = ["model_version"]


def scored_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged scores: one row per prediction id, null scores dropped."""
    log = read_table(spark, tables_dir, "prediction_log").select("pred_id", "model_version", "PESO_BAIXO", "Predito")
    return one_per_key(log.filter(F.col("Predito").isNotNull()), "pred_id").select(
        "pred_id", "model_version", F.col("PESO_BAIXO").alias("label"), F.col("Predito").alias("score")
    )


def apply_threshold(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Hard class of each logged score: 1 strictly above the threshold."""
    s = scored_rows(spark, tables_dir)
    return s.select("pred_id", "model_version", "score", metrics.predicted("score", threshold).alias("predicted"))


APPLY_THRESHOLD_SQL = f"""
WITH {SCORED_ROWS_CTE}
SELECT pred_id, model_version, score, CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS predicted FROM scored
"""


def risk_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk band of each logged score."""
    return metrics.with_risk_band(scored_rows(spark, tables_dir)).select("pred_id", "band", "band_order")


_BAND_SQL = """CASE WHEN score < 0.3 THEN 'Baixo' WHEN score < 0.6 THEN 'Moderado'
  WHEN score < 0.8 THEN 'Alto' ELSE 'Muito Alto' END"""
_BAND_ORDER_SQL = "(CASE WHEN score < 0.3 THEN 1 WHEN score < 0.6 THEN 2 WHEN score < 0.8 THEN 3 ELSE 4 END)::INTEGER"

RISK_BANDS_SQL = f"""
WITH {SCORED_ROWS_CTE}
SELECT pred_id, {_BAND_SQL} AS band, {_BAND_ORDER_SQL} AS band_order FROM scored
"""


def confusion_matrix(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Counts of the four (actual, predicted) cells per model version."""
    counts = metrics.confusion_counts(scored_rows(spark, tables_dir), GROUP, threshold)
    return metrics.confusion_cells(counts, GROUP)


CONFUSION_MATRIX_SQL = f"""
WITH {SCORED_ROWS_CTE},
v AS (SELECT DISTINCT model_version FROM scored),
cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(actual, predicted))
SELECT v.model_version, cells.actual, cells.predicted,
  (SELECT count(*) FROM scored s WHERE s.model_version = v.model_version AND s.label = cells.actual
     AND (CASE WHEN s.score > 0.5 THEN 1 ELSE 0 END) = cells.predicted)::BIGINT AS rows
FROM v, cells
"""


def classification_report(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy and averages per version."""
    counts = metrics.confusion_counts(scored_rows(spark, tables_dir), GROUP, threshold)
    return metrics.classification_report(counts, GROUP)


CLASSIFICATION_REPORT_SQL = f"""
WITH {SCORED_ROWS_CTE},
c AS (
  SELECT model_version,
    count_if(label = 1 AND score > 0.5) AS tp, count_if(label = 0 AND score > 0.5) AS fp,
    count_if(label = 1 AND NOT score > 0.5) AS fn, count_if(label = 0 AND NOT score > 0.5) AS tn
  FROM scored GROUP BY model_version
),
m AS (
  SELECT *, tp + fp + fn + tn AS n,
    coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS p1, coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS r1,
    coalesce(tn::DOUBLE / nullif(tn + fn, 0), 0) AS p0, coalesce(tn::DOUBLE / nullif(tn + fp, 0), 0) AS r0
  FROM c
),
f AS (
  SELECT *, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1_1, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f1_0,
    tp + fn AS s1, tn + fp AS s0 FROM m
)
SELECT model_version, '0' AS row_label, p0 AS precision, r0 AS recall, f1_0 AS f1, s0::BIGINT AS support FROM f
UNION ALL SELECT model_version, '1', p1, r1, f1_1, s1::BIGINT FROM f
UNION ALL SELECT model_version, 'accuracy', NULL, NULL, coalesce((tp + tn)::DOUBLE / nullif(n, 0), 0), n::BIGINT FROM f
UNION ALL SELECT model_version, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n::BIGINT FROM f
UNION ALL SELECT model_version, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n,
  (f1_0 * s0 + f1_1 * s1) / n, n::BIGINT FROM f
"""


def optimize_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best-F1 threshold of 100 evenly spaced candidates per model version."""
    best = metrics.threshold_grid_best(scored_rows(spark, tables_dir), GROUP)
    return best.select("model_version", "best_index", "threshold", "f1", "precision", "recall")


OPTIMIZE_THRESHOLD_SQL = f"""
WITH {SCORED_ROWS_CTE},
r AS (SELECT model_version, min(score) AS lo, max(score) AS hi FROM scored GROUP BY model_version),
g AS (SELECT r.model_version, i::INTEGER AS best_index,
        CASE WHEN i = 99 THEN hi ELSE lo + i * (hi - lo) / 99.0::DOUBLE END AS threshold
      FROM r, range(100) t(i)),
c AS (SELECT g.model_version, g.best_index, g.threshold,
        count_if(s.label = 1 AND s.score > g.threshold) AS tp,
        count_if(s.label = 0 AND s.score > g.threshold) AS fp,
        count_if(s.label = 1 AND NOT s.score > g.threshold) AS fn
      FROM g JOIN scored s ON s.model_version = g.model_version
      GROUP BY g.model_version, g.best_index, g.threshold),
m AS (SELECT *, coalesce(2.0::DOUBLE * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
        coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS precision,
        coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS recall FROM c)
SELECT model_version, best_index, threshold, f1, precision, recall FROM m
QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY f1 DESC, best_index) = 1
"""


def brier_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean squared difference of score and label per model version."""
    return metrics.brier(scored_rows(spark, tables_dir), GROUP)


BRIER_SCORE_SQL = f"""
WITH {SCORED_ROWS_CTE}
SELECT model_version, count(*)::BIGINT AS rows, avg((score - label) * (score - label)) AS brier
FROM scored GROUP BY model_version
"""


def calibration_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score and positive share in ten uniform bins per model version."""
    return metrics.calibration_curve(scored_rows(spark, tables_dir), GROUP)


CALIBRATION_CURVE_SQL = f"""
WITH {SCORED_ROWS_CTE},
b AS (SELECT *, (SELECT count(*) FROM range(1, 10) e(i) WHERE i * 0.1::DOUBLE < score)::INTEGER AS bin FROM scored)
SELECT model_version, bin, avg(score) AS mean_score, avg(label::DOUBLE) AS fraction_positive, count(*)::BIGINT AS rows
FROM b GROUP BY model_version, bin
"""


def risk_band_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positives, total and hit percentage per risk band and model version."""
    return metrics.risk_band_report(scored_rows(spark, tables_dir), GROUP).select(
        "model_version", "band", "band_order", "positives", "total", "pct"
    )


RISK_BAND_REPORT_SQL = f"""
WITH {SCORED_ROWS_CTE},
a AS (SELECT model_version, {_BAND_SQL} AS band, {_BAND_ORDER_SQL} AS band_order,
        sum(label)::BIGINT AS positives, count(*)::BIGINT AS total
      FROM scored GROUP BY ALL)
SELECT *, 100.0::DOUBLE * (round_even(positives::DOUBLE / total * 1000.0::DOUBLE, 0) / 1000.0::DOUBLE) AS pct FROM a
"""


# ------------------------------------------------------------------ calibration


def calibrate_isotonic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-decreasing least-squares fit of label on score, at every distinct score."""
    hist = checkpoint(cal.score_histogram(scored_rows(spark, tables_dir), GROUP))
    return cal.apply_isotonic(hist, cal.fit_isotonic(hist, GROUP), GROUP).select(
        "model_version", "score", F.col("n").cast("bigint").alias("rows"), "calibrated")


def calibrate_venn_abers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Venn-Abers bounds p0 <= p1 and merged probability p1 / (1 - p0 + p1)."""
    hist = checkpoint(cal.score_histogram(scored_rows(spark, tables_dir), GROUP))
    return cal.venn_abers(hist, GROUP).select("model_version", "score", "p0", "p1", F.col("venn_abers").alias("probability"))


METHODS = ["raw", "isotonic", "platt", "venn_abers"]


def _value_by_method(hist: DataFrame) -> DataFrame:
    """Per model version, distinct score and method: ``value`` and the counts ``pos`` and ``n``."""
    fitted = cal.platt(checkpoint(cal.venn_abers(hist, GROUP)), GROUP).withColumn("raw", F.col("score"))
    fitted = cal.apply_isotonic(fitted, cal.fit_isotonic(hist, GROUP), GROUP, name="isotonic")
    return fitted.select("model_version", "pos", "n", F.inline(F.array(*[
        F.struct(F.lit(m).alias("method"), F.col(m).alias("value")) for m in METHODS])))


def compare_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brier score and class-1 metrics of raw and calibrated scores per version.

    The threshold is the raw scores' best-F1 threshold of that version. Both
    the threshold and every figure come from one per-score histogram of the
    log (written once), weighted by its counts.
    """
    hist = checkpoint(cal.score_histogram(scored_rows(spark, tables_dir), GROUP))
    counted = hist.withColumn("neg", F.col("n") - F.col("pos"))
    best = metrics.threshold_grid_best(counted, GROUP, pos_col="pos", neg_col="neg").select(
        "model_version", F.col("threshold").alias("t")
    )
    long = join_small(_value_by_method(hist), checkpoint(best), GROUP, "inner", cal.MAX_BROADCAST_ROWS)
    neg = F.col("n") - F.col("pos")
    v = F.col("value")
    hit = v > F.col("t")
    agg = long.groupBy("model_version", "method").agg(
        (F.sum(F.col("pos") * (v - 1) * (v - 1) + neg * v * v) / F.sum("n")).alias("brier"),
        F.sum(F.when(hit, F.col("pos")).otherwise(0.0)).alias("tp"),
        F.sum(F.when(hit, neg).otherwise(0.0)).alias("fp"),
        F.sum(F.when(~hit, F.col("pos")).otherwise(0.0)).alias("fn"),
    )
    return agg.select(
        "model_version", "method", "brier", *metrics.class_one_metrics(F.col("tp"), F.col("fp"), F.col("fn"))
    )


def _finite_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scored_rows(spark, tables_dir).filter(~F.isnan("score"))


def compare_reliability_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean value and positive share in ten bins of each method's own values.

    A value within 1e-9 of a bin's edge counts as on the edge, which belongs to the lower
    bin, so that rounding in a calibrator moves no row.
    """
    hist = checkpoint(cal.score_histogram(_finite_scores(spark, tables_dir), GROUP))
    edges = F.array(*[F.lit(i / 10) for i in range(1, 10)])
    binned = _value_by_method(hist).withColumn("bin", F.size(F.filter(edges, lambda e: F.col("value") > e + 1e-9)))
    return binned.groupBy("model_version", "method", "bin").agg(
        (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean_value"),
        (F.sum("pos") / F.sum("n")).alias("fraction_positive"),
        F.sum("n").cast("bigint").alias("rows"))


def _scores_of_file(spark: SparkSession, tables_dir: str, source_file: str) -> DataFrame:
    """Finite logged scores on the records of one yearly file."""
    log = read_table(spark, tables_dir, "prediction_log").select(
        "pred_id", "record_id", "model_version", F.col("PESO_BAIXO").alias("label"), F.col("Predito").alias("score"))
    records = birth_records(spark, tables_dir).filter(F.col("source_file") == source_file).select("record_id")
    return one_per_key(log.filter(F.col("score").isNotNull() & ~F.isnan("score")), "pred_id").join(records, "record_id", "left_semi")


def calibrate_new_scores(spark: SparkSession, tables_dir: str, fitted_on: str = "DNOPEN22.csv",
                         applied_to: str = "DNOPEN23.csv") -> DataFrame:
    """One year's logged scores, calibrated by the outcomes of another year.

    The calibrator is stored, so scores logged later are calibrated without a new fit; it
    is fitted anew when the tables it was fitted on change. Between two scores it was
    fitted on it follows the straight line.
    """
    version = table_version(spark, tables_dir, "prediction_log", "birth_records")
    path = work_dir(spark, tables_dir, "calibrator", fitted_on, version)
    if not path_exists(spark, f"{path}/_SUCCESS"):
        hist = checkpoint(cal.score_histogram(_scores_of_file(spark, tables_dir, fitted_on), GROUP))
        cal.fit_isotonic(hist, GROUP).write.mode("overwrite").parquet(path)
    new = _scores_of_file(spark, tables_dir, applied_to).select("pred_id", "model_version", "score")
    return cal.apply_isotonic(new, spark.read.parquet(path), GROUP)


# ------------------------------------------------------------------ audit


def audit_model_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed and expected share of low weight per model version and group of births.

    Groups are regions, states, mothers' age bands, races and schooling. Records are
    reduced to columns of fixed width before copies are dropped, and the scored rows to one
    row per combination of groups before they are reported attribute by attribute.
    """
    log = read_table(spark, tables_dir, "prediction_log").select(
        "pred_id", "record_id", "model_version", F.col("PESO_BAIXO").alias("label"), F.col("Predito").alias("score"))
    scored = checkpoint(one_per_key(log.filter(F.col("score").isNotNull() & ~F.isnan("score")), "pred_id"))
    births = one_per_key(birth_records(spark, tables_dir).select(
        "record_id", state_code("CODMUNNASC").try_cast("int").alias("uf"), "IDADEMAE", "RACACORMAE", "ESCMAE"), "record_id")

    def code(c: str) -> Column:
        return F.coalesce(nan_to_null(c).cast("bigint").cast("string"), F.lit(codes.UNKNOWN_BAND))

    uf = F.lpad(F.col("uf").cast("string"), 2, "0")
    groups = {"region": region_of_state(uf), "state": state_abbreviation(uf), "mother_age": age_band("IDADEMAE"),
              "race": code("RACACORMAE"), "schooling": code("ESCMAE")}
    best = metrics.threshold_grid_best(scored, GROUP).select("model_version", "threshold")
    rows = join_small(scored, checkpoint(best), GROUP, "inner", cal.MAX_BROADCAST_ROWS).join(births, "record_id", "left")
    error = F.col("score") - F.col("label")
    counted = rows.groupBy("model_version", *[c.alias(name) for name, c in groups.items()]).agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos"), F.sum("score").alias("expected"),
        F.sum(error * error).alias("error"), F.count_if((F.col("label") == 1) & (F.col("score") > F.col("threshold"))).alias("hits"))
    long = counted.select("model_version", "n", "pos", "expected", "error", "hits", F.inline(F.array(*[
        F.struct(F.lit(name).alias("attribute"), F.col(name).alias("grp")) for name in groups])))
    n = F.sum("n")
    return long.groupBy("model_version", "attribute", "grp").agg(
        n.alias("rows"), (F.sum("pos") / n).alias("observed"), (F.sum("expected") / n).alias("expected"),
        (F.sum("error") / n).alias("brier"), metrics.safe_ratio(F.sum("hits"), F.sum("pos")).alias("recall"))


def _code_sql(column: str) -> str:
    return f"CASE WHEN {column} IS NULL OR isnan({column}) THEN 'Unknown' ELSE trunc({column})::BIGINT::VARCHAR END"


AUDIT_MODEL_BY_GROUP_SQL = f"""
WITH {NORMALIZED_BIRTHS_CTE}, {SCORED_ROWS_CTE},
best AS ({OPTIMIZE_THRESHOLD_SQL}),
records AS (SELECT DISTINCT pred_id, record_id FROM prediction_log),
r AS (
  SELECT s.model_version, s.label, s.score, best.threshold,
    coalesce(b.REGIAO, 'NA') AS region, coalesce(b.ESTADO, 'NA') AS state,
    CASE WHEN b.IDADEMAE IS NULL OR isnan(b.IDADEMAE) THEN 'Unknown' WHEN b.IDADEMAE <= 16 THEN 'Idade_Menor16'
      WHEN b.IDADEMAE <= 25 THEN 'Idade_16_25' WHEN b.IDADEMAE <= 35 THEN 'Idade_25_35'
      WHEN b.IDADEMAE <= 45 THEN 'Idade_35_45' ELSE 'Idade_maior45' END AS mother_age,
    {_code_sql("b.RACACORMAE")} AS race, {_code_sql("b.ESCMAE")} AS schooling
  FROM scored s JOIN best USING (model_version) JOIN records USING (pred_id) LEFT JOIN births b USING (record_id)
  WHERE NOT isnan(s.score)
),
long AS (UNPIVOT r ON region, state, mother_age, race, schooling INTO NAME attribute VALUE grp)
SELECT model_version, attribute, grp, count(*)::BIGINT AS rows, avg(label::DOUBLE) AS observed, avg(score) AS expected,
  avg((score - label) * (score - label)) AS brier,
  coalesce(count_if(label = 1 AND score > threshold)::DOUBLE / nullif(sum(label), 0), 0) AS recall
FROM long GROUP BY ALL
"""
