"""Evaluation of scored rows: thresholds, confusion counts, reports, bands.

A scored table has a 0/1 ``label`` and a ``score`` in [0, 1], plus any grouping
columns (model version, strategy, method). Every metric is an additive
aggregate grouped by those columns, so each is one pass with partial
aggregation; nothing is collected per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natalis.functions.registry import risk_band, risk_band_order, round_half_even
from natalis.operators.joins import join_small
from natalis.sources.tables import checkpoint


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0 (0/0 is 0)."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def predicted(score: Column | str, threshold: float | Column) -> Column:
    """Hard class: 1 when the score is strictly above the threshold."""
    s = F.col(score) if isinstance(score, str) else score
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.when(s > t, F.lit(1)).otherwise(F.lit(0))


def confusion_counts(scored: DataFrame, group_cols, threshold: float | Column | str = 0.5,
                     score_col: str = "score", label_col: str = "label") -> DataFrame:
    """tp, fp, fn, tn per group at a threshold (a number or a column)."""
    t = F.col(threshold) if isinstance(threshold, str) else threshold
    p = predicted(score_col, t)
    y = F.col(label_col)
    return scored.groupBy(*group_cols).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )


def class_one_metrics(tp: Column, fp: Column, fn: Column) -> list[Column]:
    precision = safe_ratio(tp, tp + fp)
    recall = safe_ratio(tp, tp + fn)
    f1 = safe_ratio(2 * tp, 2 * tp + fp + fn)
    return [precision.alias("precision"), recall.alias("recall"), f1.alias("f1")]


def confusion_cells(counts: DataFrame, group_cols) -> DataFrame:
    """The four (actual, predicted) cells per group, zero cells included."""
    cells = F.array(
        F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("rows")),
        F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("rows")),
        F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("rows")),
        F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("rows")),
    )
    return counts.select(*group_cols, F.inline(cells))


def classification_report(counts: DataFrame, group_cols) -> DataFrame:
    """Per-class precision, recall, F1 and support; accuracy; macro and weighted means.

    Any 0/0 is 0. The accuracy row carries the share correct in ``f1`` and null
    precision and recall.
    """
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    p1, r1 = safe_ratio(tp, tp + fp), safe_ratio(tp, tp + fn)
    f1_1 = safe_ratio(2 * p1 * r1, p1 + r1)
    p0, r0 = safe_ratio(tn, tn + fn), safe_ratio(tn, tn + fp)
    f1_0 = safe_ratio(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    acc = safe_ratio(tp + tn, n)

    def wmean(a, b):
        return safe_ratio(a * s0 + b * s1, n)

    def row(label, p, r, f, s):
        return F.struct(
            F.lit(label).alias("row_label"), p.cast("double").alias("precision"),
            r.cast("double").alias("recall"), f.cast("double").alias("f1"), s.cast("bigint").alias("support"),
        )

    rows = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", F.lit(None), F.lit(None), acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted avg", wmean(p0, p1), wmean(r0, r1), wmean(f1_0, f1_1), n),
    )
    return counts.select(*group_cols, F.inline(rows))


def grid_threshold(i: Column, lo: Column, hi: Column, n_thresholds: int) -> Column:
    """Threshold ``i`` of ``n`` evenly spaced from lo to hi: lo + i x (hi - lo) / (n - 1),
    and exactly hi for the last."""
    last = n_thresholds - 1
    return F.when(i == last, hi).otherwise(lo + i * (hi - lo) / F.lit(float(last)))


def thresholds_below(score: Column, lo: Column, hi: Column, n_thresholds: int) -> Column:
    """How many of the ``n`` grid thresholds lie strictly below ``score``.

    The grid is non-decreasing, so the count is the first index whose
    threshold is not below the score. It is estimated from the score's position
    in the range and corrected by one step either way against the exact
    threshold values, so no per-row array is built.
    """
    last = n_thresholds - 1
    position = (score - lo) * F.lit(float(last)) / (hi - lo)
    c = F.ceil(F.greatest(F.lit(0.0), F.least(F.lit(float(n_thresholds)), position))).cast("int")
    step_down = F.when((c > 0) & (grid_threshold(c - 1, lo, hi, n_thresholds) >= score), F.lit(-1)).otherwise(F.lit(0))
    step_up = F.when((c < n_thresholds) & (grid_threshold(c, lo, hi, n_thresholds) < score), F.lit(1)).otherwise(F.lit(0))
    exact = c + step_down + step_up
    flat = F.when(score > lo, F.lit(n_thresholds)).otherwise(F.lit(0))
    return F.when(hi == lo, flat).otherwise(exact)


def threshold_grid_best(scored: DataFrame, group_cols, n_thresholds: int = 100,
                        score_col: str = "score", label_col: str = "label",
                        pos_col: str | None = None, neg_col: str | None = None) -> DataFrame:
    """Best-F1 threshold among ``n`` evenly spaced values from the lowest to the
    highest score (both included); the smallest index wins ties.

    Two passes instead of one per threshold: the score range per group, then a
    histogram of how many thresholds lie strictly below each score. A row is
    predicted positive at threshold ``i`` exactly when more than ``i`` thresholds
    lie below its score, so suffix sums of the histogram give every threshold's
    counts. The histogram has at most ``n + 1`` cells per group.

    Rows may also be pre-aggregated counts: with ``pos_col`` and ``neg_col``
    each row stands for that many positive and negative scored rows.
    """
    if not group_cols:
        best = threshold_grid_best(scored.withColumn("_all", F.lit(0)), ["_all"], n_thresholds, score_col, label_col,
                                   pos_col, neg_col)
        return best.drop("_all")
    last = n_thresholds - 1
    rng = scored.groupBy(*group_cols).agg(F.min(score_col).alias("_lo"), F.max(score_col).alias("_hi"))

    def grid(lo: Column, hi: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.lit(last)),
            lambda i: F.when(i == last, hi).otherwise(lo + i * (hi - lo) / F.lit(float(last))),
        )

    # One row per group; broadcast while small, so no group's rows meet in one task.
    with_grid = join_small(scored, checkpoint(rng), list(group_cols), "inner", 100_000)
    below = thresholds_below(F.col(score_col), F.col("_lo"), F.col("_hi"), n_thresholds)
    hist = (
        with_grid.withColumn("_b", below)
        .groupBy(*group_cols, "_lo", "_hi", "_b")
        .agg(*(
            [F.sum(pos_col).cast("bigint").alias("_pos"), F.sum(neg_col).cast("bigint").alias("_neg")] if pos_col
            else [F.count_if(F.col(label_col) == 1).alias("_pos"), F.count_if(F.col(label_col) == 0).alias("_neg")]
        ))
    )
    cells = hist.groupBy(*group_cols, "_lo", "_hi").agg(
        F.collect_list(F.struct("_b", "_pos", "_neg")).alias("_cells"),
        F.sum("_pos").alias("_P"),
    )
    per_t = cells.select(
        *group_cols, "_lo", "_hi", "_cells", "_P",
        F.posexplode(grid(F.col("_lo"), F.col("_hi"))).alias("best_index", "threshold"),
    )

    def above(field: str) -> Column:
        return F.aggregate(
            F.filter(F.col("_cells"), lambda c: c["_b"] > F.col("best_index")),
            F.lit(0).cast("bigint"),
            lambda acc, c: acc + c[field],
        )

    tp, fp = above("_pos"), above("_neg")
    per_t = per_t.withColumn("tp", tp).withColumn("fp", fp).withColumn("fn", F.col("_P") - F.col("tp"))
    scored_t = per_t.select(
        *group_cols, F.col("best_index").cast("int").alias("best_index"), "threshold", "tp", "fp", "fn",
        *class_one_metrics(F.col("tp"), F.col("fp"), F.col("fn")),
    )
    w = Window.partitionBy(*group_cols).orderBy(F.col("f1").desc(), F.col("best_index").asc())
    return scored_t.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def brier(scored: DataFrame, group_cols, score_col: str = "score", label_col: str = "label") -> DataFrame:
    d = F.col(score_col) - F.col(label_col)
    return scored.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("rows"), F.avg(d * d).alias("brier"))


def calibration_bins(score: Column, n_bins: int = 10) -> Column:
    """Right-closed uniform bin: the number of inner edges ``i / n`` strictly below."""
    edges = [i * (1.0 / n_bins) if n_bins != 10 else i * 0.1 for i in range(1, n_bins)]
    return F.size(F.filter(F.array(*[F.lit(e) for e in edges]), lambda e: e < score))


def calibration_curve(scored: DataFrame, group_cols, n_bins: int = 10,
                      score_col: str = "score", label_col: str = "label") -> DataFrame:
    """Mean score and positive share per non-empty uniform score bin."""
    return (
        scored.withColumn("bin", calibration_bins(F.col(score_col), n_bins).cast("int"))
        .groupBy(*group_cols, "bin")
        .agg(
            F.avg(score_col).alias("mean_score"),
            F.avg(F.col(label_col).cast("double")).alias("fraction_positive"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def with_risk_band(scored: DataFrame, score_col: str = "score") -> DataFrame:
    return scored.withColumn("band", risk_band(score_col)).withColumn("band_order", risk_band_order(score_col))


def risk_band_report(scored: DataFrame, group_cols, score_col: str = "score", label_col: str = "label") -> DataFrame:
    """Positives, total and hit percentage per non-empty risk band.

    pct = 100 x (positives / total rounded to 3 decimals, ties to even).
    """
    agg = (
        with_risk_band(scored.filter(F.col(score_col).isNotNull()), score_col)
        .groupBy(*group_cols, "band", "band_order")
        .agg(F.sum(F.col(label_col)).cast("bigint").alias("positives"), F.count(F.lit(1)).alias("total"))
    )
    share = F.col("positives").cast("double") / F.col("total")
    return agg.withColumn("pct", F.lit(100.0) * round_half_even(share, 3))
