"""Calibration in several score ranges, compared with the plain definitions."""

import random

import numpy as np
import pytest

from natalis.operators import calibration as cal
from natalis.plans import scores as S


def isotonic_at(cells, i):
    """The greatest over j <= i of the smallest over k >= i of the mean of cells j..k."""
    mean = lambda j, k: sum(c[1] for c in cells[j:k + 1]) / sum(c[2] for c in cells[j:k + 1])
    return max(min(mean(j, k) for k in range(i, len(cells))) for j in range(i + 1))


@pytest.fixture(scope="module")
def history(spark):
    rng = random.Random(3)
    rows = []
    for model, size in (("a", 90), ("b", 7), ("c", 1)):
        for _ in range(size):
            score = round(rng.random() ** 2, 2)
            rows.append((model, score, int(rng.random() < score)))
    return rows, spark.createDataFrame(rows, "model string, score double, label int")


def cells_of(rows, model):
    found = {}
    for m, s, y in rows:
        if m == model:
            pos, n = found.get(s, (0, 0))
            found[s] = (pos + y, n + 1)
    return [(s, *found[s]) for s in sorted(found)]


@pytest.mark.parametrize("range_scores, fan", [(5, 16), (5, 2), (3, 3), (4_000, 16)])
def test_fits_match_their_definitions(history, range_scores, fan, monkeypatch):
    monkeypatch.setattr(cal, "RANGE_SCORES", range_scores)
    monkeypatch.setattr(cal, "FAN", fan)
    rows, scored = history
    hist = cal.score_histogram(scored, ["model"])
    isotonic = {(r.model, r.score): r.calibrated for r in cal.apply_isotonic(hist, cal.fit_isotonic(hist, ["model"]), ["model"]).collect()}
    bounds = {(r.model, r.score): (r.p0, r.p1) for r in cal.venn_abers(hist, ["model"]).collect()}
    for model in "abc":
        cells = cells_of(rows, model)
        for i, (s, pos, n) in enumerate(cells):
            assert isotonic[model, s] == pytest.approx(isotonic_at(cells, i))
            for label in (0, 1):
                more = cells[:i] + [(s, pos + label, n + 1)] + cells[i + 1:]
                assert bounds[model, s][label] == pytest.approx(isotonic_at(more, i))
    assert len(isotonic) == len(bounds) == sum(len(cells_of(rows, m)) for m in "abc")


def test_new_scores_follow_the_line_between_fitted_ones(spark):
    hist = spark.createDataFrame([("m", 0.2, 1.0, 4.0), ("m", 0.4, 3.0, 4.0)], "model string, score double, pos double, n double")
    new = spark.createDataFrame([("m", 0.0), ("m", 0.2), ("m", 0.3), ("m", 0.4), ("m", 1.0), ("other", 0.3)], "model string, score double")
    got = cal.apply_isotonic(new, cal.fit_isotonic(hist, ["model"]), ["model"]).orderBy("model", "score").collect()
    assert [r.calibrated for r in got[:5]] == pytest.approx([0.25, 0.25, 0.5, 0.75, 0.75])
    assert got[5].calibrated is None


def test_sigmoid_minimises_the_cross_entropy(history):
    """At the minimum the errors, and the errors times the scores, add up to zero."""
    rows, scored = history
    got = {(r.model, r.score): r.platt for r in cal.platt(cal.score_histogram(scored, ["model"]), ["model"]).collect()}
    for model in "abc":
        s = np.array([s for m, s, _ in rows if m == model])
        y = np.array([y for m, _, y in rows if m == model])
        t = np.where(y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
        error = t - np.array([got[model, x] for x in s])
        assert abs(error.sum()) < 1e-9 and abs((error * s).sum()) < 1e-9


def test_reliability_curves_count_every_row(spark, tables):
    curves = S.compare_reliability_curves(spark, tables).toPandas()
    totals = curves.groupby(["model_version", "method"])["rows"].sum().unstack()
    assert (totals.nunique(axis=1) == 1).all() and set(totals.columns) == set(S.METHODS)
    isotonic = curves[curves.method == "isotonic"]
    assert np.allclose(isotonic.mean_value, isotonic.fraction_positive)


def test_new_scores_rise_with_the_score_and_reuse_the_calibrator(spark, tables, monkeypatch):
    first = S.calibrate_new_scores(spark, tables).toPandas().sort_values(["model_version", "score"])
    assert len(first) and first.pred_id.is_unique and first.calibrated.between(0, 1).all()
    assert first.groupby("model_version").calibrated.apply(lambda c: c.is_monotonic_increasing).all()

    def refuse(*_):
        raise AssertionError("fitted again")

    monkeypatch.setattr(cal, "fit_isotonic", refuse)
    assert S.calibrate_new_scores(spark, tables).count() == len(first)
