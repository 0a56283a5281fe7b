from natalis.plans import modeling as M
from natalis.plans import scores as S
from natalis.plans import training_data as T


def test_compare_models_laws(spark, tables):
    df = M.compare_models(spark, tables).toPandas()
    assert set(df.model) == {"boosted_trees", "boosted_trees_deep", "naive_bayes", "random_forest"}
    totals = df.tp + df.fp + df.fn + df.tn
    assert totals.nunique() == 1 and (df.tp + df.fn).nunique() == 1
    n = T.train_validation_split(spark, tables).filter("is_validation").count()
    assert totals.iloc[0] == n


def test_compare_balancing_laws(spark, tables):
    df = M.compare_balancing(spark, tables).toPandas()
    assert set(df.strategy) == {"none", "undersample", "oversample", "class_weights"}
    assert (df.tp + df.fp + df.fn + df.tn).nunique() == 1
    assert (df.tp + df.fn).nunique() == 1
    assert (df.f1 - 2 * df.tp / (2 * df.tp + df.fp + df.fn)).abs().max() < 1e-12


def test_calibrate_platt_laws(spark, tables):
    df = M.calibrate_platt(spark, tables).toPandas()
    assert df.calibrated.between(0, 1, inclusive="neither").all()
    p = df.PESO_BAIXO.mean()
    assert ((df.calibrated - df.PESO_BAIXO) ** 2).mean() < p * (1 - p)
    train_p = T.class_balance(spark, tables).toPandas().set_index("PESO_BAIXO").loc[1, "share"]
    assert abs(df.calibrated.mean() - train_p) <= 0.02


def test_logged_score_calibration_laws(spark, tables):
    iso = S.calibrate_isotonic(spark, tables).toPandas().sort_values(["model_version", "score"])
    for _, g in iso.groupby("model_version"):
        assert (g.calibrated.diff().dropna() >= -1e-12).all()
        assert g.calibrated.between(0, 1).all()
    va = S.calibrate_venn_abers(spark, tables).toPandas().sort_values(["model_version", "score"])
    assert (va.p0 <= va.p1 + 1e-12).all() and va.p0.between(0, 1).all() and va.p1.between(0, 1).all()
    for _, g in va.groupby("model_version"):
        assert (g.p0.diff().dropna() >= -1e-12).all() and (g.p1.diff().dropna() >= -1e-12).all()
    cmp = S.compare_calibration(spark, tables).toPandas()
    assert set(cmp.method) == {"raw", "isotonic", "platt", "venn_abers"}
    brier = S.brier_score(spark, tables).toPandas().set_index("model_version")
    raw = cmp[cmp.method == "raw"].set_index("model_version")
    assert ((raw.brier - brier.brier.reindex(raw.index)).abs() < 1e-9).all()
    best = S.optimize_threshold(spark, tables).toPandas().set_index("model_version")
    assert ((raw.f1 - best.f1.reindex(raw.index)).abs() < 1e-12).all()
    assert ((raw.recall - best.recall.reindex(raw.index)).abs() < 1e-12).all()
