import numpy as np
import pandas as pd
import pytest

from natalis.operators.features import SortedCategoryIndexer
from natalis.plans import modeling as M
from natalis.plans import training_data as T


@pytest.fixture(scope="module")
def report(spark, tables):
    return M.train_risk_model(spark, tables).toPandas().iloc[0]


def test_train_risk_model_laws(spark, tables, report):
    n = report.rows_train + report.rows_validation
    assert report.rows_validation == -(-n // 5)
    assert 0 <= report.threshold <= 1
    assert 0 <= report.f1 <= 1
    balance = T.class_balance(spark, tables).toPandas().set_index("PESO_BAIXO")
    p = balance.loc[1, "share"]
    assert report.brier < p * (1 - p)


def test_tuned_threshold_beats_half(spark, tables, report):
    valid = M.train_boosted_trees(spark, tables).toPandas()
    pred = valid.score > 0.5
    tp = int((pred & (valid.PESO_BAIXO == 1)).sum())
    fp = int((pred & (valid.PESO_BAIXO == 0)).sum())
    fn = int((~pred & (valid.PESO_BAIXO == 1)).sum())
    f1_half = 2 * tp / (2 * tp + fp + fn) if tp else 0.0
    assert report.f1 >= f1_half
    assert valid.score.min() <= report.threshold <= valid.score.max()


def test_predict_and_score(spark, tables, report):
    pred = M.predict_probability(spark, tables).toPandas()
    assert pred.record_id.is_unique
    assert pred.score.between(0, 1).all()
    assert ((pred.score > report.threshold).astype(int) == pred.predicted).all()
    sheets = M.score_patient_sheets(spark, tables).toPandas()
    raw = T.patient_sheet_rows(spark, tables).toPandas()
    assert len(sheets) == len(raw)
    assert sheets.probability.between(0, 1).all()
    bands = pd.cut(sheets.probability, [-1, 0.3, 0.6, 0.8, 2], right=False, labels=[1, 2, 3, 4]).astype(int)
    assert (bands == sheets.band_order).all()
    merged = sheets.merge(raw, on=["sheet_id", "row_no"])
    assert (merged.NOME_PACIENTE_x.fillna("\0") == merged.NOME_PACIENTE_y.fillna("\0")).all()
    twins = merged[merged.GRAVIDEZ == 2].probability.mean()
    singles = merged[merged.GRAVIDEZ == 1].probability.mean()
    assert twins > singles


def test_out_of_time(spark, tables, report):
    cells = M.out_of_time_evaluation(spark, tables).toPandas()
    assert len(cells) == 4
    n = M.out_of_time_rows(spark, tables).count()
    assert cells.rows.sum() == n
    tp = cells[(cells.actual == 1) & (cells.predicted == 1)].rows.iloc[0]
    fn = cells[(cells.actual == 1) & (cells.predicted == 0)].rows.iloc[0]
    assert np.isclose(cells.recall.iloc[0], tp / (tp + fn) if tp + fn else 0)
    bands = M.out_of_time_risk_bands(spark, tables).toPandas()
    assert bands.total.sum() == n


def test_model_round_trip(spark, tables):
    df = M.model_round_trip(spark, tables).toPandas()
    assert (df.score_before == df.score_after).all()
    assert df.score_after.between(0, 1).all()
    assert df.threshold.nunique() == 1


def test_naive_bayes_matches_formula(spark, tables):
    from pyspark.ml.functions import vector_to_array

    rows = T.train_rows(spark, tables)
    prep = T.feat.feature_pipeline().fit(rows)
    X = np.array(prep.transform(rows).select(vector_to_array("features").alias("f")).toPandas().f.tolist())
    y = np.array(rows.select("PESO_BAIXO").toPandas().PESO_BAIXO)
    got = M.train_naive_bayes(spark, tables).toPandas().sort_values(["sheet_id", "row_no"])
    S = np.array(prep.transform(T.patient_sheet_rows(spark, tables)).orderBy("sheet_id", "row_no")
                 .select(vector_to_array("features").alias("f")).toPandas().f.tolist())
    logp = []
    for c in (0, 1):
        Xc = X[y == c]
        theta = (Xc.sum(axis=0) + 1) / (Xc.sum() + X.shape[1])
        logp.append(np.log(len(Xc) / len(X)) + S @ np.log(theta))
    want = 1 / (1 + np.exp(logp[0] - logp[1]))
    assert np.allclose(got.score.to_numpy(), want, atol=1e-9)


def test_tree_candidates_beat_constant(spark, tables):
    for job in (M.train_boosted_trees, M.train_boosted_trees_deep, M.train_random_forest):
        df = job(spark, tables).toPandas()
        p = df.PESO_BAIXO.mean()
        assert ((df.score - df.PESO_BAIXO) ** 2).mean() < p * (1 - p)
        assert df[df.PESO_BAIXO == 1].score.mean() > df[df.PESO_BAIXO == 0].score.mean()


def test_score_three_named_rows(spark, tables, report):
    # Made-up patients for the test: one birth, a row with every feature
    # missing, and the first row again with twins.
    model, _ = M.saved_model(spark, tables)
    cols = ["IDADEMAE", "IDADEPAI", "ESTCIVMAE", "ESCMAE", "QTDFILVIVO", "QTDFILMORT", "QTDPARTNOR",
            "QTDPARTCES", "QTDGESTANT", "GRAVIDEZ", "RACACORMAE"]
    rows = [
        (1, 1, "Helena", 33.0, 37.0, 2.0, 4.0, 1.0, 0.0, 1.0, 0.0, 1.0, 1.0, 1.0),
        (1, 2, "Sem dados", *([None] * 11)),
        (1, 3, "Gemeos", 33.0, 37.0, 2.0, 4.0, 1.0, 0.0, 1.0, 0.0, 1.0, 2.0, 1.0),
    ]
    schema = "sheet_id bigint, row_no int, NOME_PACIENTE string, " + ", ".join(f"{c} double" for c in cols)
    out = M.score_sheets(model, spark.createDataFrame(rows, schema)).orderBy("row_no").collect()
    assert [r.NOME_PACIENTE for r in out] == ["Helena", "Sem dados", "Gemeos"]
    assert all(r.band is not None and 0 <= r.probability <= 1 for r in out)
    assert out[2].probability > out[0].probability


def test_tuning_keeps_the_best_setting(spark, tables):
    settings = ((10, 4, 0.1), (30, 31, 0.1), (30, 8, 0.3))
    df = M.tune_risk_model(spark, tables, settings).toPandas()
    assert set(zip(df.rounds, df.max_leaves, df.learning_rate)) == set(settings)
    assert (df.tp + df.fn).nunique() == (df.tp + df.fp + df.fn + df.tn).nunique() == 1
    assert np.allclose(df.f1, 2 * df.tp / (2 * df.tp + df.fp + df.fn))
    best = df.sort_values(["f1", "brier"], ascending=[False, True]).iloc[0]
    assert best.chosen and df.chosen.sum() == 1
    path = M.work_dir(spark, tables, "tuned_risk_model", M.table_version(spark, tables, "birth_records"))
    model, threshold = M.models.load_model(spark, path)
    valid = M.models.score(model, M.split_training_rows(spark, tables).filter("is_validation")).toPandas()
    assert threshold == best.threshold and ((valid.score > threshold) & (valid.PESO_BAIXO == 1)).sum() == best.tp


def test_a_category_is_searched_once_per_row(spark, capsys):
    df = spark.createDataFrame([(3.0,), (1.0,), (7.0,), (None,)], "c double")
    model = SortedCategoryIndexer(inputCols=["c"], outputCols=["slot"]).fit(df.filter("c < 5"))
    found = model.transform(df)
    assert [tuple(r) for r in found.select("slot", "slot_idx").collect()] == [(1, 1.0), (0, 0.0), (None, 2.0), (None, 2.0)]
    capsys.readouterr()
    found.select("slot_idx").explain()
    assert capsys.readouterr().out.count("array_position(") == 1
