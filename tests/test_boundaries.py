"""Boundary cases worked out by hand, on small rows built here (odd rows included)."""

import math
import os

import pytest
from pyspark.sql import functions as F

from natalis.functions import registry as R
from natalis.operators import calibration as cal
from natalis.operators import metrics
from natalis.operators import prevalence as prev
from natalis.operators import sampling
from natalis.operators.features import feature_pipeline, fitted_categories
from natalis.sources import csv_files, geo
from natalis.sources.registry import field


def test_packed_dates(spark):
    df = spark.createDataFrame(
        [("1012020",), ("31122023",), ("31022020",), ("010120201",), (None,), (" 1012020",), ("2902021",), ("0001x020",)],
        "d string",
    )
    got = [r[0] for r in df.select(R.parse_packed_date("d")).collect()]
    assert [str(g) if g else None for g in got] == ["2020-01-01", "2023-12-31", None, None, None, None, None, None]


def test_state_lookups(spark):
    df = spark.createDataFrame([("355030",), ("990000",), (None,), ("3",), ("3550301",)], "c string")
    uf = R.state_code("c")
    got = [tuple(r) for r in df.select(uf, R.region_of_state(uf), R.state_abbreviation(uf), R.state_name(uf)).collect()]
    assert got[0] == ("35", "Sudeste", "SP", "São Paulo")
    assert got[1] == ("99", "NA", "NA", "NA")
    assert got[2] == (None, "NA", "NA", "NA")
    assert got[3][1:] == ("NA", "NA", "NA")
    assert got[4] == ("35", "Sudeste", "SP", "São Paulo")


def test_weight_rules(spark):
    df = spark.createDataFrame([(None,), (0.0,), (2499.0,), (2500.0,), (2501.0,), (float("nan"),)], "w double")
    rows = df.select(R.valid_weight("w"), R.low_weight_flag("w"), R.low_weight_flag("w", inclusive=True)).collect()
    assert [r[0] for r in rows] == [False, False, True, True, True, False]
    assert [r[1] for r in rows] == [0, 1, 1, 0, 0, 0]
    assert [r[2] for r in rows] == [0, 1, 1, 1, 0, 0]
    births = df.withColumn("ANO", F.lit(2020)).withColumnRenamed("w", "PESO").filter(~F.isnan("PESO") | F.col("PESO").isNull())
    rate = prev.yearly_rates(births, "ANO").first()
    assert rate.births == 5 and rate.AVG_BAIXO_PESO == "60.00"


def test_cap_and_bands(spark):
    df = spark.createDataFrame([(None,), (0.0,), (10.0,), (11.0,), (99.0,)], "c double")
    assert [r[0] for r in df.select(R.cap_count("c")).collect()] == [None, 0.0, 10.0, 10.0, 10.0]
    ages = spark.createDataFrame([(16.0,), (17.0,), (25.0,), (35.0,), (45.0,), (46.0,), (None,), (float("nan"),)], "a double")
    assert [r[0] for r in ages.select(R.age_band("a")).collect()] == [
        "Idade_Menor16", "Idade_16_25", "Idade_16_25", "Idade_25_35", "Idade_35_45", "Idade_maior45", "Unknown", "Unknown",
    ]
    scores = spark.createDataFrame([(0.29,), (0.3,), (0.6,), (0.8,), (None,)], "s double")
    got = [tuple(r) for r in scores.select(R.risk_band("s"), R.risk_band_order("s")).collect()]
    assert got == [("Baixo", 1), ("Moderado", 2), ("Alto", 3), ("Muito Alto", 4), (None, None)]


def test_rounding(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (2.5,), (0.0,)], "v double")
    got = [tuple(r) for r in df.select(R.round_half_even("v", 2), R.two_decimals_text("v")).collect()]
    assert got[0] == (0.12, "0.12") and got[1][0] == 1.01 and got[2] == (2.5, "2.50") and got[3] == (0.0, "0.00")


def test_series_extremes_tie_goes_to_latest(spark):
    df = spark.createDataFrame([(2021, 8.5), (2022, 8.5), (2023, 10.0)], "ANO int, value double")
    got = {r.kind: (r.ANO, r.value) for r in prev.series_extremes(df).collect()}
    assert got == {"lowest": (2022, 8.5), "highest": (2023, 10.0)}


def test_rate_classes(spark):
    df = spark.createDataFrame([(2020, "A", 1.0), (2020, "B", 4.0), (2020, "C", 7.0), (2021, "A", 5.0), (2021, "B", 5.0)],
                               "ANO int, ESTADO string, rate double")
    got = {(r.ANO, r.ESTADO): r.rate_class for r in prev.rate_classes(df, "ANO", "rate").collect()}
    assert got == {(2020, "A"): 1, (2020, "B"): 4, (2020, "C"): 6, (2021, "A"): 1, (2021, "B"): 1}


EIGHT = [(0.1, 0), (0.2, 0), (0.3, 1), (0.4, 0), (0.6, 1), (0.7, 0), (0.8, 1), (0.9, 1)]


@pytest.fixture
def eight(spark):
    return spark.createDataFrame([("m", s, y) for s, y in EIGHT], "model_version string, score double, label int")


def test_eight_row_metrics(eight):
    counts = metrics.confusion_counts(eight, ["model_version"], 0.5).first()
    assert (counts.tn, counts.fp, counts.fn, counts.tp) == (3, 1, 1, 3)
    report = {r.row_label: r for r in metrics.classification_report(
        metrics.confusion_counts(eight, ["model_version"], 0.5), ["model_version"]).collect()}
    assert report["1"].precision == report["1"].recall == report["1"].f1 == 0.75
    assert report["accuracy"].f1 == 0.75 and report["accuracy"].precision is None
    best = metrics.threshold_grid_best(eight, ["model_version"]).first()
    assert best.best_index == 13 and math.isclose(best.threshold, 0.205051, abs_tol=1e-6) and math.isclose(best.f1, 0.8)
    assert math.isclose(metrics.brier(eight, ["model_version"]).first().brier, 0.175)
    bins = sorted(r.bin for r in metrics.calibration_curve(eight, ["model_version"]).collect())
    assert bins == [0, 1, 2, 3, 5, 6, 7, 8]
    bands = {r.band: (r.positives, r.total) for r in metrics.risk_band_report(eight, ["model_version"]).collect()}
    assert bands == {"Baixo": (0, 2), "Moderado": (1, 2), "Alto": (1, 2), "Muito Alto": (2, 2)}


def test_eight_row_calibration(eight):
    hist = cal.score_histogram(eight, ["model_version"])
    lines = cal.fit_isotonic(hist, ["model_version"])
    isotonic = {r.score: r.calibrated for r in cal.apply_isotonic(hist, lines, ["model_version"]).collect()}
    assert [isotonic[s] for s, _ in EIGHT] == [0, 0, 0.5, 0.5, 0.5, 0.5, 1, 1]
    for r in cal.venn_abers(hist, ["model_version"]).collect():
        assert r.p0 <= isotonic[r.score] <= r.p1


def test_thresholds_below_matches_brute_force(spark):
    import random

    rng = random.Random(1)
    rows = []
    for _ in range(60):
        lo = rng.choice([0.0, rng.random() * 0.3, 0.000123])
        hi = lo + rng.choice([rng.random(), 1e-9, 0.0, 0.99])
        scores = [lo, hi] + [lo + (hi - lo) * k / 99 for k in range(100)] + [rng.uniform(lo, hi) for _ in range(20)]
        rows += [(lo, hi, float(s)) for s in scores]
    df = spark.createDataFrame(rows, "lo double, hi double, s double")
    got = df.select("lo", "hi", "s", metrics.thresholds_below(F.col("s"), F.col("lo"), F.col("hi"), 100).alias("b"))
    for r in got.collect():
        grid = [r.hi if i == 99 else r.lo + i * (r.hi - r.lo) / 99.0 for i in range(100)]
        assert r.b == sum(1 for t in grid if t < r.s)


def test_threshold_grid_with_equal_scores(spark):
    df = spark.createDataFrame([("m", 0.4, 1), ("m", 0.4, 0)], "model_version string, score double, label int")
    best = metrics.threshold_grid_best(df, ["model_version"]).first()
    assert best.best_index == 0 and best.f1 == 0.0


def test_sampling_small(spark):
    df = spark.createDataFrame([(i, 1 if i >= 8 else 0) for i in range(10)], "record_id bigint, y int")
    under = sampling.undersample(df, "record_id", "y", 3).toPandas()
    assert sorted(under.y.value_counts().tolist()) == [2, 2]
    over = sampling.oversample(df, "record_id", "y", 3).toPandas()
    assert over.y.value_counts().to_dict() == {0: 8, 1: 8}
    weights = {r.y: r.weight for r in sampling.balanced_weights(df, "y").collect()}
    assert weights == {0: 0.625, 1: 2.5}
    split = sampling.train_validation_split(df, "record_id", 0.2, 5).toPandas()
    assert split.is_validation.sum() == 2


def test_mode_and_one_hot(spark):
    cols = ["IDADEMAE", "IDADEPAI", "ESTCIVMAE", "ESCMAE", "QTDFILVIVO", "QTDFILMORT", "QTDPARTNOR", "QTDPARTCES",
            "QTDGESTANT", "GRAVIDEZ", "RACACORMAE"]
    train_rows = [(3.0,), (3.0,), (1.0,), (1.0,), (2.0,), (None,)]
    train = spark.createDataFrame([tuple([20.0, 30.0] + [v[0]] * 9) for v in train_rows], ", ".join(f"{c} double" for c in cols))
    model = feature_pipeline().fit(train)
    assert fitted_categories(model)[0] == [1.0, 2.0, 3.0]
    apply = spark.createDataFrame([tuple([None, None] + [v] * 9) for v in (1.0, 3.0, 7.0, None)], ", ".join(f"{c} double" for c in cols))
    out = model.transform(apply).select("ESTCIVMAE__imp", "ESTCIVMAE_slot", "ESTCIVMAE_oh", "mother_age").collect()
    assert [r[0] for r in out] == [1.0, 3.0, 7.0, 1.0]
    assert [r[1] for r in out] == [0, 2, None, 0]
    assert [r[2].toArray().tolist() for r in out] == [[1, 0, 0], [0, 0, 1], [0, 0, 0], [1, 0, 0]]
    assert out[0][3] == 20.0


def test_reordered_headers(spark, tmp_path):
    a, b = tmp_path / "a.csv", tmp_path / "b.csv"
    a.write_text("A;B\n1;2\n")
    b.write_text("B;A\n20;10\n")
    lines = csv_files.read_lines(spark, [str(a), str(b)])
    rows = lines.select(*[field(F.col("fields"), F.col("header"), c).alias(c) for c in "AB"]).orderBy("A").collect()
    assert [tuple(r) for r in rows] == [("1", "2"), ("10", "20")]


def test_registry_files_by_layout(spark, tmp_path):
    a, b = tmp_path / "SINASC_2011.csv", tmp_path / "DNOPEN22.csv"
    a.write_text("DTNASC;PESO;CODMUNNASC;EXTRA\n1012011;3000;355030;x\n")
    b.write_text("CODMUNNASC;PESO;DTNASC\n110010;2400.0;02022022\n")
    rows = {r.DTNASC: r for r in csv_files.read_registry_files(spark, [str(a), str(b)]).collect()}
    assert rows["1012011"].PESO == 3000.0 and rows["1012011"].CODMUNNASC == "355030"
    assert rows["02022022"].PESO == 2400.0 and rows["02022022"].IDADEMAE is None


def test_scoring_csv_rejects_missing_columns(spark, tmp_path):
    # A made-up sheet for the test, in the upload template's layout.
    good = tmp_path / "good.csv"
    good.write_text(
        "NOME_PACIENTE,IDADEMAE,IDADEPAI,ESTCIVMAE,ESCMAE,QTDFILVIVO,QTDFILMORT,QTDPARTNOR,QTDPARTCES,QTDGESTANT,GRAVIDEZ,RACACORMAE\n"
        "Beatriz,31.0,,2.0,5.0,1.0,0.0,1.0,0.0,1.0,2.0,1.0\n"
    )
    bad = tmp_path / "bad.csv"
    bad.write_text("NOME_PACIENTE,IDADEMAE\nOutra,30\n")
    rows, rejected = csv_files.read_scoring_csv(spark, [str(good), str(bad)])
    r = rows.first()
    assert r.NOME_PACIENTE == "Beatriz" and r.IDADEMAE == 31.0 and r.RACACORMAE == 1.0
    rej = rejected.first()
    assert rej.sheet.endswith("bad.csv") and "GRAVIDEZ" in rej.missing and "IDADEMAE" not in rej.missing


def test_summary_csv_keeps_na_text(spark, tmp_path):
    df = spark.createDataFrame([(2020, "NA", "9.13"), (None, "SP", "100.00")], "ANO int, ESTADO string, AVG_BAIXO_PESO string")
    path = str(tmp_path / "summary")
    csv_files.write_single_csv(df, path)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(path, files[0]), encoding="utf-8") as fh:
        assert fh.readline().strip() == "ANO;ESTADO;AVG_BAIXO_PESO"
    from natalis.plans.publishing import SUMMARY_SCHEMA

    back = {r.ESTADO: r for r in csv_files.read_csv(spark, path, SUMMARY_SCHEMA).collect()}
    assert back["NA"].ANO == 2020 and back["NA"].AVG_BAIXO_PESO == 9.13
    assert back["SP"].ANO is None and back["SP"].AVG_BAIXO_PESO == 100.0


def test_text_documents(spark, tmp_path):
    from natalis.sources.files import read_text_documents

    (tmp_path / "a.txt").write_text("linha um\nlinha dois\n", encoding="utf-8")
    (tmp_path / "b.txt").write_text("", encoding="utf-8")
    docs = {os.path.basename(r.source): r for r in read_text_documents(spark, str(tmp_path)).collect()}
    assert docs["a.txt"].text == "linha um\nlinha dois\n"
    assert docs["a.txt"].metadata["source"] == docs["a.txt"].source


def test_format_percent(spark):
    df = spark.createDataFrame([(9.125,), (100.0,)], "v double")
    got = [tuple(r) for r in df.select(R.format_percent("v"), R.format_percent("v", with_sign=True)).collect()]
    assert got == [("9.12", "9.12%"), ("100.00", "100.00%")]


def test_geojson_file(spark, tmp_path):
    path = tmp_path / "states.json"
    path.write_text(
        '{"type": "FeatureCollection", "features": ['
        '{"type": "Feature", "properties": {"sigla": "SP", "name": "São Paulo"}, '
        '"geometry": {"type": "Polygon", "coordinates": [[[0,0],[1,0],[1,1],[0,0]]]}},'
        '{"type": "Feature", "properties": {"sigla": "AC", "name": "Acre"}, '
        '"geometry": {"type": "MultiPolygon", "coordinates": [[[[0,0],[1,0],[1,1],[0,0]]]]}},'
        '{"type": "Feature", "properties": null, "geometry": null}]}'
    )
    coll = geo.read_geojson(spark, str(path)).withColumn("collection_id", F.lit(1))
    rows = geo.explode_features(coll).orderBy("feature_no").collect()
    assert [(r.sigla, r.geometry_type) for r in rows] == [("SP", "Polygon"), ("AC", "MultiPolygon"), (None, None)]
