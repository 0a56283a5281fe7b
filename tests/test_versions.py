"""Tables with versions, rates under corrections, and adjusted odds, against plain recounts."""

import math

import numpy as np
import pytest

from natalis.operators.risk_factors import adjusted_odds
from natalis.sources.versions import MAX_LAYERS, ConcurrentChange, VersionedTable
from natalis.streaming import corrections


def test_rows_are_added_replaced_and_removed(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), ["k"])
    rows = lambda *pairs: spark.createDataFrame(pairs or [], "k int, v string")
    held = lambda version=None: sorted(tuple(r) for r in table.read(version).collect())
    assert table.read() is None
    first = table.commit(table.manifest(), rows((1, "a"), (2, "b")), maker="x")
    table.commit(first, rows((2, "c"), (3, "d")), rows((1, ""), (2, "")))
    assert held() == [(2, "c"), (3, "d")] and held(1) == [(1, "a"), (2, "b")] and table.manifest()["properties"] == {"maker": "x"}
    with pytest.raises(ConcurrentChange):
        table.commit(first, rows((9, "late")))
    # Files of a writer that stopped before its manifest.
    table.store(rows((8, "lost")))
    assert held() == [(2, "c"), (3, "d")]
    for i in range(MAX_LAYERS):
        table.commit(table.manifest(), rows((3, str(i))), rows((3, "")))
    assert held() == [(2, "c"), (3, str(MAX_LAYERS - 1))] and len(table.manifest()["layers"]) < MAX_LAYERS


def test_a_repeated_batch_of_corrections_counts_once(spark, tmp_path):
    births = spark.createDataFrame([(1, "01012020", "350000", 2000.0), (2, "01012020", "350000", 3000.0), (3, "x", "999999", None)],
                                   "record_id long, DTNASC string, CODMUNNASC string, PESO double")
    table = VersionedTable(spark, str(tmp_path / "t"), ["record_id"])
    corrections.start_summaries(table, births)
    change = lambda *rows: spark.createDataFrame(rows, births.schema.simpleString()[7:-1].replace(":", " ") + ", version int, withdrawn boolean")
    batch = change((1, "01012021", "330000", 2500.0, 2, False), (1, "01012020", "350000", 9.0, 1, False), (3, "x", "9", None, 1, True), (4, "01012020", "350000", 1.0, 1, False))
    for number in (0, 0, 1):
        corrections.apply_changes(table, batch, number)
    corrections.apply_changes(table, change((1, "01012020", "350000", 9.0, 1, False)), 2)
    got = {(r.level, r.year, r.grp): (r.births, r.low) for r in corrections.summaries(table).collect()}
    assert got == {("year", 2020, None): (2, 1), ("region", 2020, "Sudeste"): (2, 1), ("state", 2020, "SP"): (2, 1),
                   ("year", 2021, None): (1, 1), ("region", 2021, "Sudeste"): (1, 1), ("state", 2021, "RJ"): (1, 1)}


def test_adjusted_odds_against_a_dense_fit(spark):
    rng = np.random.default_rng(4)
    a, b = rng.choice(["x", "y", "z"], 800, p=[.5, .3, .2]), rng.choice(["1", "2"], 800)
    y = (rng.random(800) < 1 / (1 + np.exp(1 - (a == "y") - 0.7 * (b == "2")))).astype(int)
    got = {(r.factor, r.level): r for r in adjusted_odds(
        spark.createDataFrame(list(zip(a.tolist(), b.tolist(), y.tolist())), "a string, b string, y int"), ["a", "b"], "y").collect()}
    names = [("a", "x"), ("a", "y"), ("a", "z"), ("b", "1"), ("b", "2")]
    x = np.column_stack([(a if f == "a" else b) == v for f, v in names] + [np.ones(800)]).astype(float)
    beta, ridge = np.zeros(6), np.diag([1.0] * 5 + [0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        second = x.T @ (x * (p * (1 - p))[:, None]) + ridge
        beta -= np.linalg.solve(second, x.T @ (p - y) + ridge @ beta)
    cover = np.linalg.inv(second)
    for i, name in enumerate(names):
        base = max((j for j, n in enumerate(names) if n[0] == name[0]), key=lambda j: x[:, j].sum())
        d, s = beta[i] - beta[base], math.sqrt(max(cover[i, i] + cover[base, base] - 2 * cover[i, base], 0))
        r = got[name]
        assert (r.rows, r.positives) == (x[:, i].sum(), (x[:, i] * y).sum())
        assert np.allclose([r.odds_ratio, r.low95, r.high95], np.exp([d, d - 1.96 * s, d + 1.96 * s]), rtol=1e-6)
    assert adjusted_odds(spark.createDataFrame([], "a string, y int"), ["a"], "y").count() == 0
