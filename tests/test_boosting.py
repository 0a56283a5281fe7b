"""Boosted trees against a plain search over all splits, on rows made up for the tests."""

import os
import threading
import time

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from natalis.operators.models import side_by_side


def made_up_rows(n, seed=4):
    rng = np.random.default_rng(seed)
    x = np.column_stack((rng.integers(15, 45, n), rng.integers(0, 2, (n, 4)), rng.integers(0, 6, n))).astype(float)
    odds = 0.08 * np.abs(x[:, 0] - 28) + 1.3 * x[:, 1] * x[:, 2] - 0.4 * x[:, 5] - 0.6
    return x, (rng.random(n) < 1 / (1 + np.exp(-odds))).astype(int), rng.integers(1, 4, n).astype(float)


@pytest.fixture(scope="module")
def rows(spark):
    x, y, w = made_up_rows(3_000)
    df = spark.createDataFrame([(i, a.tolist(), int(b), float(c)) for i, (a, b, c) in enumerate(zip(x, y, w))],
                               "k int, x array<double>, label int, w double")
    return df.withColumn("features", array_to_vector("x")).cache()


def best_split(x, g, h, inside, min_rows, smoothing):
    score = lambda m: g[m].sum() ** 2 / (h[m].sum() + smoothing)
    found = (0.0, None, None)
    for f in range(x.shape[1]):
        for cut in np.unique(x[inside, f])[:-1]:
            left, right = inside & (x[:, f] <= cut), inside & (x[:, f] > cut)
            if min(left.sum(), right.sum()) >= min_rows:
                found = max(found, (score(left) + score(right) - score(inside), f, cut), key=lambda s: s[0])
    return found


def plain_boosting(x, y, w, rounds, leaves, rate=0.1, min_rows=20, smoothing=1e-3):
    margin = np.full(len(x), np.log((w * y).sum() / (w * (1 - y)).sum()))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-margin))
        g, h = w * (p - y), w * p * (1 - p)
        groups = [np.ones(len(x), dtype=bool)]
        splits = [best_split(x, g, h, groups[0], min_rows, smoothing)]
        while len(groups) < leaves and max(s[0] for s in splits) > 1e-9:
            at = int(np.argmax([s[0] for s in splits]))
            (_, f, cut), inside = splits.pop(at), groups.pop(at)
            for side in (inside & (x[:, f] <= cut), inside & (x[:, f] > cut)):
                groups.append(side)
                splits.append(best_split(x, g, h, side, min_rows, smoothing))
        for inside in groups:
            margin[inside] -= rate * g[inside].sum() / (h[inside].sum() + smoothing)
    return 1 / (1 + np.exp(-margin))


def scores(model, rows):
    return np.array([r.p for r in model.transform(rows).orderBy("k").select(vector_to_array("probability")[1].alias("p")).collect()])


def random_tree(rng, leaves):
    feature, cut, left, right = [-1], [0.0], [-1], [-1]
    while feature.count(-1) < leaves:
        node = int(rng.choice([n for n, f in enumerate(feature) if f < 0]))
        feature[node], cut[node], left[node], right[node] = int(rng.integers(0, 3)), float(rng.integers(0, 9)), len(feature), len(feature) + 1
        for field, value in ((feature, -1), (cut, 0.0), (left, -1), (right, -1)):
            field += [value, value]
    return tuple(map(np.array, (feature, cut, left, right)))


def test_fits_run_at_the_same_time_and_keep_their_order(spark):
    together = threading.Barrier(3, timeout=30)

    def fit(n):
        together.wait()
        return spark.range(n).count()

    assert side_by_side(spark, [lambda n=n: fit(n) for n in (3, 1, 2)]) == [3, 1, 2]
