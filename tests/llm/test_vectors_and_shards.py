import random
from collections import Counter

import numpy as np
import pytest

from natalis.llm.nearest_vectors import find_nearest, rotate
from natalis.llm.sharding import interleave_shards


def test_rotation_keeps_lengths_and_angles():
    x = np.random.default_rng(0).normal(size=(5, 12))
    assert np.allclose(rotate(x, 1) @ rotate(x, 1).T, x @ x.T)


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(1_500, 32)).astype(np.float32)
    x[100:160] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(3, x[3].tolist()), (9_000, None), (9_001, [0.0] * 32), (9_002, [float("nan")] * 32),
                                                         (9_003, [None] * 32), (None, x[5].tolist()), (9_004, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in sorted(find_nearest(vectors, vectors.filter("vec_id % 50 = 0"), 5).collect(), key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1_500, 50):
        cosines = unit @ unit[q]
        cosines[q] = -2
        best = np.lexsort((np.arange(len(x)), -cosines.round(12)))[:5]
        hits += len(set(best.tolist()) & {i for i, _ in got[q]})
        assert all(abs(cosines[i] - s) < 1e-12 for i, s in got[q])
    assert hits >= 0.9 * 5 * 30
    assert [i for i, _ in got[100]] == [101, 102, 103, 104, 105]
    assert [i for i, _ in got[150]] == [100, 101, 102, 103, 104]


@pytest.mark.parametrize("kind", ["long", "clustered"])
def test_every_query_finds_its_neighbours(spark, kind):
    rng = np.random.default_rng(6)
    if kind == "long":
        x = rng.normal(size=(1_000, 384))
    else:
        x = rng.normal(size=(3, 64))[rng.integers(0, 3, 3_000)] + 0.05 * rng.normal(size=(3_000, 64))
        x[::600] = rng.normal(size=(5, 64))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {}
    for row in find_nearest(vectors, vectors.filter("vec_id % 50 = 0"), 5).collect():
        got.setdefault(row.query_id, set()).add(row.vec_id)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    true = {q: set(np.argsort(-(unit @ unit[q]))[1:6].tolist()) for q in range(0, len(x), 50)}
    assert all(len(got[q]) == 5 for q in true)
    assert sum(len(got[q] & true[q]) for q in true) >= 0.93 * 5 * len(true)


def test_shards_hold_one_mixture(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["big"] * 6 + ["b", "c", None])) for i in range(4_003)] + [(7, "big")] * 20
    dealt = interleave_shards(spark.createDataFrame(rows, "doc_id long, source string"), 8).collect()
    sizes = Counter(r.shard for r in dealt)
    assert len(dealt) == len(rows) and max(sizes.values()) - min(sizes.values()) <= 1 and len(sizes) == 8
    for source in ("big", "b", "c", None):
        held = Counter(r.shard for r in dealt if r.source == source)
        assert max(held.values()) - min(held[s] for s in range(8)) <= 2
    for shard in range(8):
        assert sorted(r.slot for r in dealt if r.shard == shard) == list(range(sizes[shard]))


def test_small_sources_are_spread_over_all_shards(spark):
    rows = [(i, "big" if i % 2 else f"small-{i}") for i in range(8_000)]
    dealt = interleave_shards(spark.createDataFrame(rows, "doc_id long, source string"), 8).collect()
    held = Counter(r.shard for r in dealt if r.source != "big")
    assert all(400 <= held[shard] <= 600 for shard in range(8))


def test_few_or_no_rows(spark):
    few = spark.createDataFrame([(1, "a"), (None, None)], "doc_id long, source string")
    assert sorted((r.shard, r.slot) for r in interleave_shards(few, 40).collect()) == [(0, 0), (1, 0)]
    assert interleave_shards(few.limit(0), 40).count() == 0
