"""Approximate nearest neighbours by cosine with cross-polytope hashing.

A unit vector's hash is the signed coordinate axis it lies closest to after a random
rotation; close vectors tend to share it. Each table uses a rotation of its own, made of
three rounds of random sign flips and a fast Hadamard transform. A query also looks into
the cells of its next closest axes (multiprobe), which saves tables. Everything found is
then ranked by the exact cosine of the original vectors.

How many tables and probes are needed depends on the vectors: their length, and how they
cluster. The true neighbours of some queries are found by comparing them with all vectors,
and the setting with the fewest comparisons that would find enough of them is used. Where
none does with less work than comparing everything, as for long vectors without structure,
everything is compared; so are queries that found fewer neighbours than asked for.

Cells are cut into parts that are compared pairwise, so neither a large cell nor many
queries gather in one task, and equal vectors are represented by the
few with the smallest ids, since no others can be among the nearest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natalis.sources.tables import checkpoint

# Settings to choose from; more would copy the vectors too often.
TABLES, PROBES = (1, 2, 4, 8), (1, 2, 3, 4, 6, 8, 10, 12, 14, 16, 20, 24, 32)
# Queries whose true neighbours are found first, and vectors that stand for all in counting comparisons.
SAMPLE_QUERIES, SAMPLE_VECTORS = 64, 256
SEED = 11
# Vectors of a cell, and queries to it, that are compared in one task.
PART_ROWS = 20_000
# Cosines from a matrix product may be off by this much before they are computed exactly.
_ROUNDING = 1e-9


def rotate(x: np.ndarray, table: int) -> np.ndarray:
    """Pseudo-random rotation of the rows of ``x``, padded to a power of two."""
    width = 1 << max(x.shape[1] - 1, 0).bit_length()
    y = np.zeros((len(x), width))
    y[:, : x.shape[1]] = x
    signs = np.random.default_rng([SEED, table, width]).choice([-1.0, 1.0], size=(3, width))
    for flips in signs:
        y *= flips
        half = 1
        while half < width:
            pairs = y.reshape(len(y), -1, 2, half)
            y = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(len(y), width)
            half *= 2
        y /= np.sqrt(width)
    return y


def nearest_axes(x: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The ``probes`` signed axes closest to each rotated row, closest first; axis ``i``
    is ``2 i`` in its positive and ``2 i + 1`` in its negative direction."""
    y = rotate(x, table)
    along = np.stack((y, -y), axis=2).reshape(len(y), -1)
    return np.argsort(-along, axis=1, kind="stable")[:, :probes]


def choose_setting(queries: np.ndarray, neighbours: np.ndarray, others: np.ndarray, recall: float) -> tuple[int, int] | None:
    """Tables and probes with the fewest comparisons that find ``recall`` of the pairs.

    Row ``i`` of ``neighbours`` is a true neighbour of row ``i`` of ``queries``; ``others``
    is a sample of all vectors. None if comparing every pair is no more work.
    """
    near, met = [], []
    for table in range(max(TABLES)):
        # The probe of each query that looks into a vector's cell.
        probe = np.argsort(nearest_axes(queries, table, 4 * queries.shape[1]), axis=1)
        near.append(probe[np.arange(len(queries)), nearest_axes(neighbours, table, 1)[:, 0]])
        met.append(probe[:, nearest_axes(others, table, 1)[:, 0]])
    fit = [(sum((m < probes).mean() for m in met[:tables]), tables, probes) for tables in TABLES for probes in PROBES
           if (np.min(near[:tables], axis=0) < probes).mean() >= recall]
    work, tables, probes = min(fit, default=(1, 0, 0))
    return (tables, probes) if work < 1 else None


def _cells(vectors: DataFrame, settings: dict[int, tuple[int, int]], probing: bool) -> DataFrame:
    """One row per table and probe; vectors of different lengths never share a cell, and
    those of a length without a setting are all in one."""
    def to_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, rows in batch.groupby(batch["v"].map(len)):
                if length not in settings:
                    yield pd.DataFrame({"cell": -1 - length, "id": rows["id"], "v": rows["v"]})
                    continue
                x = np.stack(rows["v"].to_numpy()).astype(np.float64)
                tables, probes = settings[length]
                for table in range(tables):
                    axes = nearest_axes(x, table, probes if probing else 1)
                    width = axes.shape[1]
                    yield pd.DataFrame({
                        "cell": ((length * max(TABLES) + table) * 2 * (1 << max(length - 1, 0).bit_length()) + axes).ravel(),
                        "id": rows["id"].repeat(width).to_numpy(), "v": rows["v"].repeat(width).to_numpy()})

    return vectors.mapInPandas(to_cells, "cell long, id long, v array<double>")


def usable(vector: str) -> Column:
    """True for vectors without null or non-finite components that are not zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def find_nearest(vectors: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding",
                 recall: float = 0.96) -> DataFrame:
    """For each row of ``queries`` its ``k`` nearest of ``vectors`` found:
    ``query_id, rank, <key>, score``.

    ``score`` is the cosine in double precision; ties go to the smaller key. Rows with
    the query's own key are not its neighbours. Vectors that are null, zero or hold null
    or non-finite components take no part, nor do null keys; repeated rows count once.
    ``recall`` is the share of true neighbours to find, measured on some of the queries;
    every query gets ``k`` rows, or all other vectors of its length if there are fewer.
    """
    def clean(rows: DataFrame) -> DataFrame:
        return (rows.filter(usable(vector) & F.col(key).isNotNull())
                .select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v")).distinct())

    # A query equal to its neighbours may be one of them, hence one more than k.
    place = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    items = checkpoint(clean(vectors).withColumn("_n", place).filter(F.col("_n") <= k + 1).drop("_n"))
    wanted = checkpoint(clean(queries))

    def parts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("cell").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias(name))

    def compare(rows: pd.DataFrame, to: pd.DataFrame) -> pd.DataFrame:
        found = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0),)]
        if len(rows) and len(to):
            x, ids = np.stack(rows["v"].to_numpy()), rows["id"].to_numpy()
            norms = np.sqrt((x * x).sum(axis=1))
            unit = x / norms[:, None]
            for query, v in zip(to["id"].tolist(), to["v"]):
                size = np.sqrt((v * v).sum())
                rough = np.where(ids == query, -np.inf, unit @ (v / size))
                least = np.partition(rough, -k)[-k] if len(rough) > k else -np.inf
                near = np.flatnonzero((rough >= least - _ROUNDING) & (rough > -np.inf))
                score = (x[near] * v).sum(axis=1) / (norms[near] * size)
                best = np.lexsort((ids[near], -score))[:k]
                found.append((np.full(len(best), query), ids[near][best], score[best]))
        query, item, score = (np.concatenate(side) for side in zip(*found))
        return pd.DataFrame({"query_id": query, key: item, "score": score})

    def search(some: DataFrame, settings: dict[int, tuple[int, int]]) -> DataFrame:
        held, asked = checkpoint(_cells(items, settings, False)), checkpoint(_cells(some, settings, True))
        # At most two cells per axis and table, whatever the number of vectors.
        sizes = F.broadcast(checkpoint(parts(held, "a").join(parts(asked, "b"), "cell")))

        def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
            return rows.join(sizes, "cell").select(
                "cell", "id", "v", F.pmod(F.xxhash64("id"), own).cast("int").alias(own),
                F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)).groupBy("cell", "a", "b")

        pairs = dealt(held, "a", "b").cogroup(dealt(asked, "b", "a")).applyInPandas(
            compare, f"query_id long, `{key}` long, score double")
        best = pairs.groupBy("query_id", key).agg(F.max("score").alias("score"))
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), key))
        return checkpoint(best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", key, "score"))

    def settings() -> dict[int, tuple[int, int]]:
        some = checkpoint(wanted.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_QUERIES))
        others = [np.array(r.v) for r in items.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_VECTORS).collect()]
        true = (search(some, {}).select("query_id", F.col(key).alias("id")).join(items, "id")
                .join(some.select(F.col("id").alias("query_id"), F.col("v").alias("q")), "query_id")
                .filter(F.size("q") == F.size("v")).select("q", "v").collect())
        found = {}
        for length in {len(r.q) for r in true} & {len(v) for v in others}:
            q, v = (np.array([r[side] for r in true if len(r.q) == length]) for side in ("q", "v"))
            found[length] = choose_setting(q, v, np.array([v for v in others if len(v) == length]), recall)
        return {length: setting for length, setting in found.items() if setting}

    chosen = settings()
    found = search(wanted, chosen)
    if not chosen:
        return found
    full = found.filter(F.col("rank") == k).select(F.col("query_id").alias("id"))
    lacking = checkpoint(wanted.join(full, "id", "left_anti"))
    if lacking.isEmpty():
        return found
    return found.join(full.withColumnRenamed("id", "query_id"), "query_id", "left_semi").unionByName(search(lacking, {}))
