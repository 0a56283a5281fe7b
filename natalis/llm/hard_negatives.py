"""Hard negatives: the most similar vectors of another label, yet not as similar as a positive.

An anchor's positives are its nearest vectors of the same label. Its hard negatives are the
nearest ones of other labels whose score is a given share of a positive's, so that
mislabelled near-copies stay out.

Most vectors are dismissed from summaries. Every vector is cut into segments, and of each
segment its mean and deviation are kept. The inner product of two segments is their length
times the product of their means, give or take the product of their deviations; summed over
the segments, that bounds the score from both sides. Vectors that the bounds cannot dismiss
are bounded again over finer segments, and only those left after the finest are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natalis.llm.block_pairs import compare_in_blocks
from natalis.sources.tables import checkpoint

# Segments a vector is cut into, from the coarsest summary to the finest.
SEGMENTS = (1, 4, 16)
# Vectors on each side that are compared in one task.
PART_ROWS = 16_384

Summary = list[tuple[np.ndarray, np.ndarray]]


def summarise(x: np.ndarray) -> Summary:
    """Per level, the means and deviations of each row's segments, both times the root of
    the segment's length, so that products of two summaries are shares of a score."""
    levels = []
    for count in sorted({min(s, x.shape[1]) for s in SEGMENTS}):
        segments = np.array_split(x.astype(np.float64), count, axis=1) if count else []
        roots = [np.sqrt(s.shape[1]) for s in segments]
        shape = (len(x), count)
        levels.append((np.array([s.mean(axis=1) * r for s, r in zip(segments, roots)]).T.reshape(shape),
                       np.array([s.std(axis=1) * r for s, r in zip(segments, roots)]).T.reshape(shape)))
    return levels


def best_in_ranges(x: np.ndarray, summary: Summary, rows: np.ndarray, anchor: np.ndarray, anchor_summary: Summary,
                   ranges: list[tuple[float, float]], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Those of ``rows`` of ``x`` that may be among the ``k`` highest scores within one of
    ``ranges`` (both ends included), and their exact scores."""
    for (means, deviations), (mean, deviation) in zip(summary, anchor_summary):
        middle, room = means[rows] @ mean, deviations[rows] @ deviation
        # Sums in floating point may be off by a little.
        room = room + 1e-9 * (np.abs(means[rows]) @ np.abs(mean) + room) + 1e-6
        least, most = middle - room, middle + room
        open_rows = np.zeros(len(rows), dtype=bool)
        for low, high in ranges:
            possible = (most >= low) & (least <= high)
            certain = least[(least >= low) & (most <= high)]
            if len(certain) >= k:
                possible &= most >= np.partition(certain, -k)[-k]
            open_rows |= possible
        rows = rows[open_rows]
    return rows, x[rows] @ anchor


def _best(rows: np.ndarray, score: np.ndarray, ids: np.ndarray, low: float, high: float, k: int) -> np.ndarray:
    """Places in ``rows`` of the ``k`` highest scores within the range, ties to smaller ids."""
    within = np.flatnonzero((score >= low) & (score <= high))
    return within[np.lexsort((ids[rows[within]], -score[within]))[:k]]


def _same_length(rows: pd.DataFrame, anchors: pd.DataFrame):
    """The vectors of either side by their length, as matrices, with their summaries."""
    lengths, wanted = rows["v"].map(len), anchors["v"].map(len)
    for length in sorted(set(lengths) & set(wanted)):
        some, to = rows[lengths == length], anchors[wanted == length]
        x, a = np.stack(some["v"].to_numpy()), np.stack(to["v"].to_numpy())
        yield some, x, summarise(x), to, a, summarise(a)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        share: tuple[int, int] = (30, 90), scale: int = 256, key: str = "vec_id",
                        vector: str = "embedding", label: str = "label") -> DataFrame:
    """Hard negatives for each anchor and each of its positives:
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components are rounded down to whole multiples of ``1 / scale``, so scores are exact
    integers: the inner products of the multiples, which must fit a long. An anchor's
    ``positives`` are the rows of its label with the highest scores. For each, the
    ``negatives`` highest-scoring rows of other labels are returned whose score is between
    ``share[0]`` and ``share[1]`` percent of the positive's. Ties go to smaller keys.

    Rows with a null key or label and vectors that are null or hold null or non-finite
    components take no part; repeated rows count once, and vectors are compared with those
    of their own length. An empty table gives an empty result.
    """
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    items = checkpoint(
        vectors.filter(F.coalesce(finite, F.lit(False)) & F.col(key).isNotNull() & F.col(label).isNotNull())
        .select(F.col(key).cast("long").alias("id"), F.col(label).cast("string").alias("label"),
                F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("v"), is_anchor.alias("asks")).distinct())
    anchors = items.filter("asks").drop("asks")
    items = items.drop("asks")

    def find_positives(rows: pd.DataFrame, to: pd.DataFrame) -> pd.DataFrame:
        found = []
        for some, x, summary, asking, a, asked in _same_length(rows, to):
            ids = some["id"].to_numpy()
            for i, anchor in enumerate(asking["id"]):
                own = [(m[i], d[i]) for m, d in asked]
                near, score = best_in_ranges(x, summary, np.flatnonzero(ids != anchor), a[i], own, [(-np.inf, np.inf)], positives)
                found += [(anchor, ids[near[b]], score[b]) for b in _best(near, score, ids, -np.inf, np.inf, positives)]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score"])

    pairs = compare_in_blocks(items, anchors, "label", "id", PART_ROWS, find_positives,
                              "anchor_id long, positive_id long, positive_score long")
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    nearest = pairs.distinct().withColumn("n", place).filter(F.col("n") <= positives)
    # Their number is a parameter, so an anchor's list stays short.
    lists = nearest.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list("positive_id").alias("positives"), F.collect_list("positive_score").alias("scores"))
    everyone = F.lit(0).alias("cell")
    asking = checkpoint(anchors.join(lists, "id").select(everyone, "*"))

    def find_negatives(rows: pd.DataFrame, to: pd.DataFrame) -> pd.DataFrame:
        found = []
        for some, x, summary, asking, a, asked in _same_length(rows, to):
            ids, labels = some["id"].to_numpy(), some["label"].to_numpy()
            for i, anchor in enumerate(asking.itertuples()):
                own = [(m[i], d[i]) for m, d in asked]
                ranges = [(-(-share[0] * int(p) // 100), share[1] * int(p) // 100) for p in anchor.scores]
                others = np.flatnonzero((labels != anchor.label) & (ids != anchor.id))
                near, score = best_in_ranges(x, summary, others, a[i], own, ranges, negatives)
                for positive, held, (low, high) in zip(anchor.positives, anchor.scores, ranges):
                    found += [(anchor.id, positive, held, ids[near[b]], score[b]) for b in _best(near, score, ids, low, high, negatives)]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    found = compare_in_blocks(items.select(everyone, "*"), asking, "cell", "id", PART_ROWS, find_negatives,
                              "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return (found.distinct().withColumn("rank", rank).filter(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
