"""Seeded, partition-independent splits and class rebalancing.

Rows are ordered by a seeded hash of their key (the key breaks hash ties), so a
seed fixes the choice however the input is partitioned or ordered. Exact sizes
come from one histogram pass: rows are bucketed by hash, the bucket counts (a
bounded table of at most ``HISTOGRAM_BUCKETS`` rows) give the total and each
bucket's offset, and only the one bucket that straddles a cut is ranked row by
row.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Hash slices of the histogram; its bound is also the size of what reaches the driver.
HISTOGRAM_BUCKETS = 65_536


def seeded_hash(key: str, seed: int) -> Column:
    return F.xxhash64(F.lit(int(seed)), F.col(key))


def _bucket(h: Column, buckets: int) -> Column:
    # Order-preserving bucket of a signed 64-bit hash: its rank among equal-width slices.
    raw = F.floor((h.cast("double") + F.lit(2.0 ** 63)) / F.lit(2.0 ** 64 / buckets)).cast("int")
    return F.least(raw, F.lit(buckets - 1))


def _histogram(df: DataFrame, key: str, seed: int):
    """Rows tagged with their hash and bucket, and the sorted non-empty
    (bucket, rows) pairs: one aggregate pass, at most HISTOGRAM_BUCKETS pairs."""
    tagged = df.withColumn("_h", seeded_hash(key, seed)).withColumn("_bk", _bucket(F.col("_h"), HISTOGRAM_BUCKETS))
    counts = sorted(tuple(r) for r in tagged.groupBy("_bk").count().collect())
    return tagged, counts


def smallest_k_flag(df: DataFrame, key: str, seed: int, flag: str, k: int | None = None,
                    fraction: float | None = None) -> DataFrame:
    """Mark the ``k`` rows (or ceil(fraction x n)) that come first in
    seeded-hash order.

    Buckets wholly before the cut are flagged, buckets after it are not, and
    only the straddling bucket is ranked with a window over that bucket alone.
    """
    tagged, counts = _histogram(df, key, seed)
    n = sum(c for _, c in counts)
    if k is None:
        k = exact_count(fraction, n)
    cum, cut_bucket, remaining = 0, None, 0
    for b, c in counts:
        if cum + c >= k:
            cut_bucket, remaining = b, k - cum
            break
        cum += c
    if k <= 0 or cut_bucket is None:
        return tagged.withColumn(flag, F.lit(k > 0)).drop("_h", "_bk")
    before = tagged.filter(F.col("_bk") != cut_bucket).withColumn(flag, F.col("_bk") < cut_bucket)
    w = Window.partitionBy("_bk").orderBy("_h", key)
    at = (
        tagged.filter(F.col("_bk") == cut_bucket)
        .withColumn("_rn", F.row_number().over(w))
        .withColumn(flag, F.col("_rn") <= remaining)
        .drop("_rn")
    )
    return before.unionByName(at).drop("_h", "_bk")


def positions(df: DataFrame, key: str, seed: int, name: str = "position") -> DataFrame:
    """0-based position of every row in seeded-hash order.

    Bucket offsets come from the histogram as a table of at most
    HISTOGRAM_BUCKETS rows, a proven bound, so it is broadcast; ranking is a
    window partitioned by bucket.
    """
    tagged, counts = _histogram(df, key, seed)
    offsets, cum = [], 0
    for b, c in counts:
        offsets.append((b, cum))
        cum += c
    off = df.sparkSession.createDataFrame(offsets, "_bk int, _off bigint")
    w = Window.partitionBy("_bk").orderBy("_h", key)
    return (
        tagged.join(F.broadcast(off), "_bk")
        .withColumn(name, F.col("_off") + F.row_number().over(w) - 1)
        .drop("_h", "_bk", "_off")
    )


def exact_count(fraction: float, n: int) -> int:
    """ceil(fraction x n) in exact arithmetic."""
    return math.ceil(Fraction(str(fraction)) * n)


def train_validation_split(df: DataFrame, key: str, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``is_validation``: exactly ceil(fraction x n) rows, chosen by seed."""
    return smallest_k_flag(df, key, seed, "is_validation", fraction=fraction)


def class_counts(df: DataFrame, label: str) -> dict:
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def undersample(df: DataFrame, key: str, label: str, seed: int = 42) -> DataFrame:
    """All minority rows plus as many distinct majority rows, chosen by seed."""
    counts = class_counts(df, label)
    if len(counts) < 2 or len(set(counts.values())) == 1:
        return df
    minority = min(counts, key=lambda c: (counts[c], c))
    majority = max(counts, key=lambda c: (counts[c], -c))
    m = counts[minority]
    major = smallest_k_flag(df.filter(F.col(label) == majority), key, seed, "_keep", k=m)
    return df.filter(F.col(label) == minority).unionByName(major.filter("_keep").drop("_keep"))


def oversample(df: DataFrame, key: str, label: str, seed: int = 42) -> DataFrame:
    """Every row once (``copy_no`` 0) plus minority rows drawn with replacement
    until both classes have the majority's count, numbered 1, 2, ... per key.

    Draw ``j`` picks the minority row at position hash(seed, j) mod m; the
    draws are an equi-join of a generated range with the ranked minority rows.
    """
    spark = df.sparkSession
    counts = class_counts(df, label)
    base = df.withColumn("copy_no", F.lit(0))
    if len(counts) < 2:
        return base
    minority = min(counts, key=lambda c: (counts[c], c))
    majority = max(counts, key=lambda c: (counts[c], -c))
    m, deficit = counts[minority], counts[majority] - counts[minority]
    if deficit == 0:
        return base
    ranked = positions(df.filter(F.col(label) == minority), key, seed, "_pos")
    draws = spark.range(deficit).select(
        F.col("id").alias("_draw"),
        F.pmod(F.xxhash64(F.lit(int(seed) + 1), F.col("id")), F.lit(m)).alias("_pos"),
    )
    drawn = draws.join(ranked, "_pos", "inner")
    w = Window.partitionBy(key).orderBy("_draw")
    extra = drawn.withColumn("copy_no", F.row_number().over(w)).drop("_pos", "_draw")
    return base.unionByName(extra)


def balanced_weights(df: DataFrame, label: str, weight: str = "weight") -> DataFrame:
    """Weight n / (classes x n_class): every class carries equal total weight.

    The class counts are one number per class, applied as literals.
    """
    counts = class_counts(df, label)
    n, k = sum(counts.values()), len(counts)
    expr = None
    for c, nc in counts.items():
        w = F.lit(n / (k * nc))
        expr = F.when(F.col(label) == c, w) if expr is None else expr.when(F.col(label) == c, w)
    return df.withColumn(weight, expr if expr is not None else F.lit(None).cast("double"))
