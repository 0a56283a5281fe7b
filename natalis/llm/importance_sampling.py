"""Drawing documents that resemble a target set, by importance resampling.

Texts become bags of hashed features: runs of words, numbered by the CRC-32 of their bytes.
A bucket's gain tells how much more often the target has it than the corpus, and a
document's weight is the mean gain of its features. Gumbel noise, fixed by the document's
id, turns the highest weights into a random draw in proportion to them.

Checksums are computed for all distinct features of a run of texts at once: those of equal
length form the rows of a matrix of bytes, and each column updates every row's checksum.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalis.llm.ranking import place_rows
from natalis.llm.text_batches import text_runs
from natalis.sources.tables import checkpoint

# Letters A-Z in lower case, digits, a-z and all bytes of other scripts as they are, the rest as space.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
# Longer features are folded into a matrix of their own.
_LONG = 1_024
_FULL = np.uint32(0xFFFFFFFF)


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, np.uint32(0xEDB88320) ^ (table >> 1), table >> 1).astype(np.uint32)
    return table


_TABLE = _crc_table()


def _update(crc: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Each row's checksum register after that row's bytes, column by column."""
    for column in np.ascontiguousarray(rows.T):
        crc = _TABLE[(crc ^ column) & 0xFF] ^ (crc >> 8)
    return crc


def _fold(feature: bytes) -> int:
    """Checksum of one long feature, cut into the rows of a square matrix.

    Registers are linear in their bytes: moving one past a row of zeros and adding the next
    row's own register gives the register after both.
    """
    width = math.isqrt(len(feature)) + 1
    data = np.zeros(-(-len(feature) // width) * width, dtype=np.uint8)
    data[-len(feature):] = np.frombuffer(feature, dtype=np.uint8)
    # Inverted first bytes stand for the register's starting value; zeros before them change nothing.
    data[len(data) - len(feature):][:4] ^= 0xFF
    rows = _update(np.zeros(len(data) // width, np.uint32), data.reshape(-1, width))
    bits = np.arange(32, dtype=np.uint32)
    moved = _update(np.uint32(1) << bits, np.zeros((32, width), np.uint8))
    crc = np.uint32(0)
    for own in rows:
        crc = np.bitwise_xor.reduce(moved[(crc >> bits) & 1 == 1], initial=np.uint32(0)) ^ own
    return int(crc ^ _FULL)


def checksums(features: list[bytes]) -> np.ndarray:
    """The unsigned CRC-32 of every feature."""
    lengths = np.fromiter(map(len, features), np.int64, len(features))
    found = np.zeros(len(features), dtype=np.uint32)
    by_length = np.argsort(lengths, kind="stable")
    for where in np.split(by_length, np.flatnonzero(np.diff(lengths[by_length])) + 1):
        length = lengths[where[0]] if len(where) else 0
        if length > _LONG:
            found[where] = [_fold(features[i]) for i in where]
        elif length:
            rows = np.frombuffer(b"".join([features[i] for i in where]), dtype=np.uint8).reshape(-1, length)
            found[where] = _update(np.full(len(where), _FULL), rows) ^ _FULL
    return found


def hash_features(text: Column, longest: int, buckets: int) -> Column:
    """Struct of ``n_words`` and ``buckets``, the bucket of every run of one to ``longest``
    words, repeats included. Words are runs of digits, of letters a-z (A-Z lower-cased) and
    of characters outside ASCII; a null text has none."""
    @F.pandas_udf("n_words int, buckets array<int>")
    def hashed(texts: pd.Series) -> pd.DataFrame:
        counts, found = [], []
        for run in text_runs(texts.fillna("").tolist()):
            known: dict[bytes, int] = {}
            codes = []
            for text in run:
                words = text.encode("utf-8", "replace").translate(_WORD_BYTES).split()
                counts.append(len(words))
                features = list(words)
                for size in range(2, longest + 1):
                    features += [b" ".join(words[i: i + size]) for i in range(len(words) - size + 1)]
                codes.append(np.array([known.setdefault(f, len(known)) for f in features], dtype=np.int64))
            bucket = (checksums(list(known)) % buckets).astype(np.int32)
            found += [bucket[c] for c in codes]
        return pd.DataFrame({"n_words": pd.Series(counts, dtype="int32"), "buckets": pd.Series(found, dtype=object)})

    return hashed(text)


def _bucket_gains(docs: DataFrame, target: DataFrame, buckets: int) -> Column:
    """A constant array: how much each bucket speaks for the target, in thousandths."""
    def counts(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(F.explode("h.buckets").alias("bucket")).groupBy("bucket").agg(F.count("*").alias(name))

    # One row per bucket, so its size is a parameter's.
    held = (counts(docs, "s").join(counts(target, "t"), "bucket", "full").fillna(0).toPandas()
            .set_index("bucket").reindex(range(buckets), fill_value=0).astype(float))
    ratio = (held["t"] + 1) * (held["s"].sum() + buckets) / ((held["s"] + 1) * (held["t"].sum() + buckets))
    gains = [math.floor(1000 * math.log(r)) for r in ratio]
    return F.from_json(F.lit(str(gains)), "array<long>")


def resample(docs: DataFrame, target: DataFrame, percent: int, longest: int = 1, buckets: int = 10_000, least_words: int = 20,
             seed: int = 2024, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_features, weight, score, rank`` of every row of ``docs``.

    Of the documents with at least ``least_words`` words, ``percent`` of a hundred are drawn:
    those with the highest scores, ties to smaller keys; ``rank`` counts them from 1 and is
    null for the others. ``target`` holds the texts to resemble in its column ``text``. Both
    tables count whole. Null texts have no features and weight 0; null keys share one noise
    value; repeated rows count and are drawn each for itself. Without documents the result
    is empty, and without target texts the draw favours features that are rare in ``docs``.
    """
    hashed = checkpoint(docs.select(F.col(key).alias("key"), hash_features(F.col(text), longest, buckets).alias("h")))
    gains = _bucket_gains(hashed, checkpoint(target.select(hash_features(F.col(text), longest, buckets).alias("h"))), buckets)
    total = F.aggregate("h.buckets", F.lit(0).cast("long"), lambda sum_, b: sum_ + F.get(gains, b))
    weighed = hashed.select("key", "h.n_words", F.size("h.buckets").cast("long").alias("n_features"), total.alias("total"))
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    weight = F.when(F.col("n_features") == 0, F.lit(0).cast("long")).otherwise(
        F.expr("(total - pmod(total, n_features)) div n_features"))
    scored = checkpoint(weighed.withColumn("weight", weight).withColumn("score", F.col("weight") + F.floor(
        -1000 * F.log(-F.log((noise.cast("double") + 0.5) / 4294967296.0)))).drop("total"))
    enough = scored.filter(F.col("n_words") >= least_words)
    drawn = enough.count() * percent // 100
    # Scores are whole thousandths, so their number is bounded and each one's rows are ranked by themselves.
    ranked = place_rows(enough.withColumn("_below", -F.col("score")), [], "_below", ["key"], "_place")
    rank = F.when(F.col("_place") < drawn, F.col("_place") + 1)
    others = scored.filter(F.col("n_words") < least_words)
    columns = [F.col("key").alias(key), "n_features", "weight", "score"]
    return ranked.select(*columns, rank.alias("rank")).unionByName(others.select(*columns, F.lit(None).cast("long").alias("rank")))
