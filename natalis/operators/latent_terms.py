"""A text encoder learnt from a corpus: terms that keep the same company get similar vectors.

The corpus is a matrix of terms by texts, each entry a term's count times its inverse
document frequency. The encoder is the orthogonal basis that keeps most of it, its leading
singular vectors, found by subspace iteration: a random basis is multiplied by the matrix and
its transpose until it stops gaining. Both products are joins and sums over the table of
entries; only matrices as wide as the basis, never terms or texts, come to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalis.sources.tables import checkpoint

DIMENSIONS = 64
# Columns beyond those wanted, which let the wanted ones settle sooner.
SPARE = 16
MAX_ROUNDS, LEAST_GAIN = 30, 2e-4


def terms(text: Column) -> Column:
    """The runs of letters, digits and underscores, in lower case."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{Nd}_]+"), F.lit(0))


def _times(rows: DataFrame, basis: DataFrame, on: str, by: str, width: int) -> DataFrame:
    """Per ``by``, the sum of ``weight`` times the basis row ``v`` of ``on``."""
    sums = [F.sum(F.col("weight") * F.get("v", F.lit(i))).alias(f"c{i}") for i in range(width)]
    return rows.join(basis, on).groupBy(by).agg(*sums).select(by, F.array(*[f"c{i}" for i in range(width)]).alias("v"))


def _gram(rows: DataFrame, width: int) -> np.ndarray:
    """The products of all columns of ``rows`` with each other, summed task by task."""
    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram = np.zeros((width, width))
        for batch in batches:
            if len(batch):
                x = np.stack(batch["v"].to_numpy())
                gram += x.T @ x
        yield pd.DataFrame({"at": np.arange(width * width), "x": gram.ravel()})

    sums = rows.select("v").mapInPandas(part, "at long, x double").groupBy("at").agg(F.sum("x").alias("x")).toPandas()
    gram = np.zeros(width * width)
    gram[sums["at"]] = sums["x"]
    return gram.reshape(width, width)


def _turned(rows: DataFrame, key: str, by: np.ndarray) -> DataFrame:
    """``rows`` with their vectors multiplied by a small matrix."""
    def turn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(v=list(np.stack(batch["v"].to_numpy()) @ by))

    return rows.select(key, "v").mapInPandas(turn, f"{key} string, v array<double>")


def train(texts: DataFrame, text: str = "text", dim: int = DIMENSIONS, seed: int = 7) -> DataFrame:
    """``term, chunks, idf, vector`` for every term of ``texts``.

    ``chunks`` counts the texts with the term, and ``idf`` is the logarithm of all texts over
    it. The vectors' columns are orthogonal and of length 1, or all 0 where the corpus has
    fewer directions. Repeated texts count each; null texts count as empty.
    """
    numbered = checkpoint(texts.select(terms(F.col(text)).alias("terms")).withColumn("id", F.monotonically_increasing_id()))
    total = numbered.count()
    counts = numbered.select("id", F.explode("terms").alias("term")).groupBy("id", "term").agg(F.count("*").alias("n"))
    counts = checkpoint(counts)
    vocabulary = checkpoint(counts.groupBy("term").agg(F.count("*").alias("chunks")).withColumn("idf", F.log(F.lit(float(total)) / F.col("chunks"))))
    entries = checkpoint(counts.join(vocabulary, "term").select("id", "term", (F.col("n") * F.col("idf")).alias("weight")).filter("weight > 0"))
    width = dim + SPARE
    start = F.transform(F.sequence(F.lit(1), F.lit(width)), lambda i: F.xxhash64(i + seed, F.col("term")) / float(2**63))
    basis, kept = vocabulary.select("term", start.alias("v")), 0.0
    for _ in range(MAX_ROUNDS):
        # Orthogonal columns first; directions that the corpus lacks become zero.
        values, vectors = np.linalg.eigh(_gram(basis, width))
        scale = np.where(values > 1e-10 * max(values.max(), 1e-300), 1 / np.sqrt(np.maximum(values, 1e-300)), 0.0)
        basis = checkpoint(_turned(basis, "term", vectors * scale))
        seen = checkpoint(_times(entries, basis, "term", "id", width))
        energy, best = np.linalg.eigh(_gram(seen, width))
        now = float(energy[::-1][:dim].sum())
        if now <= kept * (1 + LEAST_GAIN):
            break
        kept, basis_now, turn = now, basis, best[:, ::-1][:, :dim]
        basis = checkpoint(_times(entries, seen, "id", "term", width))
    if not kept:
        return vocabulary.withColumn("vector", F.array_repeat(F.lit(0.0), dim))
    final = _turned(basis_now, "term", turn)
    vector = F.coalesce("v", F.array_repeat(F.lit(0.0), dim))
    return vocabulary.join(final, "term", "left").select("term", "chunks", "idf", vector.alias("vector"))


@dataclass
class LatentTermEncoder:
    """Encodes texts with the table that :func:`train` gave, stored at ``path``.

    A text's vector is the sum of its terms' vectors by count and ``idf``, scaled to length
    1; a text without known terms gets zeros.
    """

    path: str
    dim: int = DIMENSIONS

    @property
    def name(self) -> str:
        return f"latent-terms-{self.path.rstrip('/').rsplit('/', 1)[-1]}"

    def embed(self, df: DataFrame, text_col: str, out_col: str) -> DataFrame:
        known = df.sparkSession.read.parquet(self.path)
        key = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
        words = df.select(key.alias("_text"), F.col(text_col)).dropDuplicates(["_text"]).select("_text", F.explode(terms(F.col(text_col))).alias("term"))
        parts = (words.groupBy("_text", "term").count().join(known, "term")
                 .select("_text", F.posexplode(F.transform("vector", lambda x: x * F.col("count") * F.col("idf"))).alias("at", "x"))
                 .groupBy("_text", "at").agg(F.sum("x").alias("x")).groupBy("_text")
                 .agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "x"))), lambda p: p["x"]).alias("_sum")))
        length = F.sqrt(F.aggregate("_sum", F.lit(0.0), lambda total, x: total + x * x))
        zeros = F.array_repeat(F.lit(0.0), known.select(F.size("vector")).first()[0] if not known.isEmpty() else self.dim)
        unit = F.when(length > 0, F.transform("_sum", lambda x: x / length)).otherwise(zeros)
        return (df.withColumn("_text", key).join(parts, "_text", "left")
                .withColumn(out_col, F.coalesce(unit, zeros).cast("array<float>")).drop("_text", "_sum"))
