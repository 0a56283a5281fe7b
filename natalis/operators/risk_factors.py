"""How strongly each attribute goes with an outcome when the others are held equal.

A logistic model with one coefficient per level of every factor, lightly drawn to zero, is
fitted by Newton's method. Rows with equal levels are counted together first. Each step is
one pass in which every task sums its part of the derivatives; what comes to the driver has
the size of the model, not of the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalis.sources.tables import checkpoint

MAX_STEPS = 50
# Half-width of a 95% interval in standard errors.
Z95 = 1.96


def _derivatives(cells: DataFrame, columns: list[str], levels: int, coefficients: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Summed log loss with its first and second derivatives; the constant comes last."""
    size = levels + 1

    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        loss, slope, bend = 0.0, np.zeros(size), np.zeros(size * size)
        for batch in batches:
            at = np.column_stack([batch[columns].to_numpy(np.int64), np.full(len(batch), levels)])
            n, positives = batch["n"].to_numpy(float), batch["positives"].to_numpy(float)
            log_odds = coefficients[at].sum(axis=1)
            p = 1 / (1 + np.exp(-log_odds))
            loss += float((n * np.logaddexp(0, log_odds) - positives * log_odds).sum())
            for i in range(at.shape[1]):
                slope += np.bincount(at[:, i], n * p - positives, size)
                for j in range(at.shape[1]):
                    bend += np.bincount(at[:, i] * size + at[:, j], n * p * (1 - p), size * size)
        whole = np.concatenate(([loss], slope, bend))
        used = np.flatnonzero(whole)
        yield pd.DataFrame({"at": used, "x": whole[used]})

    sums = cells.mapInPandas(part, "at long, x double").groupBy("at").agg(F.sum("x").alias("x")).toPandas()
    whole = np.zeros(1 + size + size * size)
    whole[sums["at"]] = sums["x"]
    return float(whole[0]), whole[1: size + 1], whole[size + 1:].reshape(size, size)


def adjusted_odds(rows: DataFrame, factors: list[str], label: str) -> DataFrame:
    """``factor, level, rows, positives, odds_ratio, low95, high95`` for every level present.

    ``factors`` are text columns without nulls, ``label`` is 0 or 1. The coefficients minimise
    the log loss plus half the sum of their squares, the constant excepted. A level's odds
    are compared with those of its factor's most frequent level (ties: smallest text). Without
    rows the result is empty. The number of levels should stay below a few thousand.
    """
    spark = rows.sparkSession
    named = F.inline(F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("level")) for f in factors]))
    cells = checkpoint(rows.groupBy(*factors).agg(F.count("*").alias("n"), F.sum(label).alias("positives")))
    found = (cells.select("n", "positives", named).groupBy("factor", "level")
             .agg(F.sum("n").alias("rows"), F.sum("positives").alias("positives")).toPandas())
    schema = "factor string, level string, rows long, positives long, odds_ratio double, low95 double, high95 double"
    if not len(found):
        return spark.createDataFrame([], schema)
    found = found.sort_values(["factor", "rows", "level"], ascending=[True, False, True]).reset_index(drop=True)
    place = spark.createDataFrame([(r.factor, r.level, i) for i, r in enumerate(found.itertuples())], "factor string, level string, at int")
    numbered = cells
    for f in factors:
        own = place.filter(F.col("factor") == f).select(F.col("level").alias(f), F.col("at").alias(f"at_{f}"))
        numbered = numbered.join(F.broadcast(own), f)
    columns = [f"at_{f}" for f in factors]
    numbered = checkpoint(numbered.select("n", "positives", *columns))

    levels = len(found)
    penalty = np.append(np.ones(levels), 0.0)
    now, step, best = np.zeros(levels + 1), np.zeros(levels + 1), np.inf
    for _ in range(MAX_STEPS):
        loss, slope, bend = _derivatives(numbered, columns, levels, now)
        loss += 0.5 * float((penalty * now ** 2).sum())
        if loss > best + 1e-9 * abs(best):
            step /= 2
            now = now - step
            continue
        best, bend = loss, bend + np.diag(penalty)
        # With one outcome only, the constant has no finite best value; the smallest change is taken.
        step = -np.linalg.lstsq(bend, slope + penalty * now, rcond=None)[0]
        if np.abs(step).max() < 1e-9:
            break
        now = now + step
    spread = np.linalg.pinv(bend, hermitian=True)
    base = found.groupby("factor")["level"].transform(lambda s: s.index[0]).to_numpy()
    own = np.arange(levels)
    d = now[own] - now[base]
    error = np.sqrt(np.maximum(spread[own, own] + spread[base, base] - 2 * spread[own, base], 0))
    result = found.assign(odds_ratio=np.exp(d), low95=np.exp(d - Z95 * error), high95=np.exp(d + Z95 * error))
    return spark.createDataFrame(result.astype({"rows": "int64", "positives": "int64"}), schema)
