"""Calibration of scores: isotonic, Venn-Abers and Platt scaling.

Spark first reduces the scored rows to a histogram, one row per group and distinct
score with its positive and total counts. A large group is cut into ranges of its
scores that are worked on side by side:

* Isotonic: every range pools its adjacent violators, then the pooled blocks of all
  ranges are pooled once more. Blocks have strictly rising means, and N rows allow only
  about N^(2/3) different means, so this last step stays small.
* Venn-Abers: a range sees its own scores in full and all others as such blocks, which
  is all that a fit with one more row depends on. The blocks are merged in a tree of ranges,
  so a range receives a few sets per level instead of one per range.
* Platt: Newton's method, first on a coarse histogram of fixed size, then with a few steps
  over the whole one, each a single aggregate for all groups.

A fitted isotonic calibrator is a small table of lines between neighbouring scores; it
can be stored and applied to scores that it was not fitted on.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from natalis.operators.joins import join_small
from natalis.sources.tables import checkpoint

# Distinct scores of one group that are fitted in one task, on average.
RANGE_SCORES = 4_000
# Ranges that are merged into one at each level.
FAN = 16
# Cells of the score range from 0 to 1 that bring a score to its calibration line.
CELLS = 1_000
# Cells of the histogram on which sigmoids are fitted first.
COARSE_CELLS = 2_048
# Rows of a side that may be broadcast.
MAX_BROADCAST_ROWS = 100_000


def score_histogram(scored: DataFrame, group_cols, score_col: str = "score", label_col: str = "label") -> DataFrame:
    return scored.groupBy(*group_cols, score_col).agg(
        F.sum(F.col(label_col)).cast("double").alias("pos"), F.count(F.lit(1)).cast("double").alias("n")
    )


def _in_ranges(hist: DataFrame, group_cols, score_col: str) -> tuple[DataFrame, int]:
    """``hist`` with ``_range``, which rises with the score, and the number of ranges."""
    largest = hist.groupBy(*group_cols).count().agg(F.max("count")).first()[0] or 1
    ranges = math.ceil(largest / RANGE_SCORES)
    shares = [i / ranges for i in range(1, ranges + 1)]
    edges = hist.groupBy(*group_cols).agg(F.percentile_approx(score_col, shares, 100 * ranges).alias("_edges"))
    placed = join_small(hist, edges, list(group_cols), "inner", MAX_BROADCAST_ROWS)
    return placed.withColumn("_range", F.size(F.filter("_edges", lambda e: e < F.col(score_col)))).drop("_edges"), ranges


# ---------------------------------------------------------------- isotonic


def _pool(cells: pd.DataFrame) -> pd.DataFrame:
    """Pool neighbouring cells (in score order) until their means rise strictly."""
    first, last, pos, n = [], [], [], []
    for lo, hi, p, w in zip(*(cells[c].tolist() for c in ("lo", "hi", "pos", "n"))):
        while pos and pos[-1] * w >= p * n[-1]:
            p, w, lo = p + pos.pop(), w + n.pop(), first.pop()
            last.pop()
        first.append(lo), last.append(hi), pos.append(p), n.append(w)
    return pd.DataFrame({"lo": first, "hi": last, "pos": pos, "n": n})


def _pooled(cells: DataFrame, keys) -> DataFrame:
    """The blocks of each combination of ``keys``."""
    keys = list(keys)
    schema = ", ".join([f"`{k}` {cells.schema[k].dataType.simpleString()}" for k in keys]
                       + ["lo double", "hi double", "pos double", "n double"])

    def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        blocks = _pool(pdf.sort_values("lo"))
        for i, (name, value) in enumerate(zip(keys, key)):
            blocks.insert(i, name, value)
        return blocks

    return cells.groupBy(*keys).applyInPandas(run, schema)


def fit_isotonic(hist: DataFrame, group_cols, score_col: str = "score") -> DataFrame:
    """Per group the non-decreasing fit of the positive share on the score, as lines:
    ``lo``, ``hi``, ``at_lo``, ``at_hi``. A line covers the scores from ``lo`` up to, not
    including, ``hi``; together a group's lines cover all scores.
    """
    ranged, _ = _in_ranges(hist, group_cols, score_col)
    cells = ranged.select(*group_cols, "_range", F.col(score_col).alias("lo"), F.col(score_col).alias("hi"), "pos", "n")
    blocks = _pooled(_pooled(cells, [*group_cols, "_range"]), group_cols)
    order = Window.partitionBy(*group_cols).orderBy("lo")
    value, never = F.col("pos") / F.col("n"), F.lit(float("inf"))
    placed = blocks.select(*group_cols, "lo", "hi", value.alias("v"), F.lag("lo").over(order).isNull().alias("lowest"),
                           F.lead("lo").over(order).alias("next_lo"), F.lead(value).over(order).alias("next_v"))

    def line(lo, hi, at_lo, at_hi):
        return F.struct(lo.alias("lo"), hi.alias("hi"), at_lo.alias("at_lo"), at_hi.alias("at_hi"))

    v = F.col("v")
    lines = F.array(
        F.when(F.col("lowest"), line(-never, F.col("lo"), v, v)),
        line(F.col("lo"), F.col("hi"), v, v),
        line(F.col("hi"), F.coalesce("next_lo", never), v, F.coalesce("next_v", v)))
    return placed.select(*group_cols, F.inline(F.filter(lines, lambda x: x.isNotNull() & (x["lo"] < x["hi"]))))


def apply_isotonic(scored: DataFrame, lines: DataFrame, group_cols, score_col: str = "score", name: str = "calibrated") -> DataFrame:
    """``scored`` with each score's value on its group's lines; null for a group without any.

    A score meets only the lines of its cell of the score range.
    """
    def cell(x):
        return F.floor(F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0)) * CELLS).cast("int")

    placed = lines.withColumn("_cell", F.explode(F.sequence(cell(F.col("lo")), cell(F.col("hi")))))
    keyed = scored.withColumn("_cell", cell(F.col(score_col)))
    small = placed.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS
    s, line = keyed.alias("s"), (F.broadcast(placed) if small else placed).alias("line")
    x = F.col(f"s.{score_col}")
    same = [F.col(f"s.{c}") == F.col(f"line.{c}") for c in [*group_cols, "_cell"]]
    joined = s.join(line, [*same, x >= F.col("line.lo"), x < F.col("line.hi")], "left")
    rise = F.col("line.at_hi") - F.col("line.at_lo")
    share = (x - F.col("line.lo")) / (F.col("line.hi") - F.col("line.lo"))
    value = F.when(rise == 0, F.col("line.at_lo")).otherwise(F.col("line.at_lo") + rise * share)
    return joined.select("s.*", value.alias(name)).drop("_cell")


# ---------------------------------------------------------------- Venn-Abers


def _stacks(sums, weights, reverse: bool):
    """Pooled blocks of every prefix (or suffix, when ``reverse``) as linked nodes.

    ``top[i]`` is the block next to cell ``i`` among the cells before it (after it when
    reversed); nodes keep their sum, weight and the node behind them.
    """
    n = len(sums)
    ns, nw, behind = [], [], []
    top = [-1] * n
    current = -1
    for i in range(n - 1, -1, -1) if reverse else range(n):
        top[i] = current
        s, w = float(sums[i]), float(weights[i])
        t = current
        while t != -1 and ((ns[t] * w < s * nw[t]) if reverse else (ns[t] * w > s * nw[t])):
            s += ns[t]
            w += nw[t]
            t = behind[t]
        ns.append(s)
        nw.append(w)
        behind.append(t)
        current = len(ns) - 1
    return top, ns, nw, behind


def venn_abers_bounds(sums: np.ndarray, weights: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Isotonic fits at each ``wanted`` cell after adding a row of label 0 and of label 1."""
    ltop, ls, lw, lnext = _stacks(sums, weights, reverse=False)
    rtop, rs, rw, rnext = _stacks(sums, weights, reverse=True)
    p = np.empty((2, len(wanted)))
    for label in (0, 1):
        for at, i in enumerate(wanted):
            s, w = float(sums[i]) + label, float(weights[i]) + 1.0
            left, right = ltop[i], rtop[i]
            while True:
                if left != -1 and ls[left] * w > s * lw[left]:
                    s, w, left = s + ls[left], w + lw[left], lnext[left]
                elif right != -1 and rs[right] * w < s * rw[right]:
                    s, w, right = s + rs[right], w + rw[right], rnext[right]
                else:
                    break
            p[label, at] = s / w
    return p


def venn_abers(hist: DataFrame, group_cols, score_col: str = "score") -> DataFrame:
    """``hist`` with the bounds ``p0`` and ``p1`` of every distinct score and the merged
    ``venn_abers`` probability."""
    ranged, ranges = _in_ranges(hist, group_cols, score_col)
    cells = checkpoint(ranged.select(*group_cols, "_range", F.col(score_col).alias("lo"), F.col(score_col).alias("hi"), "pos", "n"))
    both = cells.withColumn("_full", F.lit(True))
    # FAN neighbouring ranges are pooled into a node, FAN nodes into a larger one, and so on.
    # A range sees the other nodes under its own parent at every level, which are all others.
    nodes, size = cells.withColumnRenamed("_range", "_node"), 1
    while size < ranges:
        nodes = _pooled(nodes, [*group_cols, "_node"])
        if size * FAN < ranges:
            nodes = checkpoint(nodes)
        first = (F.floor(F.col("_node") / FAN) * size * FAN).cast("int")
        met = nodes.withColumn("_range", F.explode(F.sequence(first, first + size * FAN - 1)))
        met = met.filter((F.col("_range") < ranges) & (F.floor(F.col("_range") / size) != F.col("_node")))
        both = both.unionByName(met.drop("_node").withColumn("_full", F.lit(False)))
        nodes, size = nodes.withColumn("_node", F.floor(F.col("_node") / FAN).cast("int")), size * FAN
    keys = list(group_cols)
    schema = ", ".join([f"`{k}` {hist.schema[k].dataType.simpleString()}" for k in keys]
                       + [f"`{score_col}` double", "pos double", "n double", "p0 double", "p1 double"])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("lo").reset_index(drop=True)
        wanted = np.flatnonzero(pdf["_full"].to_numpy(dtype=bool))
        p0, p1 = venn_abers_bounds(pdf["pos"].to_numpy(), pdf["n"].to_numpy(), wanted)
        out = pdf.loc[wanted, [*keys, "lo", "pos", "n"]].rename(columns={"lo": score_col})
        return out.assign(p0=p0, p1=p1)

    fitted = both.groupBy(*keys, "_range").applyInPandas(fit, schema)
    return fitted.withColumn("venn_abers", F.col("p1") / (1 - F.col("p0") + F.col("p1")))


# ---------------------------------------------------------------- Platt


def _fit_sigmoid(s: np.ndarray, pos: np.ndarray, n: np.ndarray, hi: float, lo: float, start: np.ndarray) -> np.ndarray:
    """Newton's method for ``A`` and ``B`` on a small histogram; ``start`` if it goes astray."""
    ab, wanted = start, pos * hi + (n - pos) * lo
    for _ in range(25):
        p = 1 / (1 + np.exp(np.clip(ab[0] * s + ab[1], -500, 500)))
        slope, bend = wanted - n * p, n * p * (1 - p)
        step = np.linalg.lstsq(np.array([[(bend * s * s).sum(), (bend * s).sum()], [(bend * s).sum(), bend.sum()]]),
                               np.array([(slope * s).sum(), slope.sum()]), rcond=None)[0]
        ab = ab - step
        if np.abs(step).max() < 1e-10 * (1 + np.abs(ab).max()):
            return ab
    return start


def platt(hist: DataFrame, group_cols, score_col: str = "score", max_steps: int = 100) -> DataFrame:
    """``hist`` with ``platt`` = 1 / (1 + exp(A s + B)), fitted per group to Platt's smoothed
    labels (N1 + 1) / (N1 + 2) and 1 / (N0 + 2) without penalty.

    Pass a stored histogram: each Newton step reads it once. A step that does not lower the
    cross-entropy is halved.
    """
    keys = list(group_cols)
    totals = hist.groupBy(*keys).agg(F.sum("pos").alias("n1"), F.sum(F.col("n") - F.col("pos")).alias("n0")).collect()
    target = {tuple(r[k] for k in keys): ((r.n1 + 1) / (r.n1 + 2), 1 / (r.n0 + 2)) for r in totals}
    ab = {tuple(r[k] for k in keys): np.array([0.0, math.log((r.n0 + 1) / (r.n1 + 1))]) for r in totals}
    cell = F.floor(F.col(score_col) * COARSE_CELLS)
    coarse = hist.groupBy(*keys, cell.alias("_cell")).agg(
        F.sum("pos").alias("pos"), F.sum("n").alias("n"), (F.sum(F.col(score_col) * F.col("n")) / F.sum("n")).alias("s")).toPandas()
    for k, own in coarse.groupby(keys, dropna=False) if keys else [((), coarse)]:
        k = tuple(k)
        if k in ab:
            ab[k] = _fit_sigmoid(own["s"].to_numpy(), own["pos"].to_numpy(), own["n"].to_numpy(), *target[k], ab[k])
    schema = ", ".join([f"`{k}` {hist.schema[k].dataType.simpleString()}" for k in keys] + ["_hi double", "_lo double", "_a double", "_b double"])

    def with_parameters(values: dict) -> DataFrame:
        names = [*keys, "_hi", "_lo", "_a", "_b"]
        rows = [dict(zip(names, (*k, *target[k], float(v[0]), float(v[1])))) for k, v in values.items()]
        small = hist.sparkSession.createDataFrame(pa.Table.from_pylist(rows)) if rows else hist.sparkSession.createDataFrame([], schema)
        return hist.join(F.broadcast(small) if len(rows) <= MAX_BROADCAST_ROWS else small, keys)

    s, n = F.col(score_col), F.col("n")
    f = F.col("_a") * s + F.col("_b")
    p = 1 / (1 + F.exp(f))
    wanted = F.col("pos") * F.col("_hi") + (n - F.col("pos")) * F.col("_lo")
    loss = n * (F.greatest(f, F.lit(0.0)) + F.log1p(F.exp(-F.abs(f)))) - (n - wanted) * f
    slope, bend = wanted - n * p, n * p * (1 - p)
    sums = [F.sum(c).alias(name) for name, c in {
        "loss": loss, "g1": slope * s, "g2": slope, "h11": bend * s * s, "h12": bend * s, "h22": bend}.items()]
    open_, best, step = dict(ab), {k: math.inf for k in ab}, {k: np.zeros(2) for k in ab}
    for _ in range(max_steps):
        if not open_:
            break
        for r in with_parameters(open_).groupBy(*keys).agg(*sums).collect():
            k = tuple(r[c] for c in keys)
            if r.loss > best[k] + 1e-12 * abs(best[k]):
                step[k] = step[k] / 2
                ab[k] = ab[k] - step[k]
            else:
                best[k] = r.loss
                step[k] = -np.linalg.lstsq(np.array([[r.h11, r.h12], [r.h12, r.h22]]), np.array([r.g1, r.g2]), rcond=None)[0]
                ab[k] = ab[k] + step[k]
            # Newton steps shrink quadratically: the next one would be below double precision.
            if np.abs(step[k]).max() < 1e-8 * (1 + np.abs(ab[k]).max()):
                del open_[k]
            else:
                open_[k] = ab[k]
    return with_parameters(ab).withColumn("platt", p).drop("_hi", "_lo", "_a", "_b")
