"""Comparing two tables in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalis.operators.joins import join_small
from natalis.sources.tables import checkpoint

# Cells whose part counts are broadcast; beyond that the join is a shuffle.
MAX_BROADCAST_CELLS = 100_000


def compare_in_blocks(rows: DataFrame, others: DataFrame, cell: str, key: str, part_rows: int,
                      compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """``compare(some rows, some others)`` for blocks that together pair all of equal ``cell``.

    Each side of a cell is cut by the hash of ``key`` into parts of about ``part_rows``, and
    every part meets every part of the other side in a task of its own, so neither a large
    cell nor a long table gathers in one place. ``compare`` must accept an empty side. Both
    tables are read twice and should be materialised.
    """
    def parts(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy(cell).agg(F.ceil(F.count("*") / part_rows).cast("int").alias(name))

    # New names for the same columns, since both sides may stem from one table.
    others = others.select([F.col(c).alias(c) for c in others.columns])
    sizes = checkpoint(parts(rows, "_a").join(parts(others, "_b"), cell))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        return (join_small(side, sizes, cell, "inner", MAX_BROADCAST_CELLS)
                .withColumn(own, F.pmod(F.xxhash64(key), own).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))).groupBy(cell, "_a", "_b")

    return dealt(rows, "_a", "_b").cogroup(dealt(others, "_b", "_a")).applyInPandas(compare, schema)
