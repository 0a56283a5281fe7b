"""Exact places of rows in an order that no single task has to sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def place_rows(rows: DataFrame, within: list[str], slice_by: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with ``name``: the place from 0 in ``order`` among rows of equal ``within``.

    ``slice_by`` cuts each order into stretches and rises along it. The stretches' sizes
    give each one its offset, and only the rows of one stretch are ranked together.
    ``within`` and ``slice_by`` hold no nulls, and ``rows`` must give the same rows each
    time it is read.
    """
    before = Window.partitionBy(*within).orderBy(slice_by).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(*within, slice_by).count()
               .withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count"))
    inside = F.row_number().over(Window.partitionBy(*within, slice_by).orderBy(*order)) - 1
    return (rows.withColumn("_inside", inside).join(offsets, [*within, slice_by])
            .withColumn(name, F.col("_before") + F.col("_inside")).drop("_before", "_inside"))
