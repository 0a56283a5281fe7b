"""Join helpers that decide broadcast from a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_small(big: DataFrame, small: DataFrame, on, how: str, max_rows: int) -> DataFrame:
    """Join ``big`` with a side expected to be small.

    The small side is counted first; it is broadcast only when it holds at most
    ``max_rows`` rows. Beyond that it is an ordinary shuffle join, and adaptive
    execution splits any skewed partition of the big side.
    """
    if small.limit(max_rows + 1).count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
