"""Dealing rows into shards that all hold the same mixture of sources.

Within each source the rows are put in a seeded random order, and a row's fractional
rank is its place in that order, moved on by a seeded random part of one place, divided
by the source's size. Sorted by fractional rank, the sources interleave in proportion to
their sizes, and sources of a few rows are spread over the whole order, so any stretch of
it holds the mixture of the whole; it is cut into shards whose row counts differ by one
at most.

Neither order is ever sorted in one place. Rows fall into narrow slices of the hash,
and later of the fractional rank; slice sizes give each slice its offset, and only the
rows of one slice are ranked together. The number of slices follows the number of rows,
so a source holding most rows is spread like any other.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalis.llm.ranking import place_rows
from natalis.sources.tables import checkpoint

# Rows that are ranked together, on average.
SLICE_ROWS = 2_000


def interleave_shards(rows: DataFrame, shards: int, source: str = "source", key: str = "doc_id", seed: int = 17) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (its place there, from 0).

    Pass narrow rows: they are shuffled twice. Rows without a source form one source.
    Null keys and repeated rows are dealt like others; which of several equal rows gets
    which place is arbitrary, and the order depends on the seed and on how the input is
    partitioned. Fewer rows than shards leave the last shards empty. Columns
    named ``shard`` or ``slot`` are replaced.
    """
    stratum, h = F.xxhash64(F.col(source), F.col(source).isNull()), F.xxhash64(F.lit(seed), F.col(key), F.monotonically_increasing_id())
    kept = rows.drop("shard", "slot")
    # The random order is fixed before it is used twice.
    keyed = checkpoint(kept.withColumns({"_stratum": stratum, "_hash": h}))
    total = keyed.count()
    slices = math.ceil(total / SLICE_ROWS) or 1
    width = 2.0 ** 64 / slices
    keyed = keyed.withColumn("_slice", F.floor((F.col("_hash").cast("double") + 2.0 ** 63) / width))
    ranked = place_rows(keyed, ["_stratum"], "_slice", ["_hash"], "_rank")
    sizes = keyed.groupBy("_stratum").agg(F.count("*").alias("_size"))
    # One offset in [0, 1) per source: equal offsets would gather all small sources in one place.
    offset = F.pmod(F.xxhash64(F.lit(seed), "_stratum"), F.lit(1 << 20)) / (1 << 20)
    share = ranked.join(sizes, "_stratum").withColumn("_share", (F.col("_rank") + offset) / F.col("_size"))
    share = share.withColumn("_slice", F.floor(F.col("_share") * slices)).withColumn("_all", F.lit(0))
    dealt = place_rows(share, ["_all"], "_slice", ["_share", "_hash"], "_place")
    return dealt.withColumns(cut_evenly(F.col("_place"), total, shards)).drop(
        "_stratum", "_hash", "_slice", "_rank", "_size", "_share", "_all", "_place")


def cut_evenly(place: Column, total: int, shards: int) -> dict[str, Column]:
    """``shard`` and ``slot`` of a place among ``total``: the first ``total % shards``
    shards hold one row more than the rest."""
    size, larger = divmod(total, shards)
    edge = larger * (size + 1)
    late = F.floor((place - edge) / max(size, 1))
    shard = F.when(place < edge, F.floor(place / (size + 1))).otherwise(late + larger)
    slot = F.when(place < edge, place % (size + 1)).otherwise((place - edge) % max(size, 1))
    return {"shard": shard.cast("int"), "slot": slot.cast("long")}


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard under ``path``, rows in slot order."""
    (sharded.repartition("shard").sortWithinPartitions("shard", "slot")
     .write.mode("errorifexists").partitionBy("shard").parquet(path))
