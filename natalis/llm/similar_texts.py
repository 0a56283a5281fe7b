"""Groups of near-identical texts by their SimHash fingerprints.

A fingerprint has 64 bits; texts whose fingerprints differ in few bits are linked, and
linked texts form a group. To find the links without comparing all fingerprints, each
one is embedded as a grid point: it is cut into segments of two bits, and a segment's
coordinate is its number of set bits. Two fingerprints that differ in ``d`` bits lie at
most ``d`` apart in Manhattan distance, so that distance is a lower bound that discards
most pairs before the exact comparison.

The range join on the grid uses one more property of that distance. The segments are
dealt into blocks, a few more than ``d``. A pair within distance ``d`` must agree on all
coordinates of every block but ``d``, so it meets in the cell of at least one choice of
the remaining blocks. The more fingerprints there are, the more blocks are used, so that cells
stay small. Cells hold distinct fingerprints only, and a cell with very many of
them is cut into parts that meet pairwise, so no task holds an unbounded cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalis.llm.components import connected_components
from natalis.sources.tables import checkpoint

SEED = 42
SEGMENTS = 32
# Blocks of segments beyond the distance, at least and at most: a cell fixes this many blocks.
SPARE_BLOCKS = range(3, 9)
# Moving a fingerprint to a cell takes about as long as comparing it with so many others.
COMPARISONS_PER_MOVE = 100
# Fingerprints of one cell that are compared in one piece.
CELL_PART = 4_096
# Shingles whose bits are counted at once, to bound the memory of a long text.
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash of the word shingles of ``text``, letters A-Z lower-cased.

    A bit is set if more than half the shingles' XXH64 values have it. A text of fewer
    words is one shingle; a text without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - width + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[s:e], SEED) for s, e in zip(starts, ends[width - 1:].tolist())], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), _CHUNK):
        bits = np.unpackbits(hashes[at: at + _CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, shingle: int, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of ``text`` as a signed long in column ``name``."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="uint64").astype("int64")

    return docs.withColumn(name, of(F.col(text)))


def spare_blocks(prints: int, distance: int) -> int:
    """The number of spare blocks that takes the least work for so many different fingerprints."""
    def work(spare: int) -> float:
        # Two random segments have equal coordinates with probability 3/8.
        others = prints * (3 / 8) ** (SEGMENTS * spare / (distance + spare))
        return comb(distance + spare, spare) * (COMPARISONS_PER_MOVE + others)

    return min(SPARE_BLOCKS, key=work)


def _cells(prints: np.ndarray, distance: int, spare: int) -> Iterator[np.ndarray]:
    """For each choice of blocks, the cell of every fingerprint (hashed coordinates)."""
    pairs = (prints[:, None] >> np.arange(0, 64, 2, dtype=np.uint64)) & np.uint64(3)
    point = np.array([0, 1, 1, 2], dtype=np.uint8)[pairs]
    blocks = np.array_split(np.arange(SEGMENTS), distance + spare)
    powers = np.array([pow(3, i) for i in range(SEGMENTS)], dtype=np.uint64)
    # Coordinates are 0 to 2, so base-3 digits number the cells of a choice without collision.
    values = [(point[:, b].astype(np.uint64) * powers[b]).sum(axis=1, dtype=np.uint64) for b in blocks]
    for chosen in combinations(values, spare):
        yield np.sum(chosen, axis=0, dtype=np.uint64)


def _linked(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect all of ``prints`` that are connected at ``distance``.

    Each reached fingerprint is compared with those not yet reached, so a dense cell
    takes few comparisons and gives at most one link per fingerprint.
    """
    links, rest = [], prints
    while len(rest) > 1:
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            x = front.pop()
            near = np.bitwise_count(rest ^ x) <= distance
            if near.any():
                reached = rest[near]
                links += [(int(x), int(y)) for y in reached]
                front.extend(reached)
                rest = rest[~near]
    return links


def link_fingerprints(prints: DataFrame, distance: int, name: str = "fingerprint") -> DataFrame:
    """Links ``a, b`` between distinct fingerprints of at most ``distance`` different bits.

    Not every such pair is listed, but any two that are connected through such pairs
    are connected through the links returned.
    """
    distinct = prints.select(F.col(name).alias("f")).filter("f is not null").distinct()
    spare = spare_blocks(distinct.agg(F.approx_count_distinct("f")).first()[0], distance)

    def to_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            f = batch["f"].to_numpy()
            for choice, cell in enumerate(_cells(f.view(np.uint64), distance, spare)):
                yield pd.DataFrame({"choice": np.int32(choice), "cell": cell.view(np.int64), "f": f})

    cells = distinct.mapInPandas(to_cells, "choice int, cell long, f long")
    crowded = checkpoint(cells.groupBy("choice", "cell").count().filter("count > 1"))
    parts = F.ceil(F.col("count") / CELL_PART).cast("int")
    met = cells.join(crowded.withColumn("parts", parts), ["choice", "cell"]).withColumn("part", F.pmod(F.xxhash64("f"), "parts").cast("int"))
    # Every part meets every other part of its cell, and itself.
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        F.xxhash64("choice", "cell", F.least("part", "other"), F.greatest("part", "other")).alias("meeting"), "f")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame({"meeting": pd.Series(dtype="int64"), "f": pd.Series(dtype="int64")})
        for batch in (*batches, None):
            rows = held if batch is None else pd.concat([held, batch])
            meeting, f = rows["meeting"].to_numpy(), rows["f"].to_numpy().view(np.uint64)
            # The last meeting of a batch may go on in the next one.
            whole = len(rows) if batch is None else int(np.searchsorted(meeting, meeting[-1])) if len(rows) else 0
            held = rows.iloc[whole:]
            edges = np.flatnonzero(np.diff(meeting[:whole])) + 1
            starts, ends = np.concatenate(([0], edges)), np.concatenate((edges, [whole]))
            pairs = starts[ends - starts == 2]
            near = pairs[np.bitwise_count(f[pairs] ^ f[pairs + 1]) <= distance] if len(pairs) else pairs
            links = [(f[near], f[near + 1])]
            for s, e in zip(starts[ends - starts > 2], ends[ends - starts > 2]):
                if found := _linked(f[s:e], distance):
                    links.append(tuple(np.array(found, dtype=np.uint64).T))
            a, b = (np.concatenate(side).view(np.int64) for side in zip(*links))
            yield pd.DataFrame({"a": a, "b": b})

    return met.repartition("meeting").sortWithinPartitions("meeting").mapInPandas(compare, "a long, b long")


def group_similar(prints: DataFrame, distance: int, key: str = "doc_id", name: str = "fingerprint") -> DataFrame:
    """``prints`` with ``component_id``: the smallest key reachable over links.

    ``prints`` has a key and a fingerprint per row and should be materialised. Equal
    fingerprints are linked. Null keys take part but never name a group unless it has no
    other key. Repeated rows stay; an empty table gives an empty result.
    """
    first = prints.groupBy(name).agg(F.min(key).alias("first"))
    components = connected_components(link_fingerprints(first, distance, name), "a", "b")
    groups = first.join(components, F.col(name) == F.col("node"), "left").withColumn("root", F.coalesce("root", name))
    smallest = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    named = groups.join(smallest, "root").select(name, "component_id")
    return prints.drop("component_id").join(named, name)


def keep_one_of_each(docs: DataFrame, shingle: int, distance: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row of ``docs`` per group of similar texts: one with the group's smallest key.

    All columns stay. Texts without words form one group, like any other equal texts.
    """
    identity = F.xxhash64(F.col(key), F.md5(F.coalesce(F.col(text), F.lit(""))))
    prints = checkpoint(add_fingerprints(docs.select(F.col(key).alias("k"), identity.alias("row"), F.col(text).alias("t")), shingle, "t").drop("t"))
    chosen = (group_similar(prints, distance, "k").groupBy("component_id")
              .agg(F.min_by("row", F.struct(F.col("k").isNull(), "k", "row")).alias("_row")).select("_row"))
    return docs.withColumn("_row", identity).join(chosen, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")
