"""Packing tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full pieces and a rest. All pieces are then
packed by their lengths alone, of which there are at most as many as a sequence has
tokens: the plan is made from the number of pieces of each length, whatever the size of
the corpus.

Pieces above a third of the capacity come first. At most two of them fit in one sequence,
so this is a matching: the longest takes the longest partner that still fits. The
remaining pieces, longest first, then go where they leave the smallest gap, and open a new
sequence only where no gap is large enough.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from natalis.llm.ranking import place_rows
from natalis.llm.text_batches import text_runs
from natalis.sources.tables import checkpoint

# Words whose tokens a Python worker remembers.
REMEMBERED_WORDS = 1_000_000


@lru_cache(maxsize=1)
def _tokenizer(content: str) -> tuple[Tokenizer, dict[bytes, bytes]]:
    """The tokenizer and the words it has encoded so far, kept while a worker lives."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(content), {}


def encode_words(texts: list[str], content: str) -> list[bytes]:
    """Token ids of each text as little-endian 32-bit integers.

    For tokenizers that drop white space and never join what it separates: each distinct
    word is encoded once.
    """
    tokenizer, known = _tokenizer(content)
    if len(known) > REMEMBERED_WORDS:
        known.clear()
    split = [t.encode("utf-8", "replace").split() for t in texts]
    new = list({w for words in split for w in words if w not in known})
    encoded = tokenizer.encode_batch_fast([w.decode("utf-8") for w in new], add_special_tokens=False)
    known.update(zip(new, (np.array(e.ids, dtype="<u4").tobytes() for e in encoded)))
    return [b"".join(map(known.__getitem__, words)) for words in split]


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise ``text``, end it with ``end_id``, and cut what is longer than ``capacity``.

    Returns ``key, piece, start, length, ids`` with ids as little-endian 32-bit integers.
    ``tokenizer`` is the path of a tokenizer file that the driver can read. A null text
    counts as empty: its one piece is the end id. Repeated rows give repeated pieces.
    """
    with open(os.fspath(tokenizer), encoding="utf-8") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())
    end, width = np.array([end_id], dtype="<u4").tobytes(), 4 * capacity

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, at = batch["key"], 0
            for run in text_runs(batch["text"].fillna("").tolist()):
                whole = [ids + end for ids in encode_words(run, content.value)]
                counts = np.array([-(-len(ids) // width) for ids in whole])
                pieces = [ids[s: s + width] for ids in whole for s in range(0, len(ids), width)]
                piece = np.arange(len(pieces)) - np.repeat(np.cumsum(counts) - counts, counts)
                yield pd.DataFrame({
                    "key": keys.iloc[at: at + len(run)].repeat(counts).to_numpy(), "piece": piece.astype("int32"),
                    "start": piece * capacity, "length": [len(p) // 4 for p in pieces], "ids": pieces})
                at += len(run)

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInPandas(cut, f"key {kind}, piece int, start long, length long, ids binary").withColumnRenamed("key", key)


@dataclass(frozen=True)
class Placement:
    """Pieces of one ``length``, from place ``first`` in their order, ``each`` to a sequence,
    laid from ``offset`` on into sequences numbered from ``sequence``."""

    length: int
    first: int
    sequence: int
    each: int
    offset: int


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Placement]:
    """Place all pieces, given how many there are of each length from 1 to ``capacity``."""
    left = dict(counts)
    plan: list[Placement] = []
    gaps: list[int] = []
    open_at: dict[int, list[tuple[int, int]]] = defaultdict(list)
    opened = 0

    def leave(gap: int, first: int, number: int) -> None:
        if gap and number:
            if not open_at[gap]:
                insort(gaps, gap)
            open_at[gap].append((first, number))

    def put(length: int, each: int, first: int, number: int, gap: int) -> int:
        plan.append(Placement(length, counts[length] - left[length], first, each, capacity - gap))
        left[length] -= each * number
        return gap - each * length

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        longest = large[-1]
        at = bisect_left(large, capacity - longest + 1) - 1
        if at == len(large) - 1 and left[longest] == 1:
            at -= 1
        partner = large[at] if at >= 0 else None
        if partner is None:
            number = left[longest]
            gap = put(longest, 1, opened, number, capacity)
        elif partner == longest:
            number = left[longest] // 2
            gap = put(longest, 2, opened, number, capacity)
        else:
            number = min(left[longest], left[partner])
            gap = put(partner, 1, opened, number, put(longest, 1, opened, number, capacity))
        leave(gap, opened, number)
        opened += number
        large = [length for length in large if left[length]]

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                gap, first, number = capacity, opened, -(-left[length] // (capacity // length))
                opened += number
            else:
                gap = gaps[at]
                first, number = open_at[gap].pop()
                if not open_at[gap]:
                    del gaps[at]
            each = min(gap // length, left[length])
            filled = min(number, left[length] // each)
            rest = put(length, each, first, filled, gap)
            leave(gap, first + filled, number - filled)
            leave(rest, first, filled)
    return plan


def pack_sequences(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, its place there, without gaps from 0.

    Pass narrow rows: they are shuffled. Rows whose length is null, below 1 or above
    ``capacity`` get no place (nulls). Equal rows are packed like others. Columns named
    ``sequence_id`` or ``offset`` are replaced.
    """
    size = F.when(F.col(length).between(1, capacity), F.col(length).cast("long")).otherwise(0)
    rows = checkpoint(pieces.drop("sequence_id", "offset").withColumn("_length", size))
    rows = rows.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})
    counts = {r[0]: r[1] for r in rows.filter("_length > 0").groupBy("_length").count().collect()}
    plan = sorted(plan_sequences(counts, capacity), key=lambda p: (p.length, p.first))
    # One sorted key finds the placement of a piece: its length, then its place among equals.
    starts = np.array([(p.length << 44) + p.first for p in plan], dtype=np.int64)
    table = np.array([(p.first, p.sequence, p.each, p.offset) for p in plan], dtype=np.int64).reshape(-1, 4)
    shared = rows.sparkSession.sparkContext.broadcast((starts, table))

    @F.pandas_udf("sequence_id long, offset long")
    def locate(lengths: pd.Series, places: pd.Series) -> pd.DataFrame:
        starts, table = shared.value
        n, r = lengths.to_numpy(), places.to_numpy()
        if not len(starts):
            return pd.DataFrame({"sequence_id": [None] * len(n), "offset": [None] * len(n)}, dtype="Int64")
        first, sequence, each, offset = table[np.maximum(np.searchsorted(starts, (n << 44) + r, side="right") - 1, 0)].T
        found = pd.DataFrame({"sequence_id": sequence + (r - first) // each, "offset": offset + (r - first) % each * n})
        return found.astype("Int64").where(pd.Series(n > 0))

    placed = place_rows(rows, ["_length"], "_part", ["_row"], "_place")
    return (placed.withColumn("_at", locate("_length", "_place")).select("*", "_at.sequence_id", "_at.offset")
            .drop("_at", "_length", "_part", "_row", "_place"))
