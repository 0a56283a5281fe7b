"""The distinct word shingles of texts, as sorted hashes, and how rare their word pairs are."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame

from natalis.llm.text_batches import text_runs

SEED = 42
# Word pairs share this many counters, by hash.
PAIR_SLOTS = 1 << 24
_SLOTS_IN_ROW = 1 << 12
_FACTORS = np.random.default_rng(SEED).integers(1 << 62, 1 << 63, 16, dtype=np.uint64) | np.uint64(1)


class ShingleSet(NamedTuple):
    """Distinct shingles in rising order, and the class of each one's rarest word pair."""

    values: np.ndarray
    rarity: np.ndarray

    @property
    def name(self) -> int:
        """A hash of the whole set, as a signed long; equal sets have equal names."""
        return int(np.uint64(xxhash.xxh3_64_intdigest(self.values.tobytes(), SEED)).astype(np.int64))


def _word_hashes(texts: list[str | None]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The hash of each distinct word, and each text's words as places among them."""
    known: dict[bytes, int] = {}
    texts_words = [(t or "").encode("utf-8", "replace").lower().split() for t in texts]
    codes = [np.array([known.setdefault(w, len(known)) for w in words], dtype=np.int64) for words in texts_words]
    return np.array([xxhash.xxh3_64_intdigest(w, SEED) for w in known], dtype=np.uint64), codes


def _pair_slots(words: np.ndarray) -> np.ndarray:
    """The counter of each pair of neighbouring words, given their hashes in order; a
    text of one word is paired with itself."""
    first, second = (words[:-1], words[1:]) if len(words) > 1 else (words, words)
    mixed = first * _FACTORS[0] + second * _FACTORS[1]
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(PAIR_SLOTS)).astype(np.int64)


def shingle_sets(texts: list[str | None], width: int, classes: np.ndarray | None = None) -> Iterator[ShingleSet]:
    """The set of each text: runs of ``width`` words, or all its words if it has fewer.

    Letters A-Z count as lower case, and a text without words has an empty set. Shingles are
    64-bit hashes of their words in order. ``classes`` gives the class of each pair's counter.
    """
    for run in text_runs([t or "" for t in texts]):
        hashes, codes = _word_hashes(run)
        for words in codes:
            if not len(words):
                yield ShingleSet(np.zeros(0, np.uint64), np.zeros(0, np.uint8))
                continue
            size, h = min(width, len(words)), hashes[words]
            count = len(words) - size + 1
            mixed = np.full(count, size, dtype=np.uint64)
            for k in range(size):
                mixed = mixed + h[k: k + count] * _FACTORS[k % len(_FACTORS)] ** np.uint64(1 + k // len(_FACTORS))
            mixed = (mixed ^ (mixed >> np.uint64(31))) * _FACTORS[0]
            rarity = np.zeros(count, np.uint8)
            if classes is not None:
                c = classes[_pair_slots(h)]
                rarity = c[:count]
                for k in range(1, size - 1):
                    rarity = np.minimum(rarity, c[k: k + count])
            values, first = np.unique(mixed ^ (mixed >> np.uint64(29)), return_index=True)
            yield ShingleSet(values, rarity[first])


def pair_classes(docs: DataFrame, text: str) -> np.ndarray:
    """For each counter the rounded logarithm of how many texts hold its word pairs, plus
    one: 1 means that one text alone does. Pairs that share a counter are counted together.

    The counts cover all texts; only their classes, one byte per counter, come to the driver.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(PAIR_SLOTS, dtype=np.int32)
        for batch in batches:
            for run in text_runs(batch[text].fillna("").tolist()):
                hashes, codes = _word_hashes(run)
                for words in codes:
                    if len(words):
                        held[np.unique(_pair_slots(hashes[words]))] += 1
        rows = held.reshape(-1, _SLOTS_IN_ROW)
        used = np.flatnonzero(rows.any(axis=1))
        for some in np.array_split(used, -(-len(used) // 256)) if len(used) else []:
            yield pd.DataFrame({"at": some.astype(np.int32), "counts": [row.tobytes() for row in rows[some]]})

    def classify(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(_SLOTS_IN_ROW, dtype=np.int64)
        for counts in rows["counts"]:
            total += np.frombuffer(counts, dtype=np.int32)
        classes = np.where(total, np.ceil(np.log2(np.maximum(total, 1))) + 1, 0).astype(np.uint8)
        return pd.DataFrame({"at": rows["at"].iloc[:1], "classes": [classes.tobytes()]})

    classes = np.zeros((PAIR_SLOTS // _SLOTS_IN_ROW, _SLOTS_IN_ROW), dtype=np.uint8)
    counted = docs.select(text).mapInPandas(count, "at int, counts binary").groupBy("at").applyInPandas(classify, "at int, classes binary")
    for row in counted.collect():
        classes[row["at"]] = np.frombuffer(row["classes"], dtype=np.uint8)
    return classes.ravel()
