"""Counts of words, symbols, lines and repetition in a text, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from natalis.llm.expressions import bind

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
# Words in a row that make a repeated passage when they come twice.
WINDOW = 5


def words(text: Column) -> Column:
    """The runs of characters between white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def count_characters(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are among ``characters``."""
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def lines_with_words(text: Column) -> Column:
    return F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def words_in_repeats(found: Column) -> Column:
    """How many of the words ``found`` lie in a run of WINDOW words that occurs at
    least twice, every occurrence counted and overlaps counted once."""
    # Word by word: slice() would copy the whole array for every run.
    hashes = F.transform(F.sequence(F.lit(0), F.size(found) - WINDOW),
                         lambda i: F.xxhash64(*[F.get(found, i + k) for k in range(WINDOW)]))

    def covered(h: Column) -> Column:
        # Equal runs become neighbours once sorted.
        ordered = F.sort_array(F.transform(h, lambda v, i: F.struct(v.alias("v"), i.alias("i"))))
        repeated = bind(ordered, lambda s: F.sort_array(F.transform(
            F.filter(F.transform(s, lambda x, j: F.struct(x["i"].alias("i"), (
                F.coalesce(F.get(s, j - 1)["v"] == x["v"], F.lit(False)) |
                F.coalesce(F.get(s, j + 1)["v"] == x["v"], F.lit(False))).alias("again"))), lambda x: x["again"]),
            lambda x: x["i"])))
        return bind(repeated, lambda p: F.aggregate(
            F.transform(p, lambda at, j: F.least(F.coalesce(F.get(p, j + 1) - at, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0), lambda a, v: a + v))

    return F.when(F.size(found) <= WINDOW, 0).otherwise(bind(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))).cast("long")
