"""Column expressions shared by the text operations, evaluated without Python."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches are numbered in blocks, so that a text with a million matches is not
# copied once per match.
_BLOCK = 256


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def find_spans(text: Column, pattern: str, group: int | None = None) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` in ``text``.

    Returns ``array<struct<start, end, hit[, part]>>``: positions in code points,
    ``end`` exclusive, the matched text, and the text of ``group`` when given.
    A null or unmatched text gives an empty array. ``pattern`` must not match the
    empty string.
    """
    fields = "start int, end int, hit string" + (", part string" if group is not None else "")
    empty = F.from_json(F.lit("[]"), f"array<struct<{fields}>>")
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    if group is None:
        hits = F.transform(hits, lambda h: F.struct(h.alias("hit")))
    else:
        hits = F.zip_with(hits, F.regexp_extract_all(text, F.lit(pattern), F.lit(group)),
                          lambda h, p: F.struct(h.alias("hit"), p.alias("part")))
    # The text between the matches fixes where each one starts.
    steps = F.filter(
        F.zip_with(F.split(text, pattern, -1), hits, lambda gap, h: F.struct(F.length(gap).alias("gap"), h.alias("h"))),
        lambda s: s["h"].isNotNull())

    def placed(at: Column, step: Column) -> Column:
        start = at + step["gap"]
        parts = [start.alias("start"), (start + F.length(step["h"]["hit"])).alias("end"), step["h"]["hit"].alias("hit")]
        return F.struct(*parts, *([step["h"]["part"].alias("part")] if group is not None else []))

    def one(acc: Column, step: Column) -> Column:
        return bind(placed(acc["at"], step),
                    lambda s: F.struct(s["end"].alias("at"), F.concat(acc["out"], F.array(s)).alias("out")))

    def block(acc: Column, steps_of_block: Column) -> Column:
        inner = F.aggregate(steps_of_block, F.struct(acc["at"].alias("at"), empty.alias("out")), one)
        return bind(inner, lambda r: F.struct(
            r["at"].alias("at"), F.concat(acc["out"], F.array(r["out"])).alias("out")))

    def number(all_steps: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(all_steps) - 1) / _BLOCK).cast("int")),
                             lambda b: F.slice(all_steps, b * _BLOCK + 1, F.lit(_BLOCK)))
        start = F.struct(F.lit(0).alias("at"), F.array(empty).alias("out"))
        return F.flatten(F.aggregate(blocks, start, block, lambda acc: acc["out"]))

    return F.when(text.rlike(pattern), bind(steps, number)).otherwise(empty)


def in_order(spans: Column) -> Column:
    """``spans`` by start, then by the rank of their kind."""
    keyed = F.transform(spans, lambda s: F.struct(s["start"], s["rank"], s.alias("span")))
    return F.transform(F.sort_array(keyed), lambda k: k["span"])


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined, in the order given."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def replace_spans(text: Column, spans: Column, mark: Callable[[Column], Column]) -> Column:
    """``text`` with every span replaced by ``mark(span)``.

    ``spans`` is sorted by start; where spans overlap, the earlier one is marked
    and the rest of the later one is cut.
    """
    def step(acc: Column, s: Column) -> Column:
        kept = F.substring(text, acc["at"] + 1, F.greatest(s["start"] - acc["at"], F.lit(0)))
        marked = F.when(s["start"] >= acc["at"], mark(s)).otherwise("")
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                        F.concat(acc["out"], F.array(F.concat(kept, marked))).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, start, step,
        lambda acc: F.concat(F.array_join(acc["out"], ""), F.substring(text, acc["at"] + 1, F.length(text)))))
