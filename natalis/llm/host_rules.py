"""Quality rules for documents that take the record of their host into account.

Every document is measured once and fails a rule when a measure passes the rule's
limit. Failures are counted by host and shrunk with a beta prior fitted to all
hosts, so that a host with three documents is not condemned for one of them. Where
a host fails a rule as a habit, its documents are held to the rule's strict limit.
A document that stays clear of the limits is kept whatever its host.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalis.llm.expressions import bind
from natalis.llm.site_rates import fit_prior
from natalis.llm.text_measures import SYMBOLS, count_characters, lines_with_words, words, words_in_repeats
from natalis.operators.joins import join_small
from natalis.sources.tables import checkpoint

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# Rule: (share of a document, limit, strict limit at hosts that fail the rule as a habit).
RULES = {
    "symbols": ("m.n_symbols / m.n_words", 0.1, 0.05),
    "duplicate_lines": ("m.n_dup_lines / m.n_lines", 0.3, 0.2),
    "capitals": ("m.n_capitals / m.word_chars", 0.5, 0.3),
}
# Shrunk share of failing documents from which a host fails a rule as a habit.
HABIT = 0.5


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the struct ``m`` of what the rules need; a null text counts as empty."""
    whole = F.coalesce(F.col(text), F.lit(""))
    bare = F.regexp_replace(whole, r"[\x20\x09-\x0D]+", "")
    return docs.withColumn("m", bind(words(whole), lambda w: bind(lines_with_words(whole), lambda lines: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(bare).cast("long").alias("word_chars"),
        count_characters(whole, SYMBOLS).alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        words_in_repeats(w).alias("n_repeat_words"),
        F.size(lines).cast("long").alias("n_lines"),
        F.length(F.regexp_replace(whole, r"\P{Lu}+", "")).cast("long").alias("n_capitals")))))


def host_record(measured: DataFrame, host: str) -> DataFrame:
    """Per host: ``documents`` and, for each rule, the shrunk share that fails it.

    Documents without a host form one host of their own.
    """
    failures = [F.sum(F.expr(f"{share} > {limit}").cast("double")).alias(rule) for rule, (share, limit, _) in RULES.items()]
    counted = checkpoint(measured.filter("m.n_words > 0").groupBy(F.col(host).alias("host")).agg(F.count("*").alias("documents"), *failures))
    priors = {rule: fit_prior(counted.na.fill(0.0, [rule]), rule, "documents") for rule in RULES}
    return counted.select("host", "documents", *[
        priors[rule].shrink(F.coalesce(F.col(rule), F.lit(0.0)), F.col("documents")).alias(rule) for rule in RULES])


def apply_host_rules(measured: DataFrame, host: str = "source", max_broadcast_rows: int = 100_000) -> DataFrame:
    """The result of :func:`measure` with ``base_failed``, ``strict`` (the rules that the
    document's host fails as a habit) and ``kept``.

    Only hosts with a habit are joined back. Repeated rows get equal verdicts; an empty
    text fails; an empty table gives an empty result.
    """
    habits = host_record(measured, host).select(
        F.coalesce("host", F.lit("")).alias("_host"), F.col("host").isNull().alias("_none"),
        F.filter(F.array(*[F.when(F.col(rule) >= HABIT, F.lit(rule)) for rule in RULES]), lambda r: r.isNotNull()).alias("strict"),
    ).filter(F.size("strict") > 0)
    keyed = measured.withColumns({"_host": F.coalesce(F.col(host).cast("string"), F.lit("")), "_none": F.col(host).isNull()})
    joined = join_small(keyed.drop("strict"), habits, ["_host", "_none"], "left", max_broadcast_rows)
    base = F.expr(f"m.n_words < {MIN_WORDS} or 100 * m.n_repeat_words > {MAX_REPEATED_PERCENT} * m.n_words")
    strict = F.coalesce("strict", F.array().cast("array<string>"))
    failed = reduce(or_, [F.coalesce(F.expr(share) > F.when(F.array_contains(strict, rule), tight).otherwise(limit), F.lit(False))
                          for rule, (share, limit, tight) in RULES.items()])
    return joined.withColumns({"base_failed": base, "strict": strict, "kept": ~(base | failed)}).drop("_host", "_none")
