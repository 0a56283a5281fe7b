"""Finding and sanitising personal data, including terms that give it away.

Patterns find the protected entities themselves: e-mail addresses, network
addresses, payment cards and phone numbers. Removing those alone can leave a name
or an account label that points to the same person, so the corpus is asked how
much each term tells about an entity: of the documents that hold the term, in
what share does it stand beside that entity? A term above the disclosure limit is
treated as personal data in every document, with or without the entity.

Copies of one document would make all its words look telling. A term therefore has to
stand beside its entity in several texts that are no near-copies of each other. What
counts is the whole text, not the words beside the entity: a signature is the same under
every letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalis.llm.components import connected_components
from natalis.llm.expressions import bind, find_spans, in_order, replace_spans
from natalis.operators.joins import join_small
from natalis.sources.tables import checkpoint

# Each pattern starts only where the run of its first characters starts, and keeps
# what it has taken, so long unbroken texts are read once.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
ADDRESS = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone", "term")

# Words to each side of an entity that count as standing beside it.
REACH = 5
# A word as it is compared: its run of letters, digits, hyphens and apostrophes.
WORD = r"[\p{L}\p{N}][\p{L}\p{N}'-]*+"

# Near-copies are found by their runs of RUN words. Texts that share a part s of their runs
# agree in a band with probability s ** BAND_VALUES: nearly all pairs that share four fifths
# agree in at least one, and of those that share a tenth one in a hundred does.
RUN, BANDS, BAND_VALUES = 5, 8, 3


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def worth(d: Column, i: Column) -> Column:
        v = d.cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
        return F.when(v > 9, v - 9).otherwise(v)

    values = F.transform(F.split(F.reverse(digits), "(?!^)(?!$)"), worth)
    return F.aggregate(values, F.lit(0), lambda a, v: a + v) % 10 == 0


def find_entities(text: Column) -> Column:
    """``array<struct<start, end, rank, kind, hit>>`` of the protected entities in
    ``text``, sorted by start, then kind. A null text has none."""
    whole = F.coalesce(text, F.lit(""))

    def tagged(spans: Column, rank: int) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), F.lit(rank).alias("rank"),
            F.lit(KINDS[rank]).alias("kind"), s["hit"].alias("hit")))

    def in_range(s: Column) -> Column:
        return F.forall(F.split(s["hit"], r"\."), lambda p: bind(F.regexp_replace(p, "^0+", ""), lambda v: (
            F.length(v) <= 3) & (F.coalesce(v.try_cast("int"), F.lit(0)) <= 255)))

    cards = F.filter(find_spans(whole, CARD), lambda s: bind(_digits(s["hit"]), lambda d: F.when(
        F.length(d).between(12, 19), _passes_luhn(d)).otherwise(False)))
    phones = F.filter(find_spans(whole, PHONE), lambda s: F.length(_digits(s["hit"])).between(9, 15))
    return in_order(F.concat(
        tagged(find_spans(whole, EMAIL), 0), tagged(F.filter(find_spans(whole, ADDRESS), in_range), 1),
        tagged(cards, 2), tagged(phones, 3)))


def _terms(text: Column) -> Column:
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower))


def _beside(entity: Column) -> Column:
    """The distinct terms within REACH words of an entity in column ``text``."""
    # Words end at white space; one more than REACH is cut off, as it may be incomplete.
    width, space = 40 * REACH, r"[\x20\x09-\x0D]+"
    text = F.col("text")
    before = F.substring(text, F.greatest(entity["start"] - width, F.lit(0)) + 1, F.least(entity["start"], F.lit(width)))
    after = F.substring(text, entity["end"] + 1, F.lit(width))
    near = F.concat(F.slice(F.reverse(F.split(before, space)), 1, REACH + 1), F.slice(F.split(after, space), 1, REACH + 1))
    return _terms(F.array_join(near, " "))


def _bands(text: Column) -> Column:
    """``BANDS`` hashes of ``text``, each of the smallest of its runs in ``BAND_VALUES`` random orders."""
    def least(runs: Column, order: int) -> Column:
        return F.array_min(F.transform(runs, lambda run: run.bitwiseXOR(F.xxhash64(F.lit(order)))))

    def of_runs(runs: Column) -> Column:
        return F.array(*(F.xxhash64(F.lit(band), *(least(runs, band * BAND_VALUES + i) for i in range(BAND_VALUES)))
                         for band in range(BANDS)))

    def runs(words: Column) -> Column:
        last = F.greatest(F.size(words) - RUN, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda at: F.xxhash64(*(F.get(words, at + i) for i in range(RUN))))

    words = F.regexp_extract_all(F.lower(text), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    return bind(bind(words, runs), of_runs)


def near_copies(banded: DataFrame) -> DataFrame:
    """``doc, family`` for each ``doc`` that has a near-copy; ``banded`` has ``doc, bands``.

    Each text is linked with the first one of every band it agrees in, so a large group of
    copies gives a few links for each of them and never all pairs.
    """
    bands = banded.select("doc", F.explode("bands").alias("band"))
    first = bands.groupBy("band").agg(F.min("doc").alias("first"), F.count("*").alias("texts")).filter("texts > 1")
    links = bands.join(first, "band").select("doc", "first")
    return connected_components(links, "doc", "first").select(F.col("node").alias("doc"), F.col("root").alias("family"))


def disclosing_terms(docs: DataFrame, disclosure: float = 0.8, texts: int = 3,
                     max_broadcast_rows: int = 100_000) -> DataFrame:
    """Terms that reveal a protected entity: ``term, beside, held``.

    ``docs`` has ``text`` and its ``entities``. Equal texts count once. ``beside``
    counts the texts where the term stands within ``REACH`` words of the entity,
    ``held`` all that hold the term. A term is returned when their ratio is at least
    ``disclosure`` and it stands beside the entity in at least ``texts`` texts, near-copies
    counted once; a term that reveals several entities is returned once.
    """
    key = F.xxhash64("text").alias("doc")
    scanned = checkpoint(docs.select(key, bind(F.col("entities"), lambda found: F.when(F.size(found) > 0, F.struct(
        _bands(F.col("text")).alias("bands"),
        F.transform(found, lambda e: F.struct(F.md5(F.lower(e["hit"])).alias("entity"), _beside(e).alias("around"))).alias("near")
    ))).alias("found")).filter("found is not null").dropDuplicates(["doc"]))
    pairs = checkpoint(scanned.select("doc", F.explode("found.near").alias("e"))
                       .select("doc", "e.entity", F.explode("e.around").alias("term")).distinct())
    # A term that stands beside many entities tells little about one: these texts alone
    # bring common words below the limit, before the whole corpus is counted.
    anywhere = pairs.groupBy("term").agg(F.count_distinct("doc").alias("anywhere"))
    likely = checkpoint(pairs.groupBy("term", "entity").agg(F.count("*").alias("beside")).filter(F.col("beside") >= texts)
                        .join(anywhere, "term").filter(F.col("beside") >= disclosure * F.col("anywhere")).drop("anywhere"))
    members = checkpoint(join_small(pairs, likely, ["term", "entity"], "inner", max_broadcast_rows))
    banded = scanned.join(members.select("doc").distinct(), "doc", "left_semi").select("doc", "found.bands")
    family = F.coalesce("family", "doc")
    candidates = checkpoint(
        members.join(near_copies(banded), "doc", "left").groupBy("term", "entity", "beside")
        .agg(F.count_distinct(family).alias("texts")).filter(F.col("texts") >= texts)
        .groupBy("term").agg(F.max("beside").alias("beside")))
    # Only the candidates are counted over the corpus; other words go before the shuffle.
    words = docs.select(key, F.explode(_terms(F.col("text"))).alias("term"))
    held = (join_small(words, candidates.select("term"), "term", "left_semi", max_broadcast_rows)
            .groupBy("term").agg(F.count_distinct("doc").alias("held")))
    return candidates.join(held, "term").filter(F.col("beside") >= disclosure * F.col("held"))


def find_private_data(docs: DataFrame, text: str = "text", disclosure: float = 0.8, texts: int = 3,
                      max_broadcast_rows: int = 100_000) -> DataFrame:
    """``docs`` with ``spans``: all personal data in ``text``, by start, then kind.

    ``spans`` is ``array<struct<start, end, rank, kind, hit>>`` in code points, end
    exclusive: the pattern finds, and as kind ``term`` the terms that the corpus shows
    to reveal an entity. A null text counts as empty and has no spans; repeated rows
    get equal spans; an empty table gives an empty result. A column already called
    ``spans`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    scanned = docs.select(whole.alias("text"), find_entities(whole).alias("entities"))
    terms = checkpoint(disclosing_terms(scanned, disclosure, texts, max_broadcast_rows))
    words = docs.select(F.xxhash64(whole).alias("_doc"), F.explode(_terms(whole)).alias("term"))
    telling = (join_small(words, terms.select("term"), "term", "inner", max_broadcast_rows)
               .groupBy("_doc").agg(F.collect_set("term").alias("_terms")))

    def with_terms(known: Column) -> Column:
        found = F.filter(find_spans(whole, WORD), lambda s: F.array_contains("_terms", F.lower(s["hit"])) & ~F.exists(
            known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
        return in_order(F.concat(known, F.transform(found, lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), F.lit(4).alias("rank"), F.lit(KINDS[4]).alias("kind"),
            s["hit"].alias("hit")))))

    joined = join_small(docs.withColumn("_doc", F.xxhash64(whole)), checkpoint(telling), "_doc", "left", max_broadcast_rows)
    return joined.withColumn("spans", bind(find_entities(whole), lambda known: F.when(
        F.col("_terms").isNull(), known).otherwise(with_terms(known)))).drop("_doc", "_terms")


def sanitise(found: DataFrame, text: str = "text") -> DataFrame:
    """The result of :func:`find_private_data` with each span in ``text`` generalised
    to its kind, such as ``[EMAIL]``; a null text stays null."""
    return found.withColumn(text, replace_spans(
        F.col(text), F.col("spans"), lambda s: F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))))
