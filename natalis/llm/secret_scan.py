"""Finding and masking credentials in text.

Three patterns find credentials by their form (assignments, access keys, long
hexadecimal strings). A battery of randomness tests finds further ones by their
content: a key drawn at random uses its alphabet evenly and without order,
which words, paths and identifiers do not.

For each long unbroken token the encoding is inferred from its characters, and
its alphabet's symbols are numbered. Three tests then ask whether the token is
consistent with random symbols: chi-squared for even use of the alphabet, the
number of runs above and below the alphabet's middle, and lag-one serial
correlation. Short tokens pass such tests easily, so a token must also be
*unlike text*: its chance as text is compared with its chance as random symbols
of its encoding. Text is modelled by letter pairs and by changes between small
letters, capitals, digits and marks; random hexadecimal strings stand out by
lacking all other letters. Under text the ratio of the two chances falls below
``p`` with probability ``p`` at most, so it serves as a p-value at any length.
Those p-values are judged together over the whole corpus with the
Benjamini-Hochberg rule, for each encoding and range of lengths by itself, so the
expected share of false finds stays at ``false_discovery`` however many tokens
the corpus holds and whatever the rest of them look like.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natalis.llm.expressions import bind, find_spans, in_order, replace_spans

ASSIGN = (r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
# '=' only pads the end of a token, so the value after NAME= is a token of its own.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}+(?:={1,6}(?![A-Za-z0-9+/_=-]))?"
KINDS = ("assign", "access", "hex", "random")

# Inferred encodings: the characters a token may hold and its alphabet in order.
_DIGITS, _UPPER, _LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ENCODINGS = (
    ("^[0-9a-f]+$", _DIGITS + "abcdef"),
    ("^[0-9A-F]+$", _DIGITS + "ABCDEF"),
    ("^[A-Z2-7]+=*$", _UPPER + "234567"),
    ("^[0-9a-z]+$", _DIGITS + _LOWER),
    ("^[0-9A-Za-z]+$", _UPPER + _LOWER + _DIGITS),
    ("^[0-9A-Za-z+/]+=*$", _UPPER + _LOWER + _DIGITS + "+/"),
    ("^[0-9A-Za-z_-]+=*$", _UPPER + _LOWER + _DIGITS + "-_"),
)

# How rare each letter is at the start of a word, then after a, b, c and so on: a chance
# of 10 ** (-k / 8) is the k-th letter, from a = 0. Counted over English words and names
# in source code, and evened out so that no pair is very rare.
LETTER_PAIRS = (
    "kmkkkkooisqlmkkkskijnontsu pmllnpnsmvqikipmvhjgopspnv irnphqrskkuhqpipullnitttku isoqhqsimvkkqpgpvlnhmttuqv "
    "hqpleorshutnqokqunllmstsqv lrkkmlosovtimionphiirpqlpu irppjkrsgvukqogpvhmlkttuqv lrpqeqnkjvtlnklptiillstuqu "
    "gsqqerssivtoppiqvmnjottupv mokmllmspvrkkfinumijrpuqto htooerssmuqqqphovohojntusv lrnndqprhutmqmoounjnnolurv "
    "irplgjrshvtjrpjpvokkkstunv gmqpersskvtnmmjhvpmomtttrv jskiinjrlvqoqminvojhmptrqv nomknmpsoupkkgmlugmkkpnstu "
    "hrqogrsplvtjrpilvimjlttukv mtronrsspvnipnoqtnnncssutv isnnfqnsivoomkiqukkjnqsunv mtmqfprmivpoqollrojglssupv "
    "isnpgpshhvtoppjovillltrtkt mnnninpslvujjiokvhjhruuttv espqdrrsivuqppnrvooorttusv hspoirrifvsoqliqvilortpttv "
    "jqhphosrivunnpoiuonfrttqou mponkqnsmvtlnlmeumiirrntst itrpcqsskvtpqpkovpmorttups").split()
# Chance that a small letter, capital, digit or mark is followed by each of these in text.
KIND_CHANGES = ((0.85, 0.04, 0.02, 0.09), (0.31, 0.58, 0.04, 0.07), (0.18, 0.09, 0.65, 0.08), (0.77, 0.14, 0.06, 0.03))
_SYMBOLS = _LOWER + _UPPER + _DIGITS + "+/-_"


def _symbol_pairs() -> list[float]:
    """log10 chance in text of every symbol of _SYMBOLS after every other."""
    kinds = [0] * 26 + [1] * 26 + [2] * 10 + [3] * 4

    def chance(a: int, b: int) -> float:
        if kinds[b] < 2:
            # A capital after a small letter begins a word.
            before = 0 if kinds[a] > 1 or kinds[a] < kinds[b] else a % 26 + 1
            within = -(ord(LETTER_PAIRS[before][b % 26]) - ord("a")) / 8
        else:
            within = -math.log10(kinds.count(kinds[b]))
        return math.log10(KIND_CHANGES[kinds[a]][kinds[b]]) + within

    return [chance(a, b) for a in range(len(_SYMBOLS)) for b in range(len(_SYMBOLS))]


_TEXT_PAIRS = ",".join(f"{x:.3f}" for x in _symbol_pairs())
# Two-sided 0.1% point of the normal distribution, for the three randomness tests.
EXTREME = 3.29
# p-values are counted in steps of a hundredth of their decimal logarithm, down to 1e-100.
_STEPS_PER_DECADE, _DECADES = 100, 100


def _group(token: Column) -> Column:
    """The number of the token's encoding and range of lengths, which doubles from one to the next."""
    encoding = F.coalesce(*[F.when(token.rlike(p), F.lit(i)) for i, (p, _) in enumerate(ENCODINGS)])
    return encoding * 32 + F.floor(F.log2(F.length(token))).cast("int")


def _text_chance(token: Column) -> Column:
    """log10 p-value of ``token`` as written text; null unless it holds letters and
    digits, has a known encoding, and passes the three randomness tests."""
    body = F.regexp_replace(token, "=+$", "")
    alphabet = F.coalesce(*[F.when(token.rlike(p), F.lit(a)) for p, a in ENCODINGS])

    def judged(codes: Column, size: Column) -> Column:
        n = F.size(codes).cast("double")
        counts = F.transform(F.sequence(F.lit(1), size), lambda k: F.size(F.filter(codes, lambda c: c == k)).cast("double"))
        total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, v: a + v)
        successive = lambda f: F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1), f)
        middle = (size + 1) / 2.0
        squares = total(F.transform(counts, lambda c: c * c))
        # Wilson-Hilferty: the cube root of chi-squared over its degrees of freedom is near normal.
        free = size - 1.0
        chi = (F.pow((size / n * squares - n) / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
        turns = total(successive(lambda a, b: F.when((a > middle) != (b > middle), 1.0).otherwise(0.0)))
        runs = (turns - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        variance = (size * size - 1) / 12.0
        serial = total(successive(lambda a, b: (a - middle) * (b - middle))) / (variance * F.sqrt(n - 1))
        passes = (F.abs(chi) < EXTREME) & (F.abs(runs) < EXTREME) & (F.abs(serial) < EXTREME)
        # The first symbol counts the same in both.
        return F.when(passes, F.least(as_text() + (n - 1) * F.log10(size), F.lit(0.0)))

    def as_text() -> Column:
        places = F.transform(F.split(body, "(?!^)(?!$)"), lambda ch: F.instr(F.lit(_SYMBOLS), ch) - 1)
        table = F.split(F.lit(_TEXT_PAIRS), ",").cast("array<double>")
        return bind(places, lambda at: F.aggregate(
            F.zip_with(F.slice(at, 1, F.size(at) - 1), F.slice(at, 2, F.size(at) - 1), lambda a, b: a * len(_SYMBOLS) + b + 1),
            F.lit(0.0), lambda sum_, pair: sum_ + F.element_at(table, pair)))

    known = token.rlike("[0-9]") & token.rlike("[A-Za-z]") & alphabet.isNotNull()
    return F.when(known, bind(alphabet, lambda a: bind(
        F.transform(F.split(body, "(?!^)(?!$)"), lambda ch: F.instr(a, ch)), lambda codes: judged(codes, F.length(a)))))


def find_secrets(text: Column) -> Column:
    """Spans of all kinds in ``text`` with what the corpus-wide judgement needs.

    ``array<struct<start, end, rank, kind, chance, group, token>>`` sorted by start, then kind;
    ``chance`` is null for the three patterns and the log10 p-value of a token that
    may be random, which is judged among those of its ``group``. Tokens inside a pattern's span are not listed again.
    """
    whole = F.coalesce(text, F.lit(""))

    def tagged(spans: Column, rank: int, judged: bool = False) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), F.lit(rank).alias("rank"), F.lit(KINDS[rank]).alias("kind"),
            (_text_chance(s["hit"]) if judged else F.lit(None).cast("double")).alias("chance"),
            (_group(s["hit"]) if judged else F.lit(None).cast("int")).alias("group"),
            (F.xxhash64(s["hit"]) if judged else F.lit(None).cast("long")).alias("token")))

    assigned = F.filter(find_spans(whole, ASSIGN, 2), lambda s: F.length(s["part"]) >= 8)
    base = F.concat(tagged(assigned, 0), tagged(find_spans(whole, ACCESS), 1), tagged(find_spans(whole, HEX), 2))
    tokens = tagged(find_spans(whole, CANDIDATE), 3, True)
    return bind(base, lambda known: in_order(F.concat(known, F.filter(tokens, lambda t: t["chance"].isNotNull() & ~F.exists(
        known, lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"]))))))


def random_token_limit(found: DataFrame, spans: str, false_discovery: float = 0.01) -> dict[int, float]:
    """Largest log10 p-value that the Benjamini-Hochberg rule accepts in each group of tokens.

    A token that occurs many times is one test. The p-values are counted in fixed steps, so at most 10,001 counts a group are compared
    whatever the corpus size. Groups of which none is accepted are left out.
    """
    step = F.least(F.floor(-F.col("chance") * _STEPS_PER_DECADE), F.lit(_STEPS_PER_DECADE * _DECADES))
    counts = (found.select(F.explode(F.filter(spans, lambda s: s["chance"].isNotNull())).alias("s"))
              .select("s.group", "s.token", "s.chance").select("group", "token", step.alias("step")).distinct().groupBy("group", "step").count())
    # Steps run from the smallest p-value up; a step's upper end stands for all in it.
    group = Window.partitionBy("group")
    ranked = counts.select("group", "step", F.sum("count").over(group.orderBy(F.desc("step"))).alias("found"),
                           F.sum("count").over(group).alias("tests"))
    p = F.pow(F.lit(10.0), -F.col("step") / _STEPS_PER_DECADE)
    rows = ranked.filter(p * F.col("tests") <= false_discovery * F.col("found")).groupBy("group").agg(F.min("step").alias("step"))
    return {r["group"]: -r["step"] / _STEPS_PER_DECADE for r in rows.collect()}


def accepted(spans: Column, limits: dict[int, float]) -> Column:
    """The pattern spans and the random tokens at or below the limit of their group."""
    def within(s: Column) -> Column:
        return F.coalesce(*[F.when(s["group"] == group, s["chance"] <= limit) for group, limit in limits.items()], F.lit(False))

    return F.filter(spans, lambda s: s["chance"].isNull() | within(s))


def mask_secrets(docs: DataFrame, text: str = "text", false_discovery: float = 0.01) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[SECRET]``.

    All columns and rows stay. A null text stays null, an empty table stays empty,
    and repeated rows are masked alike. The corpus is read twice: once to judge the
    random tokens together, once to mask.
    """
    limits = random_token_limit(docs.select(find_secrets(F.col(text)).alias("spans")), "spans", false_discovery)
    spans = accepted(find_secrets(F.col(text)), limits)
    return docs.withColumn(text, bind(spans, lambda s: replace_spans(F.col(text), s, lambda _: F.lit("[SECRET]"))))
