"""Study-text preparation: cleaning, page documents, chunking, context assembly.

Cleaning is one chain of JVM regular expressions. Chunking needs an ordered,
recursive walk over each text, so it runs per row inside ``mapInPandas`` with
one output row per chunk and no shuffle.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalis.functions import codes

WHITESPACE = r"(?U)\s+"


def _java_quote(s: str) -> str:
    return "\\Q" + s + "\\E"


def clean_text(text: Column, phrases=codes.HEADING_PHRASES) -> Column:
    """Collapse Unicode white space, delete heading phrases as whole words in any
    letter case, lowercase, collapse again and trim."""
    collapsed = F.regexp_replace(text, WHITESPACE, " ")
    pattern = "(?iU)\\b(?:" + "|".join(_java_quote(p) for p in phrases) + ")\\b"
    removed = F.regexp_replace(collapsed, pattern, "")
    return F.trim(F.regexp_replace(F.lower(removed), WHITESPACE, " "))


def pages_as_documents(pages: DataFrame) -> DataFrame:
    """Page text with its stored metadata (which carries ``source`` and
    ``page``); the key is ``source#page``."""
    return pages.select(
        "page_id",
        F.concat(F.col("source"), F.lit("#"), F.col("page").cast("string")).alias("doc_key"),
        "text",
        "metadata",
    )


# ---------------------------------------------------------------- chunking

SEPARATORS = ("\n\n", "\n", " ", "")


def _pieces(text: str, sep: str) -> list[str]:
    if sep == "":
        return list(text)
    parts = text.split(sep)
    out = [parts[0]] + [sep + p for p in parts[1:]]
    return [p for p in out if p]


def _merge(pieces: list[str], size: int, overlap: int) -> list[str]:
    chunks, window, total = [], [], 0
    for p in pieces:
        n = len(p)
        if total + n > size and window:
            chunk = "".join(window).strip()
            if chunk:
                chunks.append(chunk)
            while total > overlap or (total + n > size and total > 0):
                total -= len(window[0])
                window = window[1:]
        window.append(p)
        total += n
    chunk = "".join(window).strip()
    if chunk:
        chunks.append(chunk)
    return chunks


def _split(text: str, separators, size: int, overlap: int) -> list[str]:
    sep, rest = separators[-1], []
    for i, s in enumerate(separators):
        if s == "":
            sep, rest = "", []
            break
        if s in text:
            sep, rest = s, list(separators[i + 1:])
            break
    out, good = [], []
    for piece in _pieces(text, sep):
        if len(piece) < size:
            good.append(piece)
            continue
        if good:
            out.extend(_merge(good, size, overlap))
            good = []
        out.extend(_split(piece, rest, size, overlap) if rest else [piece])
    if good:
        out.extend(_merge(good, size, overlap))
    return out


def split_text(text: str, size: int = 2000, overlap: int = 200, separators=SEPARATORS) -> list[tuple[int, str]]:
    """Chunks of at most ``size`` characters with about ``overlap`` shared, cut at
    the first of blank line, newline, space or character that occurs, with the
    separator kept at the start of the next piece. Returns (start_index, chunk);
    each chunk is searched in the text after the previous chunk's start.
    """
    if not text:
        return []
    out, prev = [], -1
    for chunk in _split(text, list(separators), size, overlap):
        start = text.find(chunk, prev + 1)
        if start < 0:
            start = text.find(chunk)
        out.append((start, chunk))
        prev = start
    return out


CHUNK_SCHEMA = "page_id bigint, chunk_no int, source string, page int, metadata_json string, start_index int, text string"


def chunk_pages(pages: DataFrame, size: int = 2000, overlap: int = 200) -> DataFrame:
    """One row per chunk of each page, with its number, start offset and the
    page's source, page number and metadata. Runs where the pages are."""
    src = pages.select("page_id", "source", "page", F.to_json("metadata").alias("metadata_json"), "text")

    def run(batches):
        for pdf in batches:
            rows = []
            for r in pdf.itertuples(index=False):
                for i, (start, chunk) in enumerate(split_text(r.text or "", size, overlap)):
                    rows.append((r.page_id, i, r.source, r.page, r.metadata_json, start, chunk))
            yield pd.DataFrame(rows, columns=["page_id", "chunk_no", "source", "page", "metadata_json", "start_index", "text"])

    chunks = src.mapInPandas(run, CHUNK_SCHEMA)
    return chunks.select(
        "page_id", "chunk_no", "source", "page",
        F.from_json("metadata_json", "map<string,string>").alias("metadata"),
        "start_index", "text",
    )


def assemble_context(df: DataFrame, group_cols, order_cols, text_col: str = "text", sep: str = "\n\n") -> DataFrame:
    """Join each group's texts in order with ``sep``; empty texts take part."""
    ordered = F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in order_cols], F.col(text_col).alias("_t"))))
    return df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("pages"),
        F.array_join(F.transform(ordered, lambda s: s["_t"]), sep).alias("context"),
    )


def python_clean_text(text: str, phrases=codes.HEADING_PHRASES) -> str:
    """The same cleaning in Python, for texts outside Spark (for example one question)."""
    s = re.sub(r"\s+", " ", text)
    s = re.sub(r"(?i)\b(?:" + "|".join(re.escape(p) for p in phrases) + r")\b", "", s)
    return re.sub(r"\s+", " ", s.lower()).strip()
