"""Main text of web pages, found by agreement among the pages of a host.

Pages of one site share a template, so a container has the same role in most of them.
Containers are named by their path of tags and classes, with numbers generalised, so that
``div.post-17`` and ``div.post-18`` agree. Every page scores its containers by how much of
their text is not links, Spark counts the votes by host and path, and every page is then
extracted again: it keeps the text of all winning containers, wherever they stand. A
container that no other page of the host has is judged by its own page.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalis.operators.joins import join_small
from natalis.sources.tables import checkpoint

# Elements that never belong to the article, and words that say so as a class, id or role.
FURNITURE = frozenset("nav header footer aside form menu dialog button select iframe object svg template head".split())
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted related "
    "respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# Words that a furniture name may hold besides, as in "sidebar-left" or "site-footer".
PLACE_WORDS = frozenset(
    "area bar block bottom box button buttons container global inner item items left links list main outer page post primary "
    "right secondary section site top wrap wrapper".split())
# Elements that hold the article whatever their names say.
ARTICLE = frozenset("html body main article".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset("html body main article section div table".split()) | FURNITURE
BLOCKS = CONTAINERS | HEADINGS | frozenset(
    "address blockquote center dd details dl dt fieldset figcaption figure hr li ol p pre summary tbody td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|textarea|title)\b.*?(?:</\1\s*>|\Z)"
    # An unclosed tag or quote takes the rest of the page, so no part of it is tried again.
    r"|<(/?)([a-z][^\s/>]*)((?:=\s*\"[^\"]*(?:\"|\Z)|=\s*'[^']*(?:'|\Z)|[^>])*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)", re.I | re.S)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
# Elements nested deeper than this count as standing side by side.
MAX_DEPTH = 256


class Block(NamedTuple):
    """A block of text: the path of its container, its length without links, its heading's
    level (0 for other text, half a level more for a link), and the named furniture around it."""

    path: str
    text: str
    weight: int
    level: float
    named: tuple[int, ...]


def names_furniture(name: str) -> bool:
    """Whether a class, id or role names furniture as a whole."""
    words = set(re.split(r"[^a-z]+", name.lower())) - {""}
    return not FURNITURE_WORDS.isdisjoint(words) and words <= FURNITURE_WORDS | PLACE_WORDS


def find_title(blocks: list[Block]) -> Block | None:
    """The first heading of the highest level."""
    return min((b for b in blocks if b.level), key=lambda b: b.level, default=None)


def read_blocks(html: str) -> list[Block]:
    """The page's blocks of text outside its furniture.

    White space within a block becomes one space. An element that only its name makes
    furniture is kept if it holds most of the page's unlinked text. Advertisements and
    comments can outweigh a short article, so it must also hold the title, or all text
    but headings.
    """
    blocks: list[Block] = []
    # Open elements: name, container path, whether it or one around it is furniture by its
    # kind, and the numbers of those around it that are by their name.
    stack: list[tuple[str, str, bool, tuple[int, ...]]] = [("", "", False, ())]
    n_named = 0
    text: list[str] = []
    linked = 0
    heading = 0

    def flush() -> None:
        nonlocal linked
        if text:
            whole = " ".join(unescape("".join(text)).split())
            if whole:
                level = heading + 0.5 * (2 * linked > len(whole)) if heading else 0
                blocks.append(Block(stack[-1][1], whole, len(whole) if heading else max(len(whole) - 2 * linked, 0), level, stack[-1][3]))
            text.clear()
            linked = 0

    def close(name: str) -> None:
        # An end tag does not reach out of the container it stands in, unless it ends one.
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] == name:
                del stack[i:]
                return
            if stack[i][0] in CONTAINERS and name not in CONTAINERS:
                return

    at = 0
    for tag in _MARKUP.finditer(html):
        if tag.start() > at and (not stack[-1][2] or heading):
            piece = html[at: tag.start()]
            text.append(piece)
            if any(e[0] == "a" for e in stack[-3:]):
                linked += len(piece)
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name in BLOCKS:
            flush()
        elif name == "br":
            text.append(" ")
        if tag[2]:
            close(name)
            heading = 0 if name in HEADINGS else heading
        elif name not in VOID:
            if name in BLOCKS:
                close("p")
            _, path, furniture, around = stack[-1]
            # The title may stand in a header of the article's own.
            if name in BLOCKS:
                titled = name in HEADINGS and (not furniture or stack[-1][0] == "header" and "article" in path)
                heading = int(name[1]) if titled else 0
            classes = ""
            if tag[4]:
                named = [(m[1].lower(), m[2] or m[3] or m[4] or "") for m in _NAMES.finditer(tag[4])]
                if name not in ARTICLE and any(names_furniture(one) for _, value in named for one in value.split()):
                    around += (n_named,)
                    n_named += 1
                furniture = furniture or bool(_HIDDEN.search(tag[4]))
                classes = "".join(sorted("." + re.sub(r"\d+", "#", c) for kind, value in named if kind == "class" for c in value.split()))
            if name in CONTAINERS:
                path = f"{path}>{name}{classes}"
            if len(stack) < MAX_DEPTH:
                stack.append((name, path, furniture or name in FURNITURE, around))
    if not stack[-1][2]:
        text.append(html[at:])
    flush()

    held, plain = [0] * n_named, [0] * n_named
    for block in blocks:
        for i in block.named:
            held[i] += block.weight
            plain[i] += 0 if block.level else block.weight
    half, all_plain = sum(b.weight for b in blocks) / 2, sum(b.weight for b in blocks if not b.level)
    # The title is sought outside named furniture first, which may have headings of its own.
    title = find_title([b for b in blocks if not b.named]) or find_title(blocks)
    kept = {i for i in range(n_named) if held[i] > half and (title is None or i in title.named or plain[i] == all_plain)}
    return [b for b in blocks if kept.issuperset(b.named)]


def score_containers(blocks: list[Block]) -> dict[str, int]:
    """For each container with text of its own, how much more of it is text than links."""
    scores: dict[str, int] = defaultdict(int)
    for block in blocks:
        scores[block.path] += block.weight or -len(block.text)
    return scores


def text_of(blocks: list[Block], votes: dict[str, bool]) -> str:
    """The blocks whose container wins by ``votes``, or by its own score where it has none."""
    own = score_containers(blocks)
    return "\n\n".join(b.text for b in blocks if votes.get(b.path, own[b.path] >= 0))


def extract_pages(pages: DataFrame, html: str = "html", url: str = "url", max_broadcast_rows: int = 100_000) -> DataFrame:
    """``pages`` with ``text``, the main text of each page; empty if it has none.

    A null page counts as empty. Pages without a host in their url agree among themselves.
    All other columns and rows stay; a column called ``text`` is replaced.
    """
    @F.pandas_udf("array<struct<path string, wins boolean>>")
    def ballot(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"path": p, "wins": s >= 0} for p, s in score_containers(read_blocks(t)).items()] if t else [])

    @F.pandas_udf("string")
    def extraction(texts: pd.Series, votes: pd.Series) -> pd.Series:
        found = [text_of(read_blocks(t), {v["path"]: v["wins"] for v in vs} if vs is not None else {}) if t else "" for t, vs in zip(texts, votes)]
        return pd.Series(found, dtype=object)

    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    share = F.avg(F.col("wins").cast("int"))
    # Only what a page would not decide by itself: containers that its own host disagrees on.
    disputed = (pages.select(host.alias("_host"), F.inline(ballot(html))).groupBy("_host", "path")
                .agg((share >= 0.5).alias("wins"), share.alias("share")).filter("share not in (0, 1)"))
    verdicts = checkpoint(disputed.groupBy("_host").agg(F.collect_list(F.struct("path", "wins")).alias("_votes")))
    joined = join_small(pages.drop("text").withColumn("_host", host), verdicts, "_host", "left", max_broadcast_rows)
    return joined.withColumn("text", extraction(html, "_votes")).drop("_host", "_votes")
