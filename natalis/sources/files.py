"""File sources: registry files behind URLs, PDF files as page texts, plain-text documents.

Files are staged by tasks, one distinct address per row, each under a path of its own, so
concurrent or repeated downloads never share a file. What cannot be fetched or read becomes
a status or error row.
"""

from __future__ import annotations

import hashlib
import io
import os
import re
import shutil
import urllib.request
import uuid
import zlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# ---------------------------------------------------------------- staging

STATUS_SCHEMA = "url string, staged_path string, status string, bytes bigint, error string"


def stage_files(files: DataFrame, staging_dir: str, timeout: float = 60.0) -> DataFrame:
    """Copy every distinct ``url`` to a file of its own in ``staging_dir``: a status row each.

    Where ``files`` has a column ``content``, it holds what the address serves, null for
    nothing; otherwise the address is downloaded. ``staging_dir`` is a folder, or a URI of
    a file system that pyarrow can open, that all tasks share. A file gets its name only
    once it is complete, so a repeated task replaces it whole.
    """
    root = re.sub("^file:/+", "/", staging_dir)

    def fetch(url: str, content: bytes | None, held: bool):
        if not held:
            return urllib.request.urlopen(url, timeout=timeout)
        if content is None:
            raise OSError("the address serves nothing")
        return io.BytesIO(content)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        disk, base = fs.FileSystem.from_uri(root)
        for batch in batches:
            rows, held = [], "content" in batch
            for url, content in zip(batch["url"], batch["content"] if held else [None] * len(batch)):
                # Named by a digest, as readers skip or escape some of the names that addresses end in.
                path = f"{base}/{hashlib.sha1(url.encode()).hexdigest()}"
                part = f"{base}/_{uuid.uuid4().hex}"
                try:
                    with fetch(url, content, held) as source:
                        disk.create_dir(base)
                        with disk.open_output_stream(part) as out:
                            shutil.copyfileobj(source, out)
                    size = disk.get_file_info(part).size
                    disk.move(part, path)
                    rows.append((url, path, "ok", size, None))
                except Exception as exc:
                    rows.append((url, None, "failed", None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(rows, columns=["url", "staged_path", "status", "bytes", "error"])

    return files.dropDuplicates(["url"]).repartition("url").mapInPandas(run, STATUS_SCHEMA)


# ---------------------------------------------------------------- PDF pages

_OBJECT = re.compile(rb"(\d+)\s+\d+\s+obj\b")
_REFERENCE = re.compile(rb"(\d+)\s+\d+\s+R")
# What shows text or ends a line: strings, string arrays, and line operators.
_TEXT = re.compile(rb"\((?:\\.|[^\\()])*\)|T\*|T[dD]\b|'|(?<=[\s)])-?\d+(?:\.\d+)?(?=\s*[(\]])", re.S)
_LITERAL = re.compile(rb"\((?:\\.|[^\\()])*\)", re.S)
# Strings of character codes in hexadecimal, shown alone or in an array.
_SHOWN_HEX = re.compile(rb"<[0-9A-Fa-f\s]+>\s*(?:Tj|'|\")|<[0-9A-Fa-f\s]+>[^\[\]]*\]\s*TJ")
_ESCAPE = re.compile(rb"\\([0-7]{1,3}|\r\n|.)", re.S)
_ESCAPED = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f", b"\n": b"", b"\r": b"", b"\r\n": b""}
# A gap this wide inside a string array, in thousandths of the font size, is a space.
_SPACE_GAP = -200


def _objects(content: bytes) -> dict[int, tuple[bytes, bytes]]:
    """Every object's dictionary and stream by its number."""
    found, at = {}, 0
    while m := _OBJECT.search(content, at):
        at = end = content.find(b"endobj", m.end())
        if end < 0:
            break
        start = content.find(b"stream", m.end(), end)
        head = content[m.end():start if start >= 0 else end]
        body = b""
        if start >= 0:
            start += 8 if content[start + 6:start + 8] == b"\r\n" else 7
            size = re.search(rb"/Length\s+(\d+)(?!\s+\d+\s+R)", head)
            stop = start + int(size.group(1)) if size else content.index(b"endstream", start)
            body, at = content[start:stop], stop
        found[int(m.group(1))] = head, body
    return found


def _references(head: bytes, name: bytes) -> list[int]:
    """The objects that an entry of a dictionary refers to, one or an array of them."""
    m = re.search(rb"/" + name + rb"\s*(\[[^\]]*\]|\d+\s+\d+\s+R)", head)
    return [int(n) for n in _REFERENCE.findall(m.group(1))] if m else []


def _shown_text(stream: bytes) -> str:
    if _SHOWN_HEX.search(_LITERAL.sub(b"()", stream)):
        raise ValueError("text in hexadecimal character codes")
    lines = [b""]
    for token in _TEXT.findall(stream):
        if token[:1] == b"(":
            lines[-1] += _ESCAPE.sub(lambda m: bytes([int(m.group(1), 8) & 255]) if m.group(1)[:1].isdigit()
                                     else _ESCAPED.get(m.group(1), m.group(1)), token[1:-1])
        elif token[:1] in b"T'":
            lines.append(b"")
        elif float(token) < _SPACE_GAP:
            lines[-1] += b" "
    return b"\n".join(lines).decode("cp1252", "replace").strip("\n")


def simple_pdf_pages(content: bytes) -> list[str]:
    """Page texts, in page order, of PDFs with plain or Flate-compressed pages in a
    WinAnsi font. Raises for anything else that it cannot read."""
    if not content.startswith(b"%PDF"):
        raise ValueError("not a PDF file")
    objects = _objects(content)
    if any(re.search(rb"/Subtype\s*/Type0\b", head) for head, _ in objects.values()):
        raise ValueError("a font with character codes of its own")
    waiting = [n for head, _ in objects.values() if re.search(rb"/Type\s*/Catalog", head) for n in _references(head, b"Pages")]
    if not waiting:
        raise ValueError("no page tree")
    pages = []
    while waiting:
        head, _ = objects[waiting.pop(0)]
        kids = _references(head, b"Kids")
        waiting = kids + waiting
        if re.search(rb"/Type\s*/Page\b", head):
            parts = [objects[n] for n in _references(head, b"Contents")]
            pages.append(_shown_text(b"\n".join(zlib.decompress(b) if b"/FlateDecode" in h else b for h, b in parts)))
    return pages


def default_pdf_extractor() -> Callable[[bytes], list[str]]:
    """pypdf when installed, else the simple reader."""
    try:
        import pypdf
    except ImportError:
        return simple_pdf_pages
    return lambda content: [p.extract_text() or "" for p in pypdf.PdfReader(io.BytesIO(content)).pages]


PAGES_SCHEMA = "source string, page int, text string, error string"


def pdf_pages(files: DataFrame, extractor_factory: Callable = default_pdf_extractor) -> DataFrame:
    """One row per page (0-based) of each file (``path``, ``content``), with metadata; a
    file that cannot be read gives one row with a null page and the error."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        extract = extractor_factory()
        for batch in batches:
            rows = []
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    rows += [(path, i, text, None) for i, text in enumerate(extract(bytes(content)))]
                except Exception as exc:
                    rows.append((path, None, None, f"{type(exc).__name__}: {exc}"))
            out = pd.DataFrame(rows, columns=["source", "page", "text", "error"])
            yield out.astype({"page": "Int32"})

    meta = F.create_map(F.lit("source"), F.col("source"), F.lit("page"), F.col("page").cast("string"))
    return files.select("path", "content").mapInPandas(run, PAGES_SCHEMA).withColumn(
        "metadata", F.when(F.col("page").isNotNull(), meta))


def read_pdf_pages(spark: SparkSession, path: str, extractor_factory: Callable = default_pdf_extractor) -> DataFrame:
    """PDF files under ``path`` (``*.pdf``) as page documents with metadata."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.pdf").option("recursiveFileLookup", True).load(path)
    return pdf_pages(files, extractor_factory)


def read_text_documents(spark: SparkSession, path: str, glob: str = "*.txt") -> DataFrame:
    """Plain-text files as one document each: the whole text with its source
    path in the metadata."""
    docs = spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", True).text(path, wholetext=True)
    src = F.input_file_name()
    return docs.select(
        src.alias("source"), F.col("value").alias("text"), F.create_map(F.lit("source"), src).alias("metadata")
    )
