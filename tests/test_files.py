"""Served, stored and uploaded files, compared with Python's own CSV reader."""

import csv
import os
import re

import pyarrow.parquet as pq
import pytest

from natalis.functions import codes
from natalis.plans import files as P
from natalis.sources import files

WHICH = pytest.mark.parametrize("which", ["tables", "odd_tables"])


def stored(tables_dir, name):
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def births_by_reader(tables_dir):
    served = {r["url"]: r["content"] for r in stored(tables_dir, "registry_downloads") if r["content"] is not None}
    for url, content in served.items():
        header, *rows = csv.reader(content.decode().splitlines(), delimiter=";")
        for row in rows:
            if len(row) == len(header):
                values = dict(zip(header, row))
                yield (url.rsplit("/", 1)[-1], *[values.get(c) or None for c in codes.REGISTRY_TEXT],
                       *[float(values[c]) if values.get(c) else None for c in codes.REGISTRY_NUMERIC])


@WHICH
def test_yearly_files(spark, which, request):
    tables_dir = request.getfixturevalue(which)
    got = [tuple(r) for r in P.load_yearly_files(spark, tables_dir).collect()]
    assert sorted(got, key=str) == sorted(births_by_reader(tables_dir), key=str)


def test_fetched_files_are_reported_and_stored(spark, tables, tmp_path):
    status = P.fetch_registry_urls(spark, tables, str(tmp_path / "births")).collect()
    assert {r.url for r in status} == {r["url"] for r in stored(tables, "registry_downloads")}
    assert all((r.status == "ok") == (r.bytes is not None) == (r.error is None) for r in status)
    births = spark.read.parquet(str(tmp_path / "births")).count()
    assert births == sum(r.rows_loaded for r in status) == len(list(births_by_reader(tables)))


def test_files_with_unusual_or_equal_names(spark, tmp_path):
    names = ["a/_x.csv", "a/births 2013.csv", "a/get?f=y.csv", "a/data.csv", "b/data.csv", "a/.hidden", "a/100%25.csv"]
    rows = [(f"https://files.example/{name}", bytearray(b"PESO\n" + b"3000\n" * n)) for n, name in enumerate(names, 1)]
    spark.createDataFrame(rows, "url string, content binary").write.parquet(str(tmp_path / "registry_downloads.parquet"))
    loaded = sorted(r.source_file for r in P.load_yearly_files(spark, str(tmp_path)).collect())
    assert loaded == sorted(name.split("/")[-1] for n, name in enumerate(names, 1) for _ in range(n))
    status = P.fetch_registry_urls(spark, str(tmp_path), str(tmp_path / "births")).collect()
    assert {r.url: r.rows_loaded for r in status} == {f"https://files.example/{name}": n for n, name in enumerate(names, 1)}


def test_addresses_are_downloaded(spark, tmp_path):
    (tmp_path / "a.csv").write_text("PESO\n3000\n")
    urls = spark.createDataFrame([(f"file://{tmp_path}/{n}.csv",) for n in ("a", "a", "absent")], "url string")
    got = {os.path.basename(r.url): r for r in files.stage_files(urls, str(tmp_path / "staged")).collect()}
    assert got["a.csv"].bytes == 10 and open(got["a.csv"].staged_path).read() == "PESO\n3000\n"
    assert got["absent.csv"].status == "failed" and got["absent.csv"].error


@WHICH
def test_sheet_uploads(spark, which, request, tmp_path):
    tables_dir = request.getfixturevalue(which)
    got = {r.upload_id: r for r in P.screen_sheet_uploads(spark, tables_dir, str(tmp_path / "rows")).collect()}
    uploads = {r["upload_id"]: r for r in stored(tables_dir, "sheet_uploads")}
    assert set(got) == set(uploads)
    good = 0
    for key, upload in uploads.items():
        header = next(csv.reader([upload["header"]]))
        missing = [c for c in codes.SHEET_COLUMNS if c not in header]
        lines = [next(csv.reader([line])) for line in upload["lines"] or [] if line and line.strip()]
        bad = sum(len(line) != len(header) or any(
            v and c in codes.SHEET_FEATURES and not re.fullmatch(r"-?\d+(\.\d+)?", v) for c, v in zip(header, line)) for line in lines)
        r = got[key]
        assert (r.missing, r.accepted, r.patient_lines, r.bad_lines) == (missing, not missing, len(lines), bad)
        good += 0 if missing else len(lines) - bad
    assert spark.read.parquet(str(tmp_path / "rows")).count() == good


@WHICH
def test_pdf_pages(spark, which, request):
    """Every readable file gives as many pages as its page tree counts, each ending in its number."""
    tables_dir = request.getfixturevalue(which)
    rows = P.extract_pdf_pages(spark, tables_dir).collect()
    for file in stored(tables_dir, "study_files"):
        mine = sorted((r for r in rows if r.source == file["path"]), key=lambda r: r.page or 0)
        count = re.search(rb"/Type /Pages /Count (\d+)", file["content"])
        if count is None:
            assert [r.page for r in mine] == [None] and mine[0].error
            continue
        assert [r.page for r in mine] == list(range(int(count.group(1))))
        for r in mine:
            assert r.metadata == {"source": r.source, "page": str(r.page)}
            assert not r.text or r.text.split("\n")[-1] == str(r.page + 1)
    assert any("ção" in (r.text or "") for r in rows)


@pytest.mark.parametrize("shown, font", [
    (b"<0048 0069> Tj", b"/Type1"), (b"[(a) <0048> -20 (b)] TJ", b"/Type1"), (b"(Hi) Tj", b"/Type0")])
def test_pdf_text_in_unknown_codes_is_an_error(shown, font):
    def made(shown, font):
        return (b"%PDF-1.4 1 0 obj <</Type /Catalog /Pages 2 0 R>> endobj 2 0 obj <</Type /Pages /Count 1 /Kids [3 0 R]>> endobj "
                b"3 0 obj <</Type /Page /Contents 4 0 R>> endobj 5 0 obj <</Type /Font /Subtype " + font + b">> endobj "
                b"4 0 obj <</Length " + str(len(shown)).encode() + b">> stream\n" + shown + b"\nendstream endobj")

    assert files.simple_pdf_pages(made(b"(a <41> b) Tj", b"/Type1")) == ["a <41> b"]
    with pytest.raises(ValueError):
        files.simple_pdf_pages(made(shown, font))
