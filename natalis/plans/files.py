"""Jobs over files as they are served, stored or uploaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis.functions import codes
from natalis.operators.joins import join_small
from natalis.sources import csv_files, files
from natalis.sources.tables import checkpoint, read_table, table_version, work_dir


def _staged_downloads(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, str]:
    """Stage what the listed addresses serve: a status row each, and the staging folder."""
    staging = work_dir(spark, tables_dir, "registry_files", table_version(spark, tables_dir, "registry_downloads"))
    return checkpoint(files.stage_files(read_table(spark, tables_dir, "registry_downloads"), staging)), staging


def _staged_births(spark: SparkSession, tables_dir: str, status: DataFrame, staging: str) -> DataFrame:
    """Typed births of the staged files with their ``url``; ``source_file`` is what follows its
    last slash. Lines of the wrong length go to quarantine."""
    if status.filter("status = 'ok'").isEmpty():
        return spark.createDataFrame([], "url string, source_file string, " + ", ".join(
            [f"{c} string" for c in codes.REGISTRY_TEXT] + [f"{c} double" for c in codes.REGISTRY_NUMERIC]))
    files_of = status.filter("status = 'ok'").select(
        "url", F.element_at(F.split("url", "/"), -1).alias("name"), F.element_at(F.split("staged_path", "/"), -1).alias("source_file"))

    def named(rows: DataFrame) -> DataFrame:
        return join_small(rows, files_of, "source_file", "inner", csv_files.MAX_BROADCAST_FILES).withColumn("source_file", F.col("name")).drop("name")

    lines = csv_files.read_lines(spark, staging)
    wrong = lines.filter(~csv_files.has_all_fields(lines) & ~csv_files.is_blank(F.col("line")))
    named(wrong).select("source_file", "line", F.lit("field_count").alias("reason")).write.mode("overwrite").parquet(
        work_dir(spark, tables_dir, "registry_file_quarantine"))
    return named(csv_files.read_registry_files(spark, staging))


def load_yearly_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All yearly registry files as one typed table of births, each read by its own header.

    Lines with another number of fields than their header go to a quarantine table with
    file and reason.
    """
    births = _staged_births(spark, tables_dir, *_staged_downloads(spark, tables_dir))
    return births.select("source_file", *codes.REGISTRY_TEXT, *codes.REGISTRY_NUMERIC)


def fetch_registry_urls(spark: SparkSession, tables_dir: str, births_path: str | None = None) -> DataFrame:
    """Stage the listed registry files, store their births as a table, and report per
    address its status, size, error and the number of rows loaded from it."""
    status, staging = _staged_downloads(spark, tables_dir)
    births_path = births_path or work_dir(spark, tables_dir, "fetched_births")
    _staged_births(spark, tables_dir, status, staging).write.mode("overwrite").parquet(births_path)
    loaded = spark.read.parquet(births_path).groupBy("url").agg(F.count(F.lit(1)).alias("rows_loaded"))
    return status.join(loaded, "url", "left").select(
        "url", "status", "staged_path", "bytes", "error", F.coalesce("rows_loaded", F.lit(0)).alias("rows_loaded"))


def extract_pdf_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored study PDF as one text document per page, with source, page number and
    metadata; a file that cannot be read gives an error row."""
    return files.pdf_pages(read_table(spark, tables_dir, "study_files"))


def screen_sheet_uploads(spark: SparkSession, tables_dir: str, rows_path: str | None = None,
                         quarantine_path: str | None = None) -> DataFrame:
    """Which uploaded scoring sheets can be scored, what the others lack, and how many of
    their patient lines are unreadable.

    The good lines of accepted sheets are written as typed patient rows, ready for scoring,
    and unreadable lines to a quarantine table with their sheet, line and reason.
    """
    uploads = read_table(spark, tables_dir, "sheet_uploads")
    lines = checkpoint(csv_files.sheet_lines(uploads, "upload_id"))
    lines.filter("accepted and reason is null").select("upload_id", "row_no", *codes.SHEET_COLUMNS).write.mode(
        "overwrite").parquet(rows_path or work_dir(spark, tables_dir, "uploaded_patients"))
    lines.filter("reason is not null").select("upload_id", "row_no", "line", "reason").write.mode("overwrite").parquet(
        quarantine_path or work_dir(spark, tables_dir, "upload_quarantine"))
    counts = lines.groupBy("upload_id").agg(F.count(F.lit(1)).alias("patient_lines"), F.count("reason").alias("bad_lines"))
    missing = csv_files.missing_columns(csv_files.fields_of(F.col("header"), ","))
    return uploads.select("upload_id", "file_name", missing.alias("missing")).join(counts, "upload_id", "left").select(
        "upload_id", "file_name", (F.size("missing") == 0).alias("accepted"), "missing",
        F.coalesce("patient_lines", F.lit(0)).alias("patient_lines"), F.coalesce("bad_lines", F.lit(0)).alias("bad_lines"))
