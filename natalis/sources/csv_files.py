"""Registry CSV files, scoring sheets and published summaries.

The columns of registry files and scoring sheets differ in order and number, so every line
is bound by the header of its own file. Files are read as plain lines, in one scan however
many there are, and a large file is split between tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from natalis.functions import codes
from natalis.functions.registry import nan_to_null
from natalis.operators.joins import join_small
from natalis.sources.registry import field, fields_of

# Files whose headers are broadcast to their lines; beyond that it is a shuffle join.
MAX_BROADCAST_FILES = 10_000


def read_lines(spark: SparkSession, paths, sep: str = ";") -> DataFrame:
    """The lines after the header of every CSV file in ``paths`` (files or folders):
    ``source_file`` (its name), ``line``, its ``fields`` and the file's ``header``.

    Lines that repeat the header are left out.
    """
    text = (spark.read.option("recursiveFileLookup", True).text(paths)
            .select("value", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_block")))
    # The header is the first row of the file's first block; ids rise within a block.
    headers = text.filter("_block = 0").withColumn("_row", F.monotonically_increasing_id()).groupBy("_path").agg(
        F.min_by("value", "_row").alias("_first"))
    lines = join_small(text, headers, "_path", "inner", MAX_BROADCAST_FILES).filter(F.col("value") != F.col("_first"))
    return lines.select(F.element_at(F.split("_path", "/"), -1).alias("source_file"), F.col("value").alias("line"),
                        fields_of(F.col("value"), sep).alias("fields"), fields_of(F.col("_first"), sep).alias("header"))


def registry_columns(lines: DataFrame) -> DataFrame:
    """Lines of ``read_lines`` as typed registry rows: three columns as written, the others
    as doubles ('25' and '25.0' alike). Empty, unreadable and absent values are null."""
    text = [field(F.col("fields"), F.col("header"), c).alias(c) for c in codes.REGISTRY_TEXT]
    numbers = [nan_to_null(field(F.col("fields"), F.col("header"), c).try_cast("double")).alias(c) for c in codes.REGISTRY_NUMERIC]
    return lines.select("source_file", *text, *numbers)


def is_blank(line: Column) -> Column:
    return ~line.rlike(r"[^\s\p{Z}]")


def has_all_fields(lines: DataFrame) -> Column:
    """True for lines with as many fields as their file's header."""
    return F.size(lines["fields"]) == F.size(lines["header"])


def read_registry_files(spark: SparkSession, paths, sep: str = ";") -> DataFrame:
    """Yearly registry files as typed rows; blank lines and lines with too few or too many
    fields are left out."""
    lines = read_lines(spark, paths, sep)
    return registry_columns(lines.filter(has_all_fields(lines) & ~is_blank(F.col("line"))))


def write_single_csv(df: DataFrame, path: str, sep: str = ";") -> None:
    """Write a bounded summary as one CSV file with a header, replacing the old one."""
    df.coalesce(1).write.mode("overwrite").option("header", True).option("sep", sep).option(
        "emptyValue", ""
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ";") -> DataFrame:
    """Read a CSV with a header and a declared schema. Only empty fields are
    missing: text such as ``NA`` stays text."""
    return spark.read.schema(schema).option("header", True).option("sep", sep).option("nullValue", "").csv(path)


def check_sheet_columns(columns_by_sheet: DataFrame, id_col: str = "sheet_id") -> DataFrame:
    """Sheets missing any required column, with the missing names.

    ``columns_by_sheet`` holds ``id_col`` and ``columns`` (array of header names).
    """
    required = F.array(*[F.lit(c) for c in codes.SHEET_COLUMNS])
    return columns_by_sheet.select(id_col, F.array_except(required, F.col("columns")).alias("missing")).filter(
        F.size("missing") > 0
    )


# ---------------------------------------------------------------- scoring sheets

NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def missing_columns(header: Column) -> Column:
    """The required columns that a sheet's header lacks, in the template's order."""
    return F.filter(F.array(*[F.lit(c) for c in codes.SHEET_COLUMNS]), lambda c: ~F.array_contains(header, c))


def sheet_lines(sheets: DataFrame, key: str) -> DataFrame:
    """The patient lines of uploaded sheets (``key``, ``header``, ``lines``), blank ones left out.

    One row per line with ``row_no``, ``line``, ``accepted`` (its sheet has all required columns), the
    name and features as doubles, and ``reason``: null for a good line, else ``field_count``
    or ``not_a_number``.
    """
    rows = (sheets.select(key, fields_of(F.col("header"), ",").alias("header"), F.posexplode("lines").alias("row_no", "line"))
            .filter(F.col("line").isNotNull() & ~is_blank(F.col("line")))
            .withColumn("fields", fields_of(F.col("line"), ",")))
    values = {c: field(F.col("fields"), F.col("header"), c) for c in codes.SHEET_COLUMNS}
    numbers = F.array(*[values[c] for c in codes.SHEET_FEATURES])
    readable = F.forall(numbers, lambda v: F.coalesce(v.rlike(NUMBER) | is_blank(v), F.lit(True)))
    reason = F.when(~has_all_fields(rows), "field_count").when(~readable, "not_a_number")
    return rows.select(
        key, "row_no", "line", (F.size(missing_columns(F.col("header"))) == 0).alias("accepted"), reason.alias("reason"),
        values["NOME_PACIENTE"].alias("NOME_PACIENTE"),
        *[F.when(reason.isNull(), values[c].try_cast("double")).alias(c) for c in codes.SHEET_FEATURES])


def read_scoring_csv(spark: SparkSession, paths) -> tuple[DataFrame, DataFrame]:
    """Scoring sheets stored as files: (good rows of accepted sheets, rejected sheets with
    the columns they miss). A file lacking a required column is rejected whole."""
    text = F.split("value", "\r?\n")
    sheets = spark.read.text(paths, wholetext=True).select(
        F.col("_metadata.file_path").alias("sheet"), F.get(text, F.lit(0)).alias("header"), F.slice(text, F.lit(2), F.size(text)).alias("lines"))
    rows = sheet_lines(sheets, "sheet").filter("accepted and reason is null").select("sheet", *codes.SHEET_COLUMNS)
    rejected = sheets.select("sheet", missing_columns(fields_of(F.col("header"), ",")).alias("missing")).filter(F.size("missing") > 0)
    return rows, rejected
