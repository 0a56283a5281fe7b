"""Registry sources: yearly birth rows, raw export lines and scoring sheets.

``birth_records`` may hold exact copies of a line (same ``record_id``); every
reader that promises one row per record drops them with a hash aggregate on the
key, after pruning to the needed columns so the shuffle carries only those.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis.functions import codes
from natalis.functions.registry import low_weight_flag, nan_to_null, valid_weight
from natalis.sources.tables import read_table


def birth_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "birth_records")


def one_per_key(df: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per key. Rows sharing a key are identical copies here."""
    return df.dropDuplicates(list(keys))


def distinct_births(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    """One row per ``record_id``, optionally pruned to ``columns`` first."""
    df = birth_records(spark, tables_dir)
    if columns is not None:
        df = df.select("record_id", *[c for c in columns if c != "record_id"])
    return one_per_key(df, "record_id")


def with_nan_as_null(df: DataFrame) -> DataFrame:
    """Turn NaN into null in every double column."""
    doubles = [f.name for f in df.schema.fields if f.dataType.typeName() == "double"]
    return df.withColumns({c: nan_to_null(c) for c in doubles}) if doubles else df


def training_rows(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    """Rows that train the risk model.

    Births from the 2022-23 files, one per record, with a recorded positive
    weight; NaN becomes null everywhere; ``PESO_BAIXO`` is 1 below 2,500 g.
    The file filter is pushed into the Parquet scan.
    """
    cols = columns if columns is not None else [c for c in codes.SHEET_FEATURES] + ["PESO"]
    df = (
        birth_records(spark, tables_dir)
        .filter(F.col("source_file").isin(codes.TRAINING_FILES))
        .select("record_id", *[c for c in dict.fromkeys(list(cols) + ["PESO"]) if c != "record_id"])
    )
    df = with_nan_as_null(one_per_key(df, "record_id"))
    return df.filter(valid_weight("PESO")).withColumn("PESO_BAIXO", low_weight_flag("PESO"))


# ---------------------------------------------------------------- export lines

def fields_of(line: Column, sep: str = ";") -> Column:
    """Split a line at ``sep`` outside double quotes and unquote each field."""
    parts = F.split(line, sep + '(?=(?:[^"]*"[^"]*")*[^"]*$)', -1)
    return F.transform(
        parts,
        lambda p: F.regexp_replace(F.regexp_replace(p, '^"(.*)"$', "$1"), '""', '"'),
    )


def field(fields: Column, header: Column, name: str) -> Column:
    """The field under the column ``name``; null when empty or when the header lacks the column."""
    at = F.array_position(header, F.lit(name)).cast("int")
    value = F.when(at > 0, F.try_element_at(fields, at))
    return F.when(value != "", value)


def parse_export_lines(lines: DataFrame, small_side_rows: int = 100_000) -> DataFrame:
    """Bind raw ``;`` export lines to columns by their own file's header.

    Input columns: ``file_name``, ``line_no``, ``line``; line 1 of each file is its
    header. Output: one row per input line with ``status`` (``ok``, ``blank``,
    ``header``, ``no_header``, ``field_count`` or ``no_record_id``), and for ``ok`` lines ``record_id``, the three
    text columns and the numeric columns as doubles. Layouts may order columns
    differently and carry extra columns; absent columns are null.

    Headers are reduced to one small row per file holding the position of each
    wanted column, then joined back by file name. The header table is broadcast
    only when a count shows it is small; otherwise it is a shuffle join, where
    adaptive execution splits a file that holds most of the lines.
    """
    wanted = codes.EXPORT_ID_COLUMNS + codes.REGISTRY_TEXT + codes.REGISTRY_NUMERIC
    headers = (
        lines.filter(F.col("line_no") == 1)
        .select("file_name", F.col("line").alias("header_line"))
        .withColumn("header_fields", fields_of(F.col("header_line")))
        .select(
            "file_name",
            "header_line",
            F.size("header_fields").alias("n_fields"),
            *[F.array_position("header_fields", F.lit(c)).cast("int").alias(f"pos_{c}") for c in wanted],
            F.col("header_fields"),
        )
    )
    from natalis.operators.joins import join_small

    data = lines.filter(F.col("line_no") > 1)
    joined = join_small(data, headers, ["file_name"], "left", small_side_rows)
    fields = fields_of(F.col("line"))
    joined = joined.withColumn("fields", fields)

    def pick(c: str) -> Column:
        pos = F.col(f"pos_{c}")
        return F.when(pos > 0, F.element_at(F.col("fields"), pos))

    rid = F.coalesce(*[pick(c).try_cast("decimal(38,0)").try_cast("bigint") for c in codes.EXPORT_ID_COLUMNS])
    status = (
        F.when(F.trim(F.col("line")) == "", F.lit("blank"))
        .when(F.col("header_line").isNull(), F.lit("no_header"))
        .when((F.col("line") == F.col("header_line")) | (F.col("fields") == F.col("header_fields")), F.lit("header"))
        .when(F.size("fields") != F.col("n_fields"), F.lit("field_count"))
        .when(rid.isNull(), F.lit("no_record_id"))
        .otherwise(F.lit("ok"))
    )
    ok = status == "ok"

    def text(c: str) -> Column:
        v = pick(c)
        return F.when(ok, F.when(v != "", v)).alias(c)

    def number(c: str) -> Column:
        return F.when(ok, pick(c).try_cast("double")).alias(c)

    return joined.select(
        "file_name",
        "line_no",
        status.alias("status"),
        F.when(ok, rid).alias("record_id"),
        *[text(c) for c in codes.REGISTRY_TEXT],
        *[number(c) for c in codes.REGISTRY_NUMERIC],
    )


def export_rows(parsed: DataFrame) -> DataFrame:
    """The parsed data lines, in the registry's column order."""
    return parsed.filter(F.col("status") == "ok").drop("status")


def export_quarantine(parsed: DataFrame) -> DataFrame:
    """Rejected lines with their file, line number and reason."""
    return parsed.filter(F.col("status") != "ok").select(
        "file_name", "line_no", F.col("status").alias("reason")
    )


def registry_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the raw export files (``registry_lines``), bad lines skipped."""
    return export_rows(parse_export_lines(read_table(spark, tables_dir, "registry_lines")))


REGISTRY_COLUMNS = ["record_id", "source_file"] + codes.REGISTRY_TEXT + codes.REGISTRY_NUMERIC + ["loaded_at"]


def union_registry(births: DataFrame, exports: DataFrame) -> DataFrame:
    """Append export rows to yearly rows by column name; missing columns are null."""
    ex = exports.withColumnRenamed("file_name", "source_file").drop("line_no")
    return births.select(*REGISTRY_COLUMNS).unionByName(ex, allowMissingColumns=True).select(*REGISTRY_COLUMNS)


def all_registry_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly rows plus parsed 2024 export rows, repeated rows included."""
    return union_registry(birth_records(spark, tables_dir), registry_exports(spark, tables_dir))
