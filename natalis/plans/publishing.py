"""Ingest and publishing jobs: export parsing, the yearly prevalence job, the
normalized births table, published summaries and the state map layer."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from natalis.functions import codes
from natalis.functions.registry import (
    nan_to_null,
    parse_packed_date,
    region_of_state,
    state_abbreviation,
    state_code,
)
from natalis.operators import prevalence as prev
from natalis.plans.sql_fragments import ALL_NORMALIZED_CTE, ALL_ROWS_CTE, EXPORT_ROWS_CTE, NORMALIZED_BIRTHS_CTE
from natalis.sources import csv_files
from natalis.sources.geo import explode_features
from natalis.sources.registry import (
    all_registry_rows,
    birth_records,
    export_quarantine,
    export_rows,
    one_per_key,
    parse_export_lines,
    union_registry,
    with_nan_as_null,
)
from natalis.sources.tables import checkpoint, read_table, work_dir

# ------------------------------------------------------------------ exports


def ingest_registry_exports(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed rows of the raw export lines, bound by each file's own header.

    Blank lines, repeated headers and lines with the wrong field count are
    written to a quarantine table (file, line number, reason) instead.
    """
    parsed = checkpoint(parse_export_lines(read_table(spark, tables_dir, "registry_lines")))
    quarantine_path = quarantine_path or work_dir(spark, tables_dir, "export_quarantine")
    export_quarantine(parsed).write.mode("overwrite").parquet(quarantine_path)
    return export_rows(parsed)


def union_registry_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly records and parsed 2024 export rows appended by column name."""
    return all_registry_rows(spark, tables_dir)


# ------------------------------------------------------------------ prevalence job


def rate_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three summaries (year; year and region; year and state) in one scan."""
    return prev.rate_summaries(prev.birth_counts(all_registry_rows(spark, tables_dir)))


def publish_rate_summaries(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compute the summaries once, write the three published ';' files (with
    header, replacing earlier ones), and return the summaries.

    The year file lists the newest year first; the region and state files are
    in descending group order. Each file is bounded by years x groups.
    """
    out_dir = out_dir or work_dir(spark, tables_dir, "published")
    summary = checkpoint(rate_summaries(spark, tables_dir))
    year = summary.filter(F.col("level") == "year").select(
        F.col("year").alias("ANO"), F.col("rate_text").alias("AVG_BAIXO_PESO")
    )
    region = summary.filter(F.col("level") == "region").select(
        F.col("year").alias("ANO"), F.col("grp").alias("REGIAO"), F.col("rate_text").alias("AVG_BAIXO_PESO")
    )
    state = summary.filter(F.col("level") == "state").select(
        F.col("year").alias("ANO"), F.col("grp").alias("ESTADO"), F.col("rate_text").alias("AVG_BAIXO_PESO")
    )
    csv_files.write_single_csv(year.coalesce(1).sortWithinPartitions(F.col("ANO").desc_nulls_last()), os.path.join(out_dir, "year"))
    csv_files.write_single_csv(
        region.coalesce(1).sortWithinPartitions(F.col("REGIAO").desc(), F.col("ANO").desc_nulls_last()), os.path.join(out_dir, "region")
    )
    csv_files.write_single_csv(
        state.coalesce(1).sortWithinPartitions(F.col("ESTADO").desc(), F.col("ANO").desc_nulls_last()), os.path.join(out_dir, "state")
    )
    return summary


def _state_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rate_summaries(spark, tables_dir).filter(F.col("level") == "state")


def _latest_year(df: DataFrame, year_col: str) -> DataFrame:
    """Rows of the latest non-null year. The window spans a summary bounded by
    years x states."""
    latest = F.max(year_col).over(Window.partitionBy(F.lit(1)))
    return df.filter(F.col(year_col).isNotNull()).withColumn("_y", latest).filter(F.col(year_col) == F.col("_y")).drop("_y")


def rate_summary_for_year(spark: SparkSession, tables_dir: str, year: int | None = None) -> DataFrame:
    """The published state rates of one year (default: the latest)."""
    state = _state_level(spark, tables_dir)
    if year is None:
        chosen = _latest_year(state, "year")
    else:
        chosen = state.filter(F.col("year") == year)
    return chosen.select(F.col("grp").alias("state"), "rate_text")


def trend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly national series with its lowest and highest years (ties: latest)."""
    year = rate_summaries(spark, tables_dir).filter((F.col("level") == "year") & F.col("year").isNotNull())
    series = year.select("year", F.col("rate_text").cast("double").alias("rate"))
    w_all = Window.partitionBy(F.lit(1))
    lo_year = F.min_by("year", F.struct(F.col("rate"), -F.col("year"))).over(w_all)
    hi_year = F.max_by("year", F.struct(F.col("rate"), F.col("year"))).over(w_all)
    return series.select("year", "rate", (F.col("year") == lo_year).alias("is_lowest"), (F.col("year") == hi_year).alias("is_highest"))


SUMMARY_SCHEMA = T.StructType([
    T.StructField("ANO", T.IntegerType()),
    T.StructField("ESTADO", T.StringType()),
    T.StructField("AVG_BAIXO_PESO", T.DoubleType()),
])


def summary_csv_round_trip(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the year-and-state summary as one ';' file and read it back typed."""
    path = path or work_dir(spark, tables_dir, "state_summary_csv")
    state = _state_level(spark, tables_dir).select(
        F.col("year").alias("ANO"), F.col("grp").alias("ESTADO"), F.col("rate_text").alias("AVG_BAIXO_PESO")
    )
    csv_files.write_single_csv(state.coalesce(1).sortWithinPartitions(F.col("ESTADO").desc()), path)
    return csv_files.read_csv(spark, path, SUMMARY_SCHEMA)


# ------------------------------------------------------------------ normalized births table


def load_normalized_births(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every registry row once into a table partitioned by birth year.

    A rerun replaces the whole table, so each record has one row even if its
    birth year was corrected since; the commit protocol keeps a half-written
    attempt invisible. Per-file counts of rows read,
    written and skipped go to ``_load_stats`` beside the table.
    """
    out_dir = out_dir or work_dir(spark, tables_dir, "births_by_year")
    births = birth_records(spark, tables_dir)
    parsed = checkpoint(parse_export_lines(read_table(spark, tables_dir, "registry_lines")))
    rows = union_registry(births, export_rows(parsed))
    once = one_per_key(rows.select("record_id", "source_file", "DTNASC", "CODMUNNASC", "IDADEMAE", "RACACORMAE", "PESO"), "record_id")
    uf = state_code("CODMUNNASC")
    date = parse_packed_date("DTNASC")
    table = once.select(
        "record_id", "source_file", date.alias("birth_date"), F.year(date).alias("year"), uf.alias("UF"),
        region_of_state(uf).alias("region"), state_abbreviation(uf).alias("state"),
        nan_to_null("IDADEMAE").alias("IDADEMAE"), nan_to_null("RACACORMAE").alias("RACACORMAE"),
        nan_to_null("PESO").alias("PESO"),
    )
    # Rows stay spread by record (the deduplication's hash partitioning): every
    # task writes its share of each year, so a large year is not one writer.
    (
        table.sortWithinPartitions("year").write.mode("overwrite").option("partitionOverwriteMode", "static")
        .partitionBy("year").parquet(out_dir)
    )
    read = births.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_read")).unionByName(
        parsed.filter(F.col("status") != "header").groupBy(F.col("file_name").alias("source_file")).agg(
            F.count(F.lit(1)).alias("rows_read")
        )
    )
    written = spark.read.parquet(out_dir).groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_written"))
    stats = read.join(written, "source_file", "left").fillna(0, ["rows_written"]).withColumn(
        "rows_skipped", F.col("rows_read") - F.col("rows_written")
    )
    stats.coalesce(1).write.mode("overwrite").parquet(os.path.join(out_dir, "_load_stats"))
    return spark.read.parquet(out_dir).select(
        "record_id", "source_file", "birth_date", F.col("year").cast("int").alias("year"), "UF", "region", "state",
        "IDADEMAE", "RACACORMAE", "PESO",
    )


# ------------------------------------------------------------------ map layer


def explode_state_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per feature of each state-shape collection."""
    return explode_features(read_table(spark, tables_dir, "state_shapes"))


def _attach(features: DataFrame, rates: DataFrame, rate_col: str, label_col: str) -> DataFrame:
    """Left-join features to at most one rate row per state abbreviation; the
    rate table is bounded by the 28 state groups, so it is broadcast."""
    joined = features.join(F.broadcast(rates), features["sigla"] == rates["_state"], "left")
    return joined.withColumn("rate_label", F.coalesce(F.col(label_col), F.lit(codes.NO_RATE_LABEL))).withColumn(
        "rate", F.col(rate_col)
    )


def attach_rates_to_features(spark: SparkSession, tables_dir: str, year: int | None = None) -> DataFrame:
    """Map features with the selected year's state rate, or N/A."""
    from natalis.plans.prevalence import rate_by_year_state

    rates = rate_by_year_state(spark, tables_dir)
    rates = _latest_year(rates, "ANO") if year is None else rates.filter(F.col("ANO") == year)
    rates = rates.select(
        F.col("ESTADO").alias("_state"),
        F.col("AVG_BAIXO_PESO").cast("double").alias("_rate"),
        F.col("AVG_BAIXO_PESO").alias("_label"),
    )
    out = _attach(explode_state_features(spark, tables_dir), rates, "_rate", "_label")
    return out.select("collection_id", "feature_no", "sigla", "rate", "rate_label")


def build_state_map_layer(spark: SparkSession, tables_dir: str, year: int | None = None) -> DataFrame:
    """Every feature of every collection with its state's rate and colour class
    for the chosen year (default: the latest year)."""
    state = _state_level(spark, tables_dir)
    chosen = _latest_year(state, "year") if year is None else state.filter(F.col("year") == year)
    chosen = chosen.filter(F.col("grp") != codes.UNKNOWN_STATE)
    rates = chosen.select(
        "year", F.col("grp").alias("_state"), F.col("rate_text").cast("double").alias("_rate"),
        F.col("rate_text").alias("_label"),
    )
    rates = prev.rate_classes(rates, "year", "_rate").drop("year")
    out = _attach(explode_state_features(spark, tables_dir), rates, "_rate", "_label")
    return out.select(
        "collection_id", "feature_no", "sigla", "name", "rate", "rate_label",
        F.col("rate_class").cast("int").alias("rate_class"), "geometry",
    )


# ------------------------------------------------------------------ scoring sheets


def read_scoring_sheets(spark: SparkSession, tables_dir: str, rejected_path: str | None = None) -> DataFrame:
    """Uploaded sheet lines, one per (sheet_id, row_no), with the 11 features as
    doubles (NaN as null). A sheet whose upload lacks a required column is
    rejected whole and listed with the missing names."""
    sheets = read_table(spark, tables_dir, "patient_sheets")
    present = F.array(*[F.lit(c) for c in sheets.columns])
    by_sheet = sheets.select("sheet_id").distinct().withColumn("columns", present)
    rejected = csv_files.check_sheet_columns(by_sheet)
    rejected_path = rejected_path or work_dir(spark, tables_dir, "rejected_sheets")
    rejected.write.mode("overwrite").parquet(rejected_path)
    missing = [c for c in codes.SHEET_COLUMNS if c not in sheets.columns]
    if missing:
        return spark.createDataFrame([], "sheet_id bigint, row_no int, " + ", ".join(
            ["NOME_PACIENTE string"] + [f"{c} double" for c in codes.SHEET_FEATURES]))
    rows = with_nan_as_null(one_per_key(sheets.select("sheet_id", "row_no", *codes.SHEET_COLUMNS), "sheet_id", "row_no"))
    return rows


# ------------------------------------------------------------------ the same results in DuckDB SQL

INGEST_REGISTRY_EXPORTS_SQL = f"WITH {EXPORT_ROWS_CTE} SELECT * FROM exports"

UNION_REGISTRY_SOURCES_SQL = f"WITH {ALL_ROWS_CTE} SELECT * FROM all_rows"

PUBLISH_RATE_SUMMARIES_SQL = f"WITH {ALL_NORMALIZED_CTE} SELECT * FROM summary"

RATE_SUMMARY_FOR_YEAR_SQL = f"""
WITH {ALL_NORMALIZED_CTE}
SELECT grp AS state, rate_text FROM summary
WHERE level = 'state' AND year = (SELECT max(year) FROM summary WHERE level = 'state')
"""

TREND_REPORT_SQL = f"""
WITH {ALL_NORMALIZED_CTE},
y AS (SELECT year, rate_text::DOUBLE AS rate FROM summary WHERE level = 'year' AND year IS NOT NULL)
SELECT year, rate,
  year = (SELECT year FROM y ORDER BY rate ASC, year DESC LIMIT 1) AS is_lowest,
  year = (SELECT year FROM y ORDER BY rate DESC, year DESC LIMIT 1) AS is_highest
FROM y
"""

SUMMARY_CSV_ROUND_TRIP_SQL = f"""
WITH {ALL_NORMALIZED_CTE}
SELECT year AS ANO, grp AS ESTADO, rate_text::DOUBLE AS AVG_BAIXO_PESO FROM summary WHERE level = 'state'
"""

EXPLODE_STATE_FEATURES_SQL = """
SELECT collection_id, (i - 1)::INTEGER AS feature_no, features[i].properties.sigla AS sigla,
  features[i].properties.name AS name, json_extract_string(features[i].geometry, '$.type') AS geometry_type,
  features[i].geometry AS geometry
FROM state_shapes, range(1, len(features) + 1) t(i)
"""

LOAD_NORMALIZED_BIRTHS_SQL = f"""
WITH {ALL_NORMALIZED_CTE}
SELECT record_id, source_file, birth_date, year, UF, region, state,
  CASE WHEN isnan(IDADEMAE) THEN NULL ELSE IDADEMAE END AS IDADEMAE,
  CASE WHEN isnan(RACACORMAE) THEN NULL ELSE RACACORMAE END AS RACACORMAE,
  CASE WHEN isnan(PESO) THEN NULL ELSE PESO END AS PESO
FROM allb
"""

ATTACH_RATES_TO_FEATURES_SQL = f"""
WITH {NORMALIZED_BIRTHS_CTE},
r AS (SELECT ANO, ESTADO, printf('%.2f', 100.0::DOUBLE * sum(LOW_INCL) / count(*)) AS label
      FROM births WHERE ANO IS NOT NULL GROUP BY ANO, ESTADO),
y AS (SELECT ESTADO, label FROM r WHERE ANO = (SELECT max(ANO) FROM r)),
f AS ({EXPLODE_STATE_FEATURES_SQL})
SELECT f.collection_id, f.feature_no, f.sigla, y.label::DOUBLE AS rate, coalesce(y.label, 'N/A') AS rate_label
FROM f LEFT JOIN y ON y.ESTADO = f.sigla
"""

READ_SCORING_SHEETS_SQL ="SELECT DISTINCT ON (sheet_id, row_no) sheet_id, row_no, NOME_PACIENTE, " + ", ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in codes.SHEET_FEATURES
) + " FROM patient_sheets ORDER BY sheet_id, row_no"

BUILD_STATE_MAP_LAYER_SQL = f"""
WITH {ALL_NORMALIZED_CTE},
st AS (SELECT year, grp, rate_text FROM summary WHERE level = 'state' AND grp <> 'NA' AND year IS NOT NULL),
y AS (SELECT * FROM st WHERE year = (SELECT max(year) FROM st)),
r AS (SELECT grp, rate_text, rate_text::DOUBLE AS rate, min(rate_text::DOUBLE) OVER () AS lo,
        max(rate_text::DOUBLE) OVER () AS hi FROM y),
rc AS (SELECT *, (CASE WHEN hi = lo THEN 1 ELSE least(6, 1 + floor(6.0::DOUBLE * (rate - lo) / (hi - lo))::INTEGER) END)::INTEGER AS rate_class FROM r),
f AS ({EXPLODE_STATE_FEATURES_SQL})
SELECT f.collection_id, f.feature_no, f.sigla, f.name, rc.rate, coalesce(rc.rate_text, 'N/A') AS rate_label,
  rc.rate_class, f.geometry
FROM f LEFT JOIN rc ON rc.grp = f.sigla
"""
