"""No row is lost and no stale result is reused: ties, late and replaced files, reruns."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from natalis.operators import answering as qa
from natalis.plans import answering, prevalence, publishing
from natalis.sources.registry import export_quarantine, export_rows, parse_export_lines
from natalis.streaming import jobs


def births(spark, tables):
    return spark.read.parquet(os.path.join(tables, "birth_records.parquet")).limit(3_000)


def test_stream_counts_late_files_of_a_folder(spark, tables, tmp_path):
    rows = births(spark, tables).orderBy(F.desc("loaded_at")).cache()
    cut = rows.selectExpr("percentile(unix_timestamp(loaded_at), 0.5) AS t").first().t
    folder = str(tmp_path / "birth_records.parquet")
    out = str(tmp_path / "out")
    rows.filter(F.unix_timestamp("loaded_at") > cut).write.parquet(folder)
    jobs.stream_rate_by_year(spark, str(tmp_path), out)
    rows.filter(F.unix_timestamp("loaded_at") <= cut).write.mode("append").parquet(folder)
    got = {(r.ANO, r.births, r.AVG_BAIXO_PESO) for r in jobs.stream_rate_by_year(spark, str(tmp_path), out).collect()}
    assert got == {(r.ANO, r.births, r.AVG_BAIXO_PESO) for r in prevalence.rate_by_year(spark, str(tmp_path)).collect()}
    rows.limit(10).write.mode("overwrite").parquet(folder)
    with pytest.raises(RuntimeError, match="was replaced"):
        jobs.stream_rate_by_year(spark, str(tmp_path), out)


def test_rates_drop_copies_without_sorting(spark, tables):
    plan = prevalence.rate_by_year_state(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_a_corrected_date_leaves_one_row(spark, tables, tmp_path):
    rows = births(spark, tables).filter("length(DTNASC) = 8").limit(300).cache()
    rows.count()
    spark.read.parquet(os.path.join(tables, "registry_lines.parquet")).limit(0).write.parquet(str(tmp_path / "registry_lines.parquet"))
    records = rows.select("record_id").distinct().count()
    for year in ("", "1999"):
        date = F.when(F.lit(year == ""), F.col("DTNASC")).otherwise(F.concat(F.substring("DTNASC", 1, 4), F.lit(year)))
        rows.withColumn("DTNASC", date).write.mode("overwrite").parquet(str(tmp_path / "birth_records.parquet"))
        assert publishing.load_normalized_births(spark, str(tmp_path), str(tmp_path / "out")).count() == records


def test_export_lines_without_header_or_number_are_quarantined(spark):
    lines = spark.createDataFrame([
        ("a.csv", 1, "contador;DTNASC;PESO"), ("a.csv", 2, "7;01022024;3000"), ("a.csv", 3, ";01022024;3000"), ("b.csv", 2, "8;01022024;3000"),
    ], "file_name string, line_no long, line string")
    parsed = parse_export_lines(lines)
    assert [r.record_id for r in export_rows(parsed).collect()] == [7]
    assert {(r.file_name, r.reason) for r in export_quarantine(parsed).filter("reason != 'header'").collect()} == {
        ("a.csv", "no_record_id"), ("b.csv", "no_header")}


def test_replies_are_generated_once_over_two_runs(spark, tables, tmp_path):
    for name in ("generation_requests", "generation_cache"):
        spark.read.parquet(os.path.join(tables, f"{name}.parquet")).limit(40).write.parquet(str(tmp_path / f"{name}.parquet"))
    calls = str(tmp_path / "calls")
    os.mkdir(calls)

    class Counted:
        def generate(self, prompts, model, temperature):
            for _ in prompts:
                os.close(tempfile.mkstemp(dir=calls)[0])
            return ["reply"] * len(prompts)

    spec = qa.GeneratorSpec(factory=Counted)
    first = sorted(answering.cached_generation(spark, str(tmp_path), spec).collect(), key=str)
    made = len(os.listdir(calls))
    assert sorted(answering.cached_generation(spark, str(tmp_path), spec).collect(), key=str) == first
    assert 0 < made == len(os.listdir(calls))
