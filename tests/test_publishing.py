import os

import pytest

from natalis.plans import publishing as P
from tests.conftest import assert_same, duck

CASES = [
    (P.ingest_registry_exports, P.INGEST_REGISTRY_EXPORTS_SQL),
    (P.union_registry_sources, P.UNION_REGISTRY_SOURCES_SQL),
    (P.publish_rate_summaries, P.PUBLISH_RATE_SUMMARIES_SQL),
    (P.rate_summary_for_year, P.RATE_SUMMARY_FOR_YEAR_SQL),
    (P.trend_report, P.TREND_REPORT_SQL),
    (P.summary_csv_round_trip, P.SUMMARY_CSV_ROUND_TRIP_SQL),
    (P.explode_state_features, P.EXPLODE_STATE_FEATURES_SQL),
    (P.read_scoring_sheets, P.READ_SCORING_SHEETS_SQL),
    (P.build_state_map_layer, P.BUILD_STATE_MAP_LAYER_SQL),
    (P.attach_rates_to_features, P.ATTACH_RATES_TO_FEATURES_SQL),
    (P.load_normalized_births, P.LOAD_NORMALIZED_BIRTHS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_matches_sql(spark, job, sql, which, request):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), sql, tables_dir)


def test_quarantine_reasons(spark, tables, tmp_path):
    q = str(tmp_path / "q")
    rows = P.ingest_registry_exports(spark, tables, quarantine_path=q).count()
    bad = spark.read.parquet(q).toPandas()
    total = duck(tables).execute("SELECT count(*) FROM registry_lines WHERE line_no > 1").fetchall()[0][0]
    assert rows + len(bad) == total
    assert set(bad.reason) <= {"blank", "header", "field_count"}


def test_header_join_without_broadcast(spark, tables):
    from natalis.sources.registry import parse_export_lines

    lines = spark.read.parquet(f"{tables}/registry_lines.parquet")
    broadcast = parse_export_lines(lines).toPandas().sort_values(["file_name", "line_no"]).reset_index(drop=True)
    shuffled = parse_export_lines(lines, small_side_rows=0).toPandas().sort_values(["file_name", "line_no"]).reset_index(drop=True)
    assert broadcast.fillna(-1).equals(shuffled.fillna(-1))


def test_load_normalized_births_rerun(spark, tables, tmp_path):
    out = str(tmp_path / "births")
    first = P.load_normalized_births(spark, tables, out_dir=out).toPandas()
    second = P.load_normalized_births(spark, tables, out_dir=out).toPandas()
    assert first.record_id.is_unique and second.record_id.is_unique
    assert len(first) == len(second)
    assert os.path.isdir(os.path.join(out, "_load_stats"))
    stats = spark.read.parquet(os.path.join(out, "_load_stats")).toPandas()
    assert (stats.rows_read >= stats.rows_written).all()
    assert stats.rows_written.sum() == len(second)


def test_published_files(spark, tables, tmp_path):
    out = str(tmp_path / "pub")
    P.publish_rate_summaries(spark, tables, out_dir=out)
    for name in ("year", "region", "state"):
        files = [f for f in os.listdir(os.path.join(out, name)) if f.endswith(".csv")]
        assert len(files) == 1
        with open(os.path.join(out, name, files[0]), encoding="utf-8") as fh:
            header = fh.readline().strip()
        assert header.startswith("ANO;") and header.endswith("AVG_BAIXO_PESO")


def test_attach_rates(spark, tables):
    df = P.attach_rates_to_features(spark, tables).toPandas()
    assert (df.rate.isna() == (df.rate_label == "N/A")).all()
