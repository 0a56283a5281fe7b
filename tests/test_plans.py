"""Physical-plan checks: native stages only, pruned scans, pushed filters."""

import pytest

from natalis.plans import prevalence as P
from natalis.plans import publishing as Pub
from natalis.plans import scores as S
from natalis.plans import training_data as T

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


NATIVE_JOBS = [
    P.rate_by_year, P.rate_by_year_region, P.rate_by_year_state, P.normalize_births, P.parse_birth_dates,
    P.state_attributes, P.cap_counts, P.age_bands, P.series_extremes, P.rate_classes, P.sort_summary,
    P.round_percent, P.table_shape, P.column_profile, S.confusion_matrix, S.classification_report,
    S.optimize_threshold, S.brier_score, S.calibration_curve, S.risk_band_report, T.class_balance,
    T.mean_std_by_label, T.rate_by_category, T.rate_by_age_band, T.rate_by_capped_count,
    Pub.union_registry_sources, Pub.trend_report, Pub.build_state_map_layer,
]


@pytest.mark.parametrize("job", NATIVE_JOBS, ids=[j.__name__ for j in NATIVE_JOBS])
def test_no_python_stage(spark, tables, job):
    text = plan(job(spark, tables))
    assert not any(node in text for node in PYTHON_NODES), text


def test_rate_scan_reads_only_needed_columns(spark, tables):
    text = plan(P.rate_by_year_region(spark, tables))
    assert "ReadSchema: struct<record_id:bigint,DTNASC:string,CODMUNNASC:string,PESO:double>" in text


def test_training_rows_push_file_filter(spark, tables):
    text = plan(T.train_rows(spark, tables))
    assert "PushedFilters: [In(source_file, [DNOPEN22.csv,DNOPEN23.csv])" in text


def test_rates_aggregate_before_shuffle(spark, tables):
    text = plan(P.rate_by_year(spark, tables))
    assert text.count("HashAggregate") >= 2 and "partial_sum" in text
