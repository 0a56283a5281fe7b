import pytest

from natalis.plans import prevalence as P
from tests.conftest import assert_same

CASES = [
    (P.parse_birth_dates, P.PARSE_BIRTH_DATES_SQL),
    (P.state_attributes, P.STATE_ATTRIBUTES_SQL),
    (P.normalize_births, P.NORMALIZE_BIRTHS_SQL),
    (P.filter_valid_weight, P.FILTER_VALID_WEIGHT_SQL),
    (P.label_low_weight, P.LABEL_LOW_WEIGHT_SQL),
    (P.flag_low_weight_inclusive, P.FLAG_LOW_WEIGHT_INCLUSIVE_SQL),
    (P.cap_counts, P.CAP_COUNTS_SQL),
    (P.age_bands, P.AGE_BANDS_SQL),
    (P.cast_registry_columns, P.CAST_REGISTRY_COLUMNS_SQL),
    (P.select_model_columns, P.SELECT_MODEL_COLUMNS_SQL),
    (P.rate_by_year, P.RATE_BY_YEAR_SQL),
    (P.rate_by_year_region, P.RATE_BY_YEAR_REGION_SQL),
    (P.rate_by_year_state, P.RATE_BY_YEAR_STATE_SQL),
    (P.rate_by_year_municipality, P.RATE_BY_YEAR_MUNICIPALITY_SQL),
    (P.series_extremes, P.SERIES_EXTREMES_SQL),
    (P.rate_classes, P.RATE_CLASSES_SQL),
    (P.sort_summary, P.SORT_SUMMARY_SQL),
    (P.round_percent, P.ROUND_PERCENT_SQL),
    (P.preview_rows, P.PREVIEW_ROWS_SQL),
    (P.table_shape, P.TABLE_SHAPE_SQL),
    (P.registry_quality_by_file, P.REGISTRY_QUALITY_BY_FILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_matches_sql(spark, job, sql, which, request):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), sql, tables_dir)


def test_column_profile(spark, tables):
    df = P.column_profile(spark, tables).toPandas().set_index("column_name")
    assert len(df) == 19
    assert df.loc["PESO", "data_type"] == "double"
    assert df.loc["loaded_at", "data_type"] == "timestamp"
    assert (df["non_null"] <= df["rows"]).all()
