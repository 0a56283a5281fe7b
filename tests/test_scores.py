import pytest

from natalis.plans import scores as S
from tests.conftest import assert_same

CASES = [
    (S.apply_threshold, S.APPLY_THRESHOLD_SQL),
    (S.risk_bands, S.RISK_BANDS_SQL),
    (S.confusion_matrix, S.CONFUSION_MATRIX_SQL),
    (S.classification_report, S.CLASSIFICATION_REPORT_SQL),
    (S.optimize_threshold, S.OPTIMIZE_THRESHOLD_SQL),
    (S.brier_score, S.BRIER_SCORE_SQL),
    (S.calibration_curve, S.CALIBRATION_CURVE_SQL),
    (S.risk_band_report, S.RISK_BAND_REPORT_SQL),
    (S.audit_model_by_group, S.AUDIT_MODEL_BY_GROUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_matches_sql(spark, job, sql, which, request):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), sql, tables_dir)
