import math

import pytest

from natalis.plans import training_data as T
from tests.conftest import assert_same, duck

CASES = [
    (T.class_balance, T.CLASS_BALANCE_SQL),
    (T.mean_std_by_label, T.MEAN_STD_BY_LABEL_SQL),
    (T.rate_by_category, T.RATE_BY_CATEGORY_SQL),
    (T.rate_by_age_band, T.RATE_BY_AGE_BAND_SQL),
    (T.rate_by_capped_count, T.RATE_BY_CAPPED_COUNT_SQL),
    (T.balanced_class_weights, T.BALANCED_CLASS_WEIGHTS_SQL),
    (T.impute_mean, T.IMPUTE_MEAN_SQL),
    (T.impute_mode, T.IMPUTE_MODE_SQL),
    (T.one_hot_encode, T.ONE_HOT_ENCODE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_matches_sql(spark, job, sql, which, request):
    tables_dir = request.getfixturevalue(which)
    assert_same(job(spark, tables_dir), sql, tables_dir)


def _n_train(tables_dir):
    con = duck(tables_dir)
    return con.execute(
        "SELECT count(DISTINCT record_id) FROM birth_records WHERE source_file IN ('DNOPEN22.csv','DNOPEN23.csv') "
        "AND PESO > 0 AND NOT isnan(PESO)"
    ).fetchall()[0][0]


def test_split_exact_and_stable(spark, tables):
    n = _n_train(tables)
    a = T.train_validation_split(spark, tables).toPandas()
    assert len(a) == n and a.record_id.is_unique
    assert a.is_validation.sum() == math.ceil(n / 5)
    # Same seed, different partitioning: same assignment.
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = T.train_validation_split(spark, tables).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    m = a.merge(b, on="record_id")
    assert (m.is_validation_x == m.is_validation_y).all()


def test_undersample_and_oversample(spark, tables):
    u = T.undersample(spark, tables).toPandas()
    assert u.record_id.is_unique
    counts = u.PESO_BAIXO.value_counts()
    assert counts[0] == counts[1]
    o = T.oversample(spark, tables).toPandas()
    counts = o.PESO_BAIXO.value_counts()
    assert counts[0] == counts[1]
    assert not o.duplicated(["record_id", "copy_no"]).any()
    assert (o.copy_no == 0).sum() == _n_train(tables)


def test_one_hot_and_preprocess(spark, tables):
    oh = T.one_hot_encode(spark, tables).toPandas()
    assert (oh.slot.dropna() < oh.n_categories[oh.slot.notna()]).all()
    esc0 = oh[(oh.feature == "ESCMAE") & (oh.value == 0)]
    assert esc0.slot.isna().all()
    pf = T.preprocess_features(spark, tables).toPandas()
    for _, r in pf.iterrows():
        assert len(r.features) == r.vector_size
        nz = sum(1 for v in r.features if v != 0)
        assert nz <= 2 + sum(1 for s in r.slots if s is not None and s == s)
        assert r.features[0] == r.mother_age and r.features[1] == r.father_age
