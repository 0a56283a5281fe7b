"""Jobs on the model's training rows: exploration, splits, rebalancing and
feature preparation fitted on training rows and applied to patient sheets."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis.functions import codes
from natalis.functions.registry import age_band, cap_count
from natalis.operators import features as feat
from natalis.operators import sampling
from natalis.plans.sql_fragments import TRAINING_ROWS_CTE
from natalis.sources.registry import one_per_key, training_rows, with_nan_as_null
from natalis.sources.tables import read_table

SEED = 42


def train_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model's training rows: 2022-23 records with a positive weight, labelled."""
    return training_rows(spark, tables_dir)


def patient_sheet_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (sheet_id, row_no); NaN becomes null."""
    sheets = read_table(spark, tables_dir, "patient_sheets")
    return with_nan_as_null(one_per_key(sheets, "sheet_id", "row_no"))


# ------------------------------------------------------------------ exploration


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of each label among the training rows."""
    counts = train_rows(spark, tables_dir).groupBy("PESO_BAIXO").agg(F.count(F.lit(1)).alias("rows"))
    return _with_share(counts)


def _with_share(counts: DataFrame) -> DataFrame:
    # At most two label rows: a window over them all is bounded.
    from pyspark.sql import Window

    total = F.sum("rows").over(Window.partitionBy(F.lit(1)))
    return counts.select("PESO_BAIXO", "rows", (F.col("rows") / total).alias("share"))


CLASS_BALANCE_SQL = f"""
WITH {TRAINING_ROWS_CTE}
SELECT PESO_BAIXO, count(*)::BIGINT AS rows, count(*) / sum(count(*)) OVER () AS share FROM train GROUP BY PESO_BAIXO
"""


def mean_std_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample standard deviation of parental ages per label."""
    return train_rows(spark, tables_dir).groupBy("PESO_BAIXO").agg(
        F.avg("IDADEMAE").alias("mother_mean"), F.stddev_samp("IDADEMAE").alias("mother_std"),
        F.avg("IDADEPAI").alias("father_mean"), F.stddev_samp("IDADEPAI").alias("father_std"),
    )


MEAN_STD_BY_LABEL_SQL = f"""
WITH {TRAINING_ROWS_CTE}
SELECT PESO_BAIXO, avg(IDADEMAE) AS mother_mean, stddev_samp(IDADEMAE) AS mother_std,
  avg(IDADEPAI) AS father_mean, stddev_samp(IDADEPAI) AS father_std
FROM train GROUP BY PESO_BAIXO
"""


def _rate_by_variables(rows: DataFrame, variables, value_type: str) -> DataFrame:
    """Rate and row count per (variable, value); one unpivot, one aggregate.

    Null values are dropped for their own variable only.
    """
    long = rows.select(
        "PESO_BAIXO",
        F.inline(F.array(*[
            F.struct(F.lit(name).alias("variable"), expr.cast(value_type).alias("value")) for name, expr in variables
        ])),
    ).filter(F.col("value").isNotNull())
    return long.groupBy("variable", "value").agg(
        F.count(F.lit(1)).alias("rows"), (F.lit(100.0) * F.avg(F.col("PESO_BAIXO").cast("double"))).alias("rate")
    )


def rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low-weight rate and count per value of the four coded variables."""
    rows = train_rows(spark, tables_dir)
    return _rate_by_variables(rows, [(c, F.col(c)) for c in codes.CATEGORY_REPORT_FEATURES], "double")


RATE_BY_CATEGORY_SQL = f"""
WITH {TRAINING_ROWS_CTE},
long AS (
  UNPIVOT (SELECT PESO_BAIXO, GRAVIDEZ, ESTCIVMAE, ESCMAE, RACACORMAE FROM train)
  ON GRAVIDEZ, ESTCIVMAE, ESCMAE, RACACORMAE INTO NAME variable VALUE value
)
SELECT variable, value, count(*)::BIGINT AS rows, 100.0::DOUBLE * avg(PESO_BAIXO::DOUBLE) AS rate
FROM long WHERE value IS NOT NULL GROUP BY variable, value
"""


def rate_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low-weight rate and count per parental age band."""
    rows = train_rows(spark, tables_dir)
    out = _rate_by_variables(rows, [("mother", age_band("IDADEMAE")), ("father", age_band("IDADEPAI"))], "string")
    return out.select(F.col("variable").alias("parent"), F.col("value").alias("band"), "rows", "rate")


def _band_sql(c):
    return (
        f"CASE WHEN {c} IS NULL THEN 'Unknown' WHEN {c} <= 16 THEN 'Idade_Menor16' WHEN {c} <= 25 THEN 'Idade_16_25' "
        f"WHEN {c} <= 35 THEN 'Idade_25_35' WHEN {c} <= 45 THEN 'Idade_35_45' ELSE 'Idade_maior45' END"
    )


RATE_BY_AGE_BAND_SQL = f"""
WITH {TRAINING_ROWS_CTE},
long AS (
  SELECT 'mother' AS parent, {_band_sql('IDADEMAE')} AS band, PESO_BAIXO FROM train
  UNION ALL SELECT 'father', {_band_sql('IDADEPAI')}, PESO_BAIXO FROM train
)
SELECT parent, band, count(*)::BIGINT AS rows, 100.0::DOUBLE * avg(PESO_BAIXO::DOUBLE) AS rate FROM long GROUP BY parent, band
"""


def rate_by_capped_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low-weight rate and count per value of each capped count column."""
    rows = train_rows(spark, tables_dir)
    return _rate_by_variables(rows, [(c, cap_count(c)) for c in codes.COUNT_FEATURES], "int")


RATE_BY_CAPPED_COUNT_SQL = f"""
WITH {TRAINING_ROWS_CTE},
long AS (
  UNPIVOT (SELECT PESO_BAIXO, {', '.join(f'CASE WHEN {c} > 10 THEN 10 ELSE {c} END::INTEGER AS {c}' for c in codes.COUNT_FEATURES)} FROM train)
  ON {', '.join(codes.COUNT_FEATURES)} INTO NAME variable VALUE value
)
SELECT variable, value, count(*)::BIGINT AS rows, 100.0::DOUBLE * avg(PESO_BAIXO::DOUBLE) AS rate
FROM long WHERE value IS NOT NULL GROUP BY variable, value
"""


# ------------------------------------------------------------------ split and rebalancing


def split_rows(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Training rows with ``is_validation`` (exactly ceil(20%) of them)."""
    return sampling.train_validation_split(train_rows(spark, tables_dir), "record_id", 0.2, seed)


def train_validation_split(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Seeded 80/20 assignment of the training rows, exact in size."""
    return split_rows(spark, tables_dir, seed).select("record_id", "is_validation")


def undersample(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Minority rows plus as many seeded majority rows."""
    rows = train_rows(spark, tables_dir).select("record_id", "PESO_BAIXO")
    return sampling.undersample(rows, "record_id", "PESO_BAIXO", seed)


def oversample(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """All rows plus seeded minority redraws until the classes match."""
    rows = train_rows(spark, tables_dir).select("record_id", "PESO_BAIXO")
    return sampling.oversample(rows, "record_id", "PESO_BAIXO", seed).select(
        "record_id", F.col("copy_no").cast("int").alias("copy_no"), "PESO_BAIXO"
    )


def balanced_class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-row weight making both classes carry equal total weight."""
    rows = train_rows(spark, tables_dir).select("record_id", "PESO_BAIXO")
    return sampling.balanced_weights(rows, "PESO_BAIXO")


BALANCED_CLASS_WEIGHTS_SQL = f"""
WITH {TRAINING_ROWS_CTE}
SELECT record_id, PESO_BAIXO,
  (SELECT count(*) FROM train)::DOUBLE / (2 * count(*) OVER (PARTITION BY PESO_BAIXO)) AS weight FROM train
"""


# ------------------------------------------------------------------ feature preparation


def fit_features(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """Feature preparation fitted on all training rows."""
    return feat.feature_pipeline().fit(train_rows(spark, tables_dir))


def impute_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patient sheet ages with missing values filled by the training means."""
    model = fit_features(spark, tables_dir)
    out = model.transform(patient_sheet_rows(spark, tables_dir))
    return out.select("sheet_id", "row_no", F.col(feat.MOTHER_AGE).alias("IDADEMAE"), F.col(feat.FATHER_AGE).alias("IDADEPAI"))


IMPUTE_MEAN_SQL = f"""
WITH {TRAINING_ROWS_CTE},
m AS (SELECT avg(IDADEMAE) AS am, avg(IDADEPAI) AS ap FROM train),
s AS (SELECT DISTINCT ON (sheet_id, row_no) * FROM patient_sheets ORDER BY sheet_id, row_no)
SELECT sheet_id, row_no,
  CASE WHEN IDADEMAE IS NULL OR isnan(IDADEMAE) THEN am ELSE IDADEMAE END AS IDADEMAE,
  CASE WHEN IDADEPAI IS NULL OR isnan(IDADEPAI) THEN ap ELSE IDADEPAI END AS IDADEPAI
FROM s, m
"""


def impute_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patient sheet categoricals with missing values filled by the training modes."""
    model = fit_features(spark, tables_dir)
    out = model.transform(patient_sheet_rows(spark, tables_dir))
    return out.select(
        "sheet_id", "row_no",
        *[F.col(f"{c}__imp").alias(c) for c in codes.CATEGORICAL_FEATURES],
    )


def _mode_sql() -> str:
    parts = []
    for c in codes.CATEGORICAL_FEATURES:
        v = f"CASE WHEN {c} > 10 THEN 10 ELSE {c} END" if c in codes.COUNT_FEATURES else c
        parts.append(
            f"(SELECT v FROM (SELECT {v} AS v, count(*) AS k FROM train WHERE {c} IS NOT NULL GROUP BY 1) "
            f"ORDER BY k DESC, v LIMIT 1) AS m_{c}"
        )
    return ", ".join(parts)


def _sheet_value(c: str) -> str:
    v = f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"
    if c in codes.COUNT_FEATURES:
        v = f"CASE WHEN ({v}) > 10 THEN 10 ELSE ({v}) END"
    return v


IMPUTE_MODE_SQL = f"""
WITH {TRAINING_ROWS_CTE},
m AS (SELECT {_mode_sql()}),
s AS (SELECT DISTINCT ON (sheet_id, row_no) * FROM patient_sheets ORDER BY sheet_id, row_no)
SELECT sheet_id, row_no, {', '.join(f'coalesce({_sheet_value(c)}, m_{c})::DOUBLE AS {c}' for c in codes.CATEGORICAL_FEATURES)}
FROM s, m
"""


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sheet line and categorical feature: value, slot among the sorted
    training categories (null when unseen) and the number of categories."""
    model = fit_features(spark, tables_dir)
    cats = feat.fitted_categories(model)
    out = model.transform(patient_sheet_rows(spark, tables_dir))
    entries = [
        F.struct(
            F.lit(c).alias("feature"),
            F.col(f"{c}__imp").alias("value"),
            F.col(f"{c}{feat.SLOT_SUFFIX}").alias("slot"),
            F.lit(len(cs)).alias("n_categories"),
        )
        for c, cs in zip(codes.CATEGORICAL_FEATURES, cats)
    ]
    return out.select("sheet_id", "row_no", F.inline(F.array(*entries)))


def _capped(c: str) -> str:
    return f"CASE WHEN {c} > 10 THEN 10 ELSE {c} END" if c in codes.COUNT_FEATURES else c


ONE_HOT_ENCODE_SQL = f"""
WITH {TRAINING_ROWS_CTE},
m AS (SELECT {_mode_sql()}),
tf AS (SELECT {', '.join(f'coalesce({_capped(c)}, m_{c}) AS {c}' for c in codes.CATEGORICAL_FEATURES)} FROM train, m),
cats AS (
  {' UNION ALL '.join(f"SELECT '{c}' AS feature, list_sort(list_distinct(list({c}))) AS vals FROM tf" for c in codes.CATEGORICAL_FEATURES)}
),
s AS (SELECT DISTINCT ON (sheet_id, row_no) * FROM patient_sheets ORDER BY sheet_id, row_no),
sv AS (
  {' UNION ALL '.join(f"SELECT sheet_id, row_no, '{c}' AS feature, coalesce({_sheet_value(c)}, m_{c})::DOUBLE AS value FROM s, m" for c in codes.CATEGORICAL_FEATURES)}
)
SELECT sv.sheet_id, sv.row_no, sv.feature, sv.value, (list_position(c.vals, sv.value) - 1)::INTEGER AS slot,
  len(c.vals)::INTEGER AS n_categories
FROM sv JOIN cats c USING (feature)
"""


def preprocess_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full feature preparation fitted on training rows, applied to the sheets."""
    from pyspark.ml.functions import vector_to_array

    model = fit_features(spark, tables_dir)
    cats = feat.fitted_categories(model)
    size = 2 + sum(len(c) for c in cats)
    out = model.transform(patient_sheet_rows(spark, tables_dir))
    return out.select(
        "sheet_id", "row_no",
        F.col(feat.MOTHER_AGE).alias("mother_age"),
        F.col(feat.FATHER_AGE).alias("father_age"),
        F.array(*[F.col(c) for c in feat.slot_columns()]).alias("slots"),
        F.lit(size).alias("vector_size"),
        vector_to_array("features").alias("features"),
    )
