"""Prevalence jobs over the registry tables.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame. ``*_SQL``
constants restate, in DuckDB SQL over the same tables, what a job returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis.functions import codes
from natalis.functions.registry import (
    age_band,
    cap_count,
    low_weight_flag,
    nan_to_null,
    parse_packed_date,
    valid_weight,
)
from natalis.operators import prevalence as prev
from natalis.plans.sql_fragments import NORMALIZED_BIRTHS_CTE
from natalis.sources.registry import birth_records, distinct_births

_NORM_COLS = ["DTNASC", "CODMUNNASC", "PESO", "IDADEMAE", "RACACORMAE"]


def normalized_births(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record reduced to the columns the prevalence reports use."""
    return prev.normalize_births(distinct_births(spark, tables_dir, _NORM_COLS))


# ------------------------------------------------------------------ row-level


def parse_birth_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Birth date and year parsed from the packed ddMMyyyy field of each record."""
    return prev.with_birth_date(distinct_births(spark, tables_dir, ["DTNASC"]))


PARSE_BIRTH_DATES_SQL = f"""
WITH {NORMALIZED_BIRTHS_CTE}
SELECT record_id, DTNASC, birth_date, ANO AS birth_year FROM births
"""


def state_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State code, region, abbreviation and name of each record's birth municipality."""
    return prev.with_state_attributes(distinct_births(spark, tables_dir, ["CODMUNNASC"]))


STATE_ATTRIBUTES_SQL = f"""
WITH {NORMALIZED_BIRTHS_CTE}
SELECT record_id, UF, REGIAO AS region, ESTADO AS abbreviation, STATE_NAME AS state_name FROM births
"""


def normalize_births(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record reduced to mother's age and race, date, state, year, weight and region."""
    return normalized_births(spark, tables_dir)


NORMALIZE_BIRTHS_SQL = f"""
WITH {NORMALIZED_BIRTHS_CTE}
SELECT record_id,
  CASE WHEN isnan(IDADEMAE) THEN NULL ELSE IDADEMAE END AS IDADEMAE,
  CASE WHEN isnan(RACACORMAE) THEN NULL ELSE RACACORMAE END AS RACACORMAE,
  birth_date, UF, ANO,
  CASE WHEN isnan(PESO) THEN NULL ELSE PESO END AS PESO,
  REGIAO, ESTADO
FROM births
"""


def filter_valid_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with a recorded positive birth weight."""
    return distinct_births(spark, tables_dir, ["PESO"]).filter(valid_weight("PESO")).select("record_id", "PESO")


FILTER_VALID_WEIGHT_SQL = """
SELECT DISTINCT ON (record_id) record_id, PESO FROM birth_records
WHERE PESO > 0 AND NOT isnan(PESO) ORDER BY record_id
"""


def label_low_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model label of each record: 1 below 2,500 g."""
    return distinct_births(spark, tables_dir, ["PESO"]).select(
        "record_id", low_weight_flag("PESO").alias("PESO_BAIXO")
    )


LABEL_LOW_WEIGHT_SQL = """
SELECT DISTINCT ON (record_id) record_id,
  CASE WHEN PESO < 2500 AND NOT isnan(PESO) THEN 1 ELSE 0 END AS PESO_BAIXO
FROM birth_records ORDER BY record_id
"""


def flag_low_weight_inclusive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reporting flag of each record: 1 at or below 2,500 g."""
    return distinct_births(spark, tables_dir, ["PESO"]).select(
        "record_id", low_weight_flag("PESO", inclusive=True).alias("BAIXO_PESO")
    )


FLAG_LOW_WEIGHT_INCLUSIVE_SQL = """
SELECT DISTINCT ON (record_id) record_id,
  CASE WHEN PESO <= 2500 AND NOT isnan(PESO) THEN 1 ELSE 0 END AS BAIXO_PESO
FROM birth_records ORDER BY record_id
"""


def cap_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five count columns of each record capped at 10 (missing stays missing)."""
    df = distinct_births(spark, tables_dir, codes.COUNT_FEATURES)
    return df.select("record_id", *[cap_count(c).alias(c) for c in codes.COUNT_FEATURES])


CAP_COUNTS_SQL = "SELECT DISTINCT ON (record_id) record_id, " + ", ".join(
    f"CASE WHEN isnan({c}) THEN NULL WHEN {c} > 10 THEN 10.0 ELSE {c} END AS {c}" for c in codes.COUNT_FEATURES
) + " FROM birth_records ORDER BY record_id"


def age_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mother's and father's age band of each record."""
    df = distinct_births(spark, tables_dir, ["IDADEMAE", "IDADEPAI"])
    return df.select("record_id", age_band("IDADEMAE").alias("mother_band"), age_band("IDADEPAI").alias("father_band"))


def _age_band_sql(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 'Unknown' WHEN {c} <= 16 THEN 'Idade_Menor16' "
        f"WHEN {c} <= 25 THEN 'Idade_16_25' WHEN {c} <= 35 THEN 'Idade_25_35' "
        f"WHEN {c} <= 45 THEN 'Idade_35_45' ELSE 'Idade_maior45' END"
    )


AGE_BANDS_SQL = (
    f"SELECT DISTINCT ON (record_id) record_id, {_age_band_sql('IDADEMAE')} AS mother_band, "
    f"{_age_band_sql('IDADEPAI')} AS father_band FROM birth_records ORDER BY record_id"
)

_INT_CODES = ["ESTCIVMAE", "ESCMAE", "RACACORMAE", "GRAVIDEZ", "QTDFILVIVO", "QTDFILMORT", "QTDPARTNOR", "QTDPARTCES", "QTDGESTANT"]


def cast_registry_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doubles for weight and ages (NaN as null); integer codes, where a
    non-integral value gives null; municipality code kept as text."""
    df = distinct_births(spark, tables_dir, ["CODMUNNASC", "PESO", "IDADEMAE", "IDADEPAI"] + _INT_CODES)

    def as_int(c):
        v = nan_to_null(c)
        return F.when(v == F.floor(v), v.try_cast("int")).alias(c)

    return df.select(
        "record_id",
        "CODMUNNASC",
        *[nan_to_null(c).alias(c) for c in ["PESO", "IDADEMAE", "IDADEPAI"]],
        *[as_int(c) for c in _INT_CODES],
    )


CAST_REGISTRY_COLUMNS_SQL = (
    "SELECT DISTINCT ON (record_id) record_id, CODMUNNASC, "
    + ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in ["PESO", "IDADEMAE", "IDADEPAI"])
    + ", "
    + ", ".join(
        f"CASE WHEN NOT isnan({c}) AND {c} = floor({c}) AND abs({c}) < 2147483648 THEN {c}::INTEGER END AS {c}"
        for c in _INT_CODES
    )
    + " FROM birth_records ORDER BY record_id"
)

_MODEL_COLUMNS = [
    "ESTCIVMAE", "ESCMAE", "RACACORMAE", "QTDFILVIVO", "QTDFILMORT", "QTDGESTANT",
    "QTDPARTNOR", "QTDPARTCES", "IDADEPAI", "IDADEMAE", "GRAVIDEZ", "PESO",
]


def select_model_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 12 modelling columns of the 2022-23 records, NaN as null."""
    df = (
        birth_records(spark, tables_dir)
        .filter(F.col("source_file").isin(codes.TRAINING_FILES))
        .select("record_id", *_MODEL_COLUMNS)
        .dropDuplicates(["record_id"])
    )
    return df.select("record_id", *[nan_to_null(c).alias(c) for c in _MODEL_COLUMNS])


SELECT_MODEL_COLUMNS_SQL = (
    "SELECT DISTINCT ON (record_id) record_id, "
    + ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in _MODEL_COLUMNS)
    + " FROM birth_records WHERE source_file IN ('DNOPEN22.csv', 'DNOPEN23.csv') ORDER BY record_id"
)


# ------------------------------------------------------------------ rates


def rate_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published yearly low-weight rate over all records."""
    return prev.rates_of_counts(prev.birth_counts(birth_records(spark, tables_dir)), "ANO")


_RATE_SELECT = "count(*) AS births, 100.0::DOUBLE * sum(LOW_INCL) / count(*) AS rate, printf('%.2f', 100.0::DOUBLE * sum(LOW_INCL) / count(*)) AS AVG_BAIXO_PESO"

RATE_BY_YEAR_SQL = f"WITH {NORMALIZED_BIRTHS_CTE} SELECT ANO, {_RATE_SELECT} FROM births GROUP BY ANO"


def rate_by_year_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low-weight rate per birth year and region."""
    return prev.rates_of_counts(prev.birth_counts(birth_records(spark, tables_dir)), "ANO", "REGIAO")


RATE_BY_YEAR_REGION_SQL = f"WITH {NORMALIZED_BIRTHS_CTE} SELECT ANO, REGIAO, {_RATE_SELECT} FROM births GROUP BY ANO, REGIAO"


def rate_by_year_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low-weight rate per birth year and state."""
    return prev.rates_of_counts(prev.birth_counts(birth_records(spark, tables_dir)), "ANO", "ESTADO")


RATE_BY_YEAR_STATE_SQL = f"WITH {NORMALIZED_BIRTHS_CTE} SELECT ANO, ESTADO, {_RATE_SELECT} FROM births GROUP BY ANO, ESTADO"


def rate_by_year_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low-weight rate per birth year and municipality of birth.

    A municipality is the first six characters of its code; some older codes carry a
    check digit after them. Copies are dropped by all remaining columns, which Spark does
    by hashing although the code is text.
    """
    births = birth_records(spark, tables_dir).select(
        "record_id", F.year(parse_packed_date("DTNASC")).alias("ANO"), F.substring("CODMUNNASC", 1, 6).alias("CODMUN"),
        low_weight_flag("PESO", inclusive=True).alias("_low")).distinct()
    counts = births.groupBy("ANO", "CODMUN").agg(F.sum("_low").alias("_low"), F.count(F.lit(1)).alias("_births"))
    return prev.rates_of_counts(counts, "ANO", "CODMUN")


RATE_BY_YEAR_MUNICIPALITY_SQL = f"""
WITH {NORMALIZED_BIRTHS_CTE}
SELECT ANO, substr(CODMUNNASC, 1, 6) AS CODMUN, {_RATE_SELECT} FROM births GROUP BY ALL
"""


def series_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years of the lowest and highest published yearly rate (ties: latest year)."""
    yearly = rate_by_year(spark, tables_dir).filter(F.col("ANO").isNotNull()).select(
        "ANO", F.col("AVG_BAIXO_PESO").cast("double").alias("value")
    )
    return prev.series_extremes(yearly, "ANO", "value")


SERIES_EXTREMES_SQL = f"""
WITH {NORMALIZED_BIRTHS_CTE},
y AS (SELECT ANO, printf('%.2f', 100.0::DOUBLE * sum(LOW_INCL) / count(*))::DOUBLE AS value
      FROM births WHERE ANO IS NOT NULL GROUP BY ANO)
SELECT * FROM (SELECT 'lowest' AS kind, ANO, value FROM y ORDER BY value ASC, ANO DESC LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'highest' AS kind, ANO, value FROM y ORDER BY value DESC, ANO DESC LIMIT 1)
"""


def rate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six equal-width colour classes of the state rates of each year."""
    rates = (
        rate_by_year_state(spark, tables_dir)
        .filter((F.col("ESTADO") != codes.UNKNOWN_STATE) & F.col("ANO").isNotNull())
        .select("ANO", "ESTADO", F.col("AVG_BAIXO_PESO").cast("double").alias("rate"))
    )
    return prev.rate_classes(rates, "ANO", "rate")


RATE_CLASSES_SQL = f"""
WITH {NORMALIZED_BIRTHS_CTE},
r AS (SELECT ANO, ESTADO, printf('%.2f', 100.0::DOUBLE * sum(LOW_INCL) / count(*))::DOUBLE AS rate
      FROM births WHERE ANO IS NOT NULL AND ESTADO <> 'NA' GROUP BY ANO, ESTADO),
m AS (SELECT *, min(rate) OVER (PARTITION BY ANO) AS lo, max(rate) OVER (PARTITION BY ANO) AS hi FROM r)
SELECT ANO, ESTADO, rate,
  (CASE WHEN hi = lo THEN 1 ELSE least(6, 1 + floor(6.0::DOUBLE * (rate - lo) / (hi - lo))::INTEGER) END)::INTEGER AS rate_class
FROM m
"""


def sort_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The year-and-state summary in published order with a position column."""
    summary = rate_by_year_state(spark, tables_dir).select("ANO", "ESTADO", "AVG_BAIXO_PESO")
    return prev.sort_with_position(
        summary, F.col("ESTADO").desc(), F.col("ANO").desc_nulls_last()
    ).select("position", "ANO", "ESTADO", "AVG_BAIXO_PESO")


SORT_SUMMARY_SQL = f"""
WITH {NORMALIZED_BIRTHS_CTE},
r AS (SELECT ANO, ESTADO, printf('%.2f', 100.0::DOUBLE * sum(LOW_INCL) / count(*)) AS AVG_BAIXO_PESO
      FROM births GROUP BY ANO, ESTADO)
SELECT row_number() OVER (ORDER BY ESTADO COLLATE "binary" DESC, ANO DESC NULLS LAST)::BIGINT AS position,
  ANO, ESTADO, AVG_BAIXO_PESO FROM r
"""


def round_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two percentage roundings of each year-and-state share."""
    births = normalized_births(spark, tables_dir)
    agg = births.groupBy("ANO", "ESTADO").agg(
        F.sum(low_weight_flag("PESO", inclusive=True)).alias("_low"), F.count(F.lit(1)).alias("_births")
    )
    return agg.select("ANO", "ESTADO", *prev.rounded_percents(F.col("_low"), F.col("_births")))


ROUND_PERCENT_SQL = f"""
WITH {NORMALIZED_BIRTHS_CTE},
r AS (SELECT ANO, ESTADO, sum(LOW_INCL)::DOUBLE / count(*) AS x FROM births GROUP BY ANO, ESTADO)
SELECT ANO, ESTADO,
  round_even(100.0::DOUBLE * x * 100.0::DOUBLE, 0) / 100.0::DOUBLE AS pct2,
  100.0::DOUBLE * (round_even(x * 1000.0::DOUBLE, 0) / 1000.0::DOUBLE) AS pct3,
  printf('%.2f', round_even(100.0::DOUBLE * x * 100.0::DOUBLE, 0) / 100.0::DOUBLE) || '%' AS text2
FROM r
"""


# ------------------------------------------------------------------ shape and profile


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest ``record_id``.

    A top-k per task and one small merge; exact copies of a record are dropped
    among the candidates, widening the candidate set only if copies crowded it.
    """
    cols = ["record_id", "source_file", "DTNASC", "CODMUNNASC", "PESO"]
    base = birth_records(spark, tables_dir).select(*cols)
    k = n
    while True:
        cand = base.orderBy("record_id").limit(k)
        distinct = cand.dropDuplicates(["record_id"])
        got = distinct.count()
        total = cand.count()
        if got >= n or total < k:
            break
        k *= 2
    top = distinct.orderBy("record_id").limit(n)
    return prev.sort_with_position(top, F.col("record_id")).select(
        F.col("position").cast("int").alias("position"), *cols
    )


PREVIEW_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY record_id)::INTEGER AS position, *
FROM (SELECT DISTINCT ON (record_id) record_id, source_file, DTNASC, CODMUNNASC, PESO
      FROM birth_records ORDER BY record_id LIMIT 5)
"""


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct records and column count per source file and overall.

    Copies share their ``record_id`` and file, so the overall distinct count is
    the sum of the per-file ones: two additive aggregates, no distinct-count
    expansion.
    """
    df = birth_records(spark, tables_dir)
    n_cols = len(df.columns)
    per_record = df.groupBy("source_file", "record_id").agg(F.count(F.lit(1)).alias("n"))
    per_file = per_record.groupBy("source_file").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_records")
    )
    total = per_file.agg(F.sum("rows").alias("rows"), F.sum("distinct_records").alias("distinct_records")).select(
        F.lit(None).cast("string").alias("source_file"), "rows", "distinct_records"
    )
    out = per_file.unionByName(total)
    return out.select(
        "source_file",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("distinct_records").cast("bigint").alias("distinct_records"),
        F.lit(n_cols).cast("int").alias("columns"),
    )


TABLE_SHAPE_SQL = """
SELECT source_file, count(*)::BIGINT AS rows, count(DISTINCT record_id)::BIGINT AS distinct_records, 19 AS columns
FROM birth_records GROUP BY ROLLUP (source_file)
"""


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, non-null count and NaN count of every column, in one scan."""
    df = birth_records(spark, tables_dir)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in df.schema.fields:
        aggs.append(F.count(F.col(f.name)).alias(f"nn__{f.name}"))
        if f.dataType.typeName() in ("double", "float"):
            aggs.append(F.count_if(F.isnan(F.col(f.name))).alias(f"nan__{f.name}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"nan__{f.name}"))
    wide = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"nn__{f.name}").cast("bigint").alias("non_null"),
            F.col(f"nan__{f.name}").cast("bigint").alias("nan_count"),
            F.col("__rows").cast("bigint").alias("rows"),
        )
        for f in df.schema.fields
    ]
    return wide.select(F.inline(F.array(*entries)))


def file_year(source_file: str = "source_file"):
    """The year a yearly file covers: SINASC_YYYY.csv is YYYY, DNOPENYY.csv is 20YY."""
    long_form = F.regexp_extract(F.col(source_file), r"^SINASC_(\d{4})\.csv$", 1)
    short_form = F.regexp_extract(F.col(source_file), r"^DNOPEN(\d{2})\.csv$", 1)
    return F.coalesce(
        F.when(long_form != "", long_form.cast("int")),
        F.when(short_form != "", (F.lit(2000) + short_form.cast("int"))),
    )


def registry_quality_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality counts per yearly file, to review a load before publishing.

    Per file: rows, distinct records, repeated rows, and among distinct records
    those with an invalid birth date, born before the file's year (late
    registrations), with an unknown state, and without a usable weight (null,
    NaN or 0). Copies are counted once by aggregating per record first.
    """
    from natalis.functions.registry import parse_packed_date, state_abbreviation, state_code

    df = birth_records(spark, tables_dir).select("source_file", "record_id", "DTNASC", "CODMUNNASC", "PESO")
    per_record = df.groupBy("source_file", "record_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("DTNASC").alias("DTNASC"), F.first("CODMUNNASC").alias("CODMUNNASC"), F.first("PESO").alias("PESO"),
    )
    date = parse_packed_date("DTNASC")
    return per_record.groupBy("source_file").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_records"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
        F.count_if(date.isNull()).alias("invalid_dates"),
        F.count_if(F.year(date) < file_year()).alias("late_births"),
        F.count_if(state_abbreviation(state_code("CODMUNNASC")) == codes.UNKNOWN_STATE).alias("unknown_state"),
        F.count_if(~valid_weight("PESO")).alias("missing_weight"),
    )


REGISTRY_QUALITY_BY_FILE_SQL = f"""
WITH {NORMALIZED_BIRTHS_CTE},
c AS (SELECT source_file, count(*) AS rows, count(DISTINCT record_id) AS distinct_records FROM birth_records GROUP BY source_file),
q AS (
  SELECT source_file,
    count_if(birth_date IS NULL) AS invalid_dates,
    count_if(ANO < coalesce(TRY_CAST(regexp_extract(source_file, '^SINASC_(\\d{{4}})\\.csv$', 1) AS INTEGER),
                            2000 + TRY_CAST(regexp_extract(source_file, '^DNOPEN(\\d{{2}})\\.csv$', 1) AS INTEGER))) AS late_births,
    count_if(ESTADO = 'NA') AS unknown_state,
    count_if(NOT (PESO > 0 AND NOT isnan(PESO)) OR PESO IS NULL) AS missing_weight
  FROM births GROUP BY source_file
)
SELECT c.source_file, c.rows::BIGINT AS rows, c.distinct_records::BIGINT AS distinct_records,
  (c.rows - c.distinct_records)::BIGINT AS repeated_rows, q.invalid_dates::BIGINT AS invalid_dates,
  q.late_births::BIGINT AS late_births, q.unknown_state::BIGINT AS unknown_state, q.missing_weight::BIGINT AS missing_weight
FROM c JOIN q USING (source_file)
"""
