"""DuckDB SQL fragments shared by the SQL statements of what the jobs return.

Each job module states, as SQL over the same tables, what it returns; the tests
run that SQL in DuckDB and compare. The fragments below restate the common
steps (one row per record, date parsing, state lookups) once.
"""

from natalis.functions import codes

STATE_VALUES = ", ".join(
    f"('{uf}', '{abbr}', '{name}', '{region}')" for uf, abbr, name, region in codes.STATES
)

# One row per record, NaN as null, with birth date, year and state attributes.
NORMALIZED_BIRTHS_CTE = f"""
states(uf, abbr, sname, region) AS (VALUES {STATE_VALUES}),
b AS (
  SELECT DISTINCT ON (record_id) * FROM birth_records ORDER BY record_id
),
nb AS (
  SELECT b.*,
    CASE WHEN regexp_full_match(DTNASC, '[0-9]{{1,8}}')
         THEN try_strptime(lpad(DTNASC, 8, '0'), '%d%m%Y')::DATE END AS birth_date,
    substr(CODMUNNASC, 1, 2) AS UF_
  FROM b
),
births AS (
  SELECT nb.*, year(birth_date)::INTEGER AS ANO, UF_ AS UF,
    coalesce(s.region, 'NA') AS REGIAO, coalesce(s.abbr, 'NA') AS ESTADO,
    coalesce(s.sname, 'NA') AS STATE_NAME,
    CASE WHEN PESO <= 2500 AND NOT isnan(PESO) THEN 1 ELSE 0 END AS LOW_INCL
  FROM nb LEFT JOIN states s ON s.uf = nb.UF_
)
"""

# Training rows: 2022-23 files, one per record, NaN as null, positive weight.
TRAINING_ROWS_CTE = """
tb AS (
  SELECT DISTINCT ON (record_id) * FROM birth_records
  WHERE source_file IN ('DNOPEN22.csv', 'DNOPEN23.csv') ORDER BY record_id
),
train AS (
  SELECT record_id,
    CASE WHEN isnan(PESO) THEN NULL ELSE PESO END AS PESO,
    CASE WHEN isnan(IDADEMAE) THEN NULL ELSE IDADEMAE END AS IDADEMAE,
    CASE WHEN isnan(IDADEPAI) THEN NULL ELSE IDADEPAI END AS IDADEPAI,
    CASE WHEN isnan(ESTCIVMAE) THEN NULL ELSE ESTCIVMAE END AS ESTCIVMAE,
    CASE WHEN isnan(ESCMAE) THEN NULL ELSE ESCMAE END AS ESCMAE,
    CASE WHEN isnan(RACACORMAE) THEN NULL ELSE RACACORMAE END AS RACACORMAE,
    CASE WHEN isnan(GRAVIDEZ) THEN NULL ELSE GRAVIDEZ END AS GRAVIDEZ,
    CASE WHEN isnan(QTDFILVIVO) THEN NULL ELSE QTDFILVIVO END AS QTDFILVIVO,
    CASE WHEN isnan(QTDFILMORT) THEN NULL ELSE QTDFILMORT END AS QTDFILMORT,
    CASE WHEN isnan(QTDGESTANT) THEN NULL ELSE QTDGESTANT END AS QTDGESTANT,
    CASE WHEN isnan(QTDPARTNOR) THEN NULL ELSE QTDPARTNOR END AS QTDPARTNOR,
    CASE WHEN isnan(QTDPARTCES) THEN NULL ELSE QTDPARTCES END AS QTDPARTCES,
    CASE WHEN PESO < 2500 THEN 1 ELSE 0 END AS PESO_BAIXO
  FROM tb WHERE PESO > 0 AND NOT isnan(PESO)
)
"""

# Logged scores: one row per pred_id, null scores dropped.
SCORED_ROWS_CTE = """
scored AS (
  SELECT DISTINCT ON (pred_id) pred_id, model_version, PESO_BAIXO AS label, Predito AS score
  FROM prediction_log WHERE Predito IS NOT NULL ORDER BY pred_id
)
"""


def _export_field(name: str) -> str:
    return f"f[list_position(hf, '{name}')]"


# Export lines bound by their own file's header; one row per accepted data line.
EXPORT_ROWS_CTE = (
    """
xl AS (
  SELECT file_name, line_no, line,
    list_transform(string_split(line, ';'), lambda x: replace(regexp_replace(x, '^"(.*)"$', '\\1'), '""', '"')) AS f
  FROM registry_lines
),
xh AS (SELECT file_name, line AS hline, f AS hf FROM xl WHERE line_no = 1),
xd AS (
  SELECT xl.*, xh.hline, xh.hf FROM xl JOIN xh USING (file_name)
  WHERE xl.line_no > 1 AND trim(xl.line) <> '' AND xl.line <> xh.hline AND xl.f <> xh.hf AND len(xl.f) = len(xh.hf)
),
exports AS (
  SELECT file_name, line_no,
    coalesce(TRY_CAST(TRY_CAST(""" + _export_field("contador") + """ AS DECIMAL(38,0)) AS BIGINT),
             TRY_CAST(TRY_CAST(""" + _export_field("NUMERODN") + """ AS DECIMAL(38,0)) AS BIGINT)) AS record_id,
"""
    + ",\n".join(f"    nullif({_export_field(c)}, '') AS {c}" for c in codes.REGISTRY_TEXT)
    + ",\n"
    + ",\n".join(f"    TRY_CAST({_export_field(c)} AS DOUBLE) AS {c}" for c in codes.REGISTRY_NUMERIC)
    + """
  FROM xd
)
"""
)

# Yearly rows and export rows appended by name, repeated rows kept.
ALL_ROWS_CTE = (
    EXPORT_ROWS_CTE
    + """,
all_rows AS (
  SELECT record_id, source_file, """
    + ", ".join(codes.REGISTRY_TEXT + codes.REGISTRY_NUMERIC)
    + """, loaded_at FROM birth_records
  UNION ALL
  SELECT record_id, file_name AS source_file, """
    + ", ".join(codes.REGISTRY_TEXT + codes.REGISTRY_NUMERIC)
    + """, NULL::TIMESTAMPTZ AS loaded_at FROM exports
)
"""
)

# All rows once per record, normalized, for the published summaries.
ALL_NORMALIZED_CTE = (
    ALL_ROWS_CTE
    + f""",
states(uf, abbr, sname, region) AS (VALUES {STATE_VALUES}),
ab AS (SELECT DISTINCT ON (record_id) * FROM all_rows ORDER BY record_id),
anb AS (
  SELECT ab.*,
    CASE WHEN regexp_full_match(DTNASC, '[0-9]{{1,8}}')
         THEN try_strptime(lpad(DTNASC, 8, '0'), '%d%m%Y')::DATE END AS birth_date,
    substr(CODMUNNASC, 1, 2) AS UF
  FROM ab
),
allb AS (
  SELECT anb.*, year(birth_date)::INTEGER AS year, coalesce(s.region, 'NA') AS region,
    coalesce(s.abbr, 'NA') AS state,
    CASE WHEN PESO <= 2500 AND NOT isnan(PESO) THEN 1 ELSE 0 END AS LOW_INCL
  FROM anb LEFT JOIN states s ON s.uf = anb.UF
),
summary AS (
  SELECT CASE WHEN grouping(region) = 0 THEN 'region' WHEN grouping(state) = 0 THEN 'state' ELSE 'year' END AS level,
    year, coalesce(CASE WHEN grouping(region) = 0 THEN region END, CASE WHEN grouping(state) = 0 THEN state END) AS grp,
    count(*)::BIGINT AS births, 100.0::DOUBLE * sum(LOW_INCL) / count(*) AS rate,
    printf('%.2f', 100.0::DOUBLE * sum(LOW_INCL) / count(*)) AS rate_text
  FROM allb GROUP BY GROUPING SETS ((year), (year, region), (year, state))
)
"""
)
