"""Registry code tables and fixed cut points.

These values define the registry's published groupings and must stay exactly
as written for results to match the published summaries.
"""

# Brazil's 27 federative units: IBGE two-digit code, abbreviation, name, region.
STATES = [
    ("11", "RO", "Rondônia", "Norte"),
    ("12", "AC", "Acre", "Norte"),
    ("13", "AM", "Amazonas", "Norte"),
    ("14", "RR", "Roraima", "Norte"),
    ("15", "PA", "Pará", "Norte"),
    ("16", "AP", "Amapá", "Norte"),
    ("17", "TO", "Tocantins", "Norte"),
    ("21", "MA", "Maranhão", "Nordeste"),
    ("22", "PI", "Piauí", "Nordeste"),
    ("23", "CE", "Ceará", "Nordeste"),
    ("24", "RN", "Rio Grande do Norte", "Nordeste"),
    ("25", "PB", "Paraíba", "Nordeste"),
    ("26", "PE", "Pernambuco", "Nordeste"),
    ("27", "AL", "Alagoas", "Nordeste"),
    ("28", "SE", "Sergipe", "Nordeste"),
    ("29", "BA", "Bahia", "Nordeste"),
    ("31", "MG", "Minas Gerais", "Sudeste"),
    ("32", "ES", "Espírito Santo", "Sudeste"),
    ("33", "RJ", "Rio de Janeiro", "Sudeste"),
    ("35", "SP", "São Paulo", "Sudeste"),
    ("41", "PR", "Paraná", "Sul"),
    ("42", "SC", "Santa Catarina", "Sul"),
    ("43", "RS", "Rio Grande do Sul", "Sul"),
    ("50", "MS", "Mato Grosso do Sul", "Centro Oeste"),
    ("51", "MT", "Mato Grosso", "Centro Oeste"),
    ("52", "GO", "Goiás", "Centro Oeste"),
    ("53", "DF", "Distrito Federal", "Centro Oeste"),
]

# Value given to an unknown or missing state code in every derived column.
UNKNOWN_STATE = "NA"

# Label shown on the map for a state without a published rate.
NO_RATE_LABEL = "N/A"

# Birth weight cut (grams) separating low from normal weight.
LOW_WEIGHT_GRAMS = 2500.0

# Count columns are capped at this value before analysis and modelling.
COUNT_CAP = 10.0

# The eleven features of the scoring sheet template, in template order.
SHEET_FEATURES = [
    "IDADEMAE", "IDADEPAI", "ESTCIVMAE", "ESCMAE", "QTDFILVIVO", "QTDFILMORT",
    "QTDPARTNOR", "QTDPARTCES", "QTDGESTANT", "GRAVIDEZ", "RACACORMAE",
]

# Parental ages: numeric features imputed with the training mean.
AGE_FEATURES = ["IDADEMAE", "IDADEPAI"]

# Count columns capped at COUNT_CAP.
COUNT_FEATURES = ["QTDFILVIVO", "QTDFILMORT", "QTDGESTANT", "QTDPARTNOR", "QTDPARTCES"]

# Categorical features in encoding order: four codes, then the five capped counts.
CATEGORICAL_FEATURES = [
    "ESTCIVMAE", "ESCMAE", "RACACORMAE", "GRAVIDEZ",
    "QTDFILVIVO", "QTDFILMORT", "QTDGESTANT", "QTDPARTNOR", "QTDPARTCES",
]

# Code columns reported one value at a time in the exploratory tables.
CATEGORY_REPORT_FEATURES = ["GRAVIDEZ", "ESTCIVMAE", "ESCMAE", "RACACORMAE"]

# Yearly files whose rows train the risk model.
TRAINING_FILES = ["DNOPEN22.csv", "DNOPEN23.csv"]

# Parental age bands: right-closed upper bounds and labels; above the last bound
# is the final label and a missing age is UNKNOWN_BAND.
AGE_BAND_BOUNDS = [16.0, 25.0, 35.0, 45.0]
AGE_BAND_LABELS = ["Idade_Menor16", "Idade_16_25", "Idade_25_35", "Idade_35_45", "Idade_maior45"]
UNKNOWN_BAND = "Unknown"

# Risk bands of a predicted probability: left-closed lower bounds and labels,
# numbered 1 to 4 in this order.
RISK_BAND_BOUNDS = [0.3, 0.6, 0.8]
RISK_BAND_LABELS = ["Baixo", "Moderado", "Alto", "Muito Alto"]

# Section-heading phrases removed when cleaning study text.
HEADING_PHRASES = ["resumo", "introdução", "revisão da literatura", "métodos", "base de dados"]

# Columns every uploaded scoring sheet must carry.
SHEET_COLUMNS = ["NOME_PACIENTE"] + SHEET_FEATURES

# Numeric registry columns read as doubles.
REGISTRY_NUMERIC = [
    "PESO", "IDADEMAE", "IDADEPAI", "ESTCIVMAE", "ESCMAE", "QTDFILVIVO", "QTDFILMORT",
    "QTDPARTNOR", "QTDPARTCES", "QTDGESTANT", "GRAVIDEZ", "RACACORMAE", "SERIESCMAE",
]

# Registry columns kept as text.
REGISTRY_TEXT = ["DTNASC", "CODMUNNASC", "CODMUNRES"]

# Running-number columns of the export layouts; either becomes record_id.
EXPORT_ID_COLUMNS = ["contador", "NUMERODN"]
