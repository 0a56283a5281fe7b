import pytest


@pytest.fixture
def texts(spark):
    """Rows of (doc_id, text, source, lang) as a documents table."""
    def make(rows, schema="doc_id long, text string, source string, lang string"):
        width = schema.count(",") + 1
        return spark.createDataFrame([tuple(r) + (None,) * (width - len(r)) for r in rows], schema)
    return make
