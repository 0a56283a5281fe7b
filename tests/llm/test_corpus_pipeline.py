"""The stages from documents to training sequences, on odd rows and with further columns."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from natalis.sources.tables import checkpoint

# Names that the operations use for their own results.
CLASHING = ("evidence", "quality", "kept", "m", "strict", "site_quality", "base_failed", "spans", "fingerprint", "row", "_host")


@pytest.fixture(scope="module")
def documents(spark, tables):
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    # A made-up credential, a null text and a repeated row beside the given documents.
    clean = docs.filter("doc_id = 1").select(docs.columns)
    odd = clean.withColumn("text", F.lit(None).cast("string")).withColumn("doc_id", F.lit(None).cast("long"))
    secret = docs.withColumn("text", F.concat("text", F.lit(" password=abcdefgh12345"))).filter("doc_id = 2")
    return checkpoint(docs.unionByName(clean).unionByName(odd).unionByName(secret))


def test_stages_keep_all_columns_as_they_are(spark, tables, documents):
    mark = F.concat(F.lit("own "), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    docs = documents.select("*", *[mark.alias(name) for name in CLASHING])
    count = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = checkpoint(stage(spark, docs, tables))
        assert after.columns == docs.columns and after.dtypes == docs.dtypes, name
        assert after.filter(" or ".join(f"`{c}` <> concat('own ', coalesce(string(doc_id), ''))" for c in CLASHING)).isEmpty(), name
        assert 0 < after.count() <= count, name
        docs, count = after, after.count()
    assert docs.filter(F.col("text").contains("abcdefgh12345") | F.col("text").isNull()).isEmpty()
    packed = corpus_pipeline.pack(spark, docs, tables)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_an_empty_table_passes_all_stages(spark, tables, documents):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents.limit(0), tables).isEmpty()
