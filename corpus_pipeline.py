"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that go on, with
the columns of the ``documents`` table; the last returns where each document's tokens lie
in the training sequences. ``run`` writes every stage's result as Parquet and reads it
again as the next one's input, so a lost executor never repeats an earlier stage.

A null text counts as empty. Repeated rows are judged alike, and near-copies, repeated rows
among them, are reduced to one. An empty table passes through all stages. Further columns
of any name are kept as they are until the last stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis.llm import host_rules, jobs, quality_model, secret_scan, similar_texts
from natalis.sources.tables import read_table, shared_root


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, given their text and site."""
    model = quality_model.fit_quality_model(docs, read_table(spark, tables_dir, "labels"))
    rows = docs.select(F.struct("*").alias("row"), "source", "lang", model.log_odds(quality_model.features(F.col("text"))).alias("evidence"))
    return quality_model.judge_quality(rows).filter("kept").select("row.*")


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their host."""
    rows = docs.select(F.struct("*").alias("row"), "source", "text")
    return host_rules.apply_host_rules(host_rules.measure(rows)).filter("kept").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-identical texts."""
    return similar_texts.keep_one_of_each(docs, jobs.SIMHASH_SHINGLE, jobs.SIMHASH_DISTANCE)


def mask_credentials(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts masked."""
    return secret_scan.mask_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of fixed length."""
    return jobs.pack_texts(docs)


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("quality rules", drop_rule_breakers),
    ("SimHash near-dedup", drop_near_copies),
    ("secret scans", mask_credentials),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table.

    Results are kept under a new folder in the session's shared folder, one per stage.
    """
    folder = os.path.join(shared_root(spark), "corpus-pipeline", uuid.uuid4().hex)
    docs = read_table(spark, tables_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = os.path.join(folder, f"{number}-{name.lower().replace(' ', '-')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
