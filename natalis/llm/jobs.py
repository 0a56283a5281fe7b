"""The operations applied to whole tables: each job takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis.llm import (host_rules, importance_sampling, nearest_vectors, page_text, piece_encoding, private_data, quality_model,
                         secret_scan, sequence_packing, set_join, sharding, similar_texts)
from natalis.llm.expressions import span_text
from natalis.sources.tables import checkpoint, read_table

SHARDS = 40
SEQUENCE_TOKENS, SEQUENCE_END = 4_096, 1
SIMHASH_SHINGLE, SIMHASH_DISTANCE = 3, 3


def _span_columns(spans: Column, kinds: tuple[str, ...]) -> list[Column]:
    """A count per pattern kind, the digest of their spans, and all spans as text."""
    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    base = F.filter(spans, lambda s: s["rank"] < len(kinds))
    counts = [count(kind).alias(f"n_{kind}") for kind in kinds]
    return [*counts, F.sha2(span_text(base), 256).alias("base_sha256"), span_text(spans).alias("spans")]


def search_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by cosine."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest_vectors.find_nearest(vectors, vectors.filter("vec_id % 50 = 0"), 5)


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts by pattern and all spans."""
    docs = read_table(spark, tables_dir, "documents")
    found = checkpoint(docs.select("doc_id", secret_scan.find_secrets(F.col("text")).alias("found")))
    limits = secret_scan.random_token_limit(found, "found")
    spans = found.select("doc_id", secret_scan.accepted(F.col("found"), limits).alias("s"))
    return spans.select("doc_id", *_span_columns(F.col("s"), secret_scan.KINDS[:3]))


def scan_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by pattern and all spans, terms included
    that the corpus shows to reveal a person."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = private_data.find_private_data(docs)
    return found.select("doc_id", *_span_columns(F.col("spans"), private_data.KINDS[:4]))


def classify_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is good, from its text and its site."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source", "lang")
    model = quality_model.fit_quality_model(docs, read_table(spark, tables_dir, "labels"))
    scored = checkpoint(docs.select("doc_id", "source", "lang", model.log_odds(quality_model.features(F.col("text"))).alias("evidence")))
    return quality_model.judge_quality(scored).select("doc_id", "evidence", "site_quality", "quality", "kept")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in SHARDS shards that share one mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.interleave_shards(docs, SHARDS).select(
        "doc_id", "source", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def apply_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rules' measures of every document, and whether it is kept given its host."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    measured = checkpoint(host_rules.measure(docs).drop("text"))
    return host_rules.apply_host_rules(measured).select(
        "doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words", "base_failed", "kept", "strict")


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document over three-word shingles, and the smallest
    document id of its group of texts at most three bits apart."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    prints = checkpoint(similar_texts.add_fingerprints(docs, SIMHASH_SHINGLE).drop("text"))
    grouped = similar_texts.group_similar(prints, SIMHASH_DISTANCE)
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _vocabulary(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack_texts(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """The tokens of ``docs`` packed into sequences of SEQUENCE_TOKENS: one row per piece.

    ``tokenizers`` is the folder of tokenizer files, by default the one TOKENIZER_DIR names.
    """
    pieces = sequence_packing.cut_pieces(docs, _vocabulary("word_bpe_49k.json", tokenizers), SEQUENCE_TOKENS, SEQUENCE_END)
    narrow = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return sequence_packing.pack_sequences(narrow, SEQUENCE_TOKENS)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens packed into training sequences."""
    return pack_texts(read_table(spark, tables_dir, "documents"))


def encode_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's pieces and of the text decoded from them.

    ``tokenizers`` is the folder of tokenizer files, by default the one TOKENIZER_DIR names.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = piece_encoding.encode_pieces(docs, _vocabulary("piece_bpe_32k.model", tokenizers))
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def extract_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return page_text.extract_pages(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def resample_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of all longer documents, drawn for their likeness to the benchmark's texts."""
    docs, target = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return importance_sampling.resample(docs, target, percent=10)


def group_overlapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of every document among those that share most of their five-word shingles."""
    return set_join.group_by_shingles(read_table(spark, tables_dir, "documents"))
