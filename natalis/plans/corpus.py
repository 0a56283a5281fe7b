"""Corpus jobs: clean and chunk study pages, embed, store and search vectors."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalis.operators import latent_terms, retrieval, text
from natalis.operators.vector_index import indexed_knn_join
from natalis.sources.registry import one_per_key
from natalis.sources.tables import checkpoint, path_exists, read_table, table_version, work_dir
from natalis.sources.versions import VersionedTable

CHUNK_SIZE, CHUNK_OVERLAP = 2000, 200


def pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per page (pages stored twice appear once)."""
    return one_per_key(read_table(spark, tables_dir, "corpus_pages"), "page_id")


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned page text: white space collapsed, heading phrases removed, lowercase, trimmed."""
    return pages(spark, tables_dir).select("page_id", text.clean_text(F.col("text")).alias("cleaned"))


_WS = r"[\s\x{0B}\x{85}\p{Z}]+"
_HEADINGS = (
    r"(^|[^\p{L}\p{N}\p{M}_])(?i:resumo|introdução|revisão da literatura|métodos|base de dados)([^\p{L}\p{N}\p{M}_]|$)"
)

# The same cleaning in DuckDB, whose regular expressions have no Unicode word
# boundary: a heading must sit between non-word characters, and the deletion is
# applied twice so headings that share a boundary character are both removed.
CLEAN_TEXT_SQL = rf"""
WITH p AS (SELECT DISTINCT ON (page_id) page_id, text FROM corpus_pages ORDER BY page_id),
c1 AS (SELECT page_id, regexp_replace(text, '{_WS}', ' ', 'g') AS t FROM p),
c2 AS (SELECT page_id, regexp_replace(regexp_replace(t, '{_HEADINGS}', '\1\2', 'g'), '{_HEADINGS}', '\1\2', 'g') AS t FROM c1)
SELECT page_id, trim(regexp_replace(lower(t), '{_WS}', ' ', 'g')) AS cleaned FROM c2
"""


def documents_from_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page texts as documents with their metadata and a source#page key."""
    return text.pages_as_documents(pages(spark, tables_dir))


DOCUMENTS_FROM_PAGES_SQL = """
SELECT DISTINCT ON (page_id) page_id, source || '#' || page::VARCHAR AS doc_key, text, metadata
FROM corpus_pages ORDER BY page_id
"""


def chunk_documents(spark: SparkSession, tables_dir: str, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP,
                    cleaned: bool = False) -> DataFrame:
    """Overlapping chunks of at most ``size`` characters of every page, with start offsets."""
    p = pages(spark, tables_dir)
    if cleaned:
        p = p.withColumn("text", text.clean_text(F.col("text")))
    return text.chunk_pages(p, size, overlap)


def chunk_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of chunked pages and chunks, and the spread of chunk lengths."""
    chunks = chunk_documents(spark, tables_dir)
    n = F.length("text")
    return chunks.agg(
        F.count_distinct("page_id").alias("pages"),
        F.count(F.lit(1)).alias("chunks"),
        F.min(n).alias("min_len"),
        F.avg(n).alias("avg_len"),
        F.max(n).alias("max_len"),
    )


def assemble_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source's pages joined in page order with blank lines between them."""
    return text.assemble_context(pages(spark, tables_dir), ["source"], ["page", "page_id"])


ASSEMBLE_CONTEXT_SQL = """
WITH p AS (SELECT DISTINCT ON (page_id) * FROM corpus_pages ORDER BY page_id)
SELECT source, count(*)::BIGINT AS pages, string_agg(text, chr(10) || chr(10) ORDER BY page, page_id) AS context
FROM p GROUP BY source
"""


def questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per question id; missing and empty questions are dropped."""
    q = one_per_key(read_table(spark, tables_dir, "questions"), "question_id")
    return q.filter(F.col("question").isNotNull() & (F.length("question") > 0))


def embed_texts(spark: SparkSession, tables_dir: str, encoder=retrieval.DEFAULT_ENCODER) -> DataFrame:
    """Chunks and questions encoded in one pass by the same encoder."""
    chunks = chunk_documents(spark, tables_dir).select(
        F.lit("chunk").alias("kind"), F.col("page_id").alias("item_id"), F.col("chunk_no").alias("sub_id"), "text"
    )
    qs = questions(spark, tables_dir).select(
        F.lit("question").alias("kind"), F.col("question_id").alias("item_id"), F.lit(0).alias("sub_id"),
        F.col("question").alias("text"),
    )
    both = encoder.embed(chunks.unionByName(qs), "text", "embedding")
    return both.select("kind", "item_id", "sub_id", F.lit(encoder.name).alias("encoder"), "embedding")


def index_path(spark: SparkSession, tables_dir: str) -> str:
    """Where the document index of the present pages is stored; other content, other folder."""
    return work_dir(spark, tables_dir, "document_index", table_version(spark, tables_dir, "corpus_pages"))


INDEX_COLUMNS = ["page_id", "chunk_no", "source", "page", "metadata", "start_index", "text", "encoder", "embedding"]


def build_document_index(spark: SparkSession, tables_dir: str, encoder=retrieval.DEFAULT_ENCODER,
                         path: str | None = None, cleaned: bool = False) -> DataFrame:
    """Chunk every page (cleaning optional), embed each chunk, and (re)write the
    vector table with its encoder and dimension; returns the stored rows."""
    path = path or index_path(spark, tables_dir)
    chunks = chunk_documents(spark, tables_dir, cleaned=cleaned)
    rows = encoder.embed(chunks, "text", "embedding").withColumn("encoder", F.lit(encoder.name))
    retrieval.write_vectors(rows.select(*INDEX_COLUMNS), path, encoder.name, mode="overwrite")
    return retrieval.read_vectors(spark, path).select(*INDEX_COLUMNS)


def document_index(spark: SparkSession, tables_dir: str, encoder=retrieval.DEFAULT_ENCODER) -> DataFrame:
    """The stored index of these tables, built first when it is missing or holds the
    vectors of another encoder."""
    path = index_path(spark, tables_dir)
    stored = retrieval.stored_encoder(spark, path)
    if stored is None or stored[0] != encoder.name:
        return build_document_index(spark, tables_dir, encoder, path)
    return retrieval.read_vectors(spark, path)


def vector_table_round_trip(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the index rows, read them back, and check that an append from an
    encoder of another dimension is refused with the table unchanged."""
    path = path or work_dir(spark, tables_dir, "vector_round_trip")
    rows = build_document_index(spark, tables_dir, path=path)
    before = rows.count()
    other = retrieval.HashedTermEncoder(dim=retrieval.DEFAULT_ENCODER.dim // 2)
    probe = other.embed(rows.select(*INDEX_COLUMNS[:-2]), "text", "embedding").withColumn(
        "encoder", F.lit(other.name)
    )
    try:
        retrieval.write_vectors(probe, path, other.name, mode="append")
    except retrieval.EncoderMismatch:
        pass
    else:
        raise AssertionError("vector table accepted an append from another encoder")
    back = retrieval.read_vectors(spark, path)
    if back.count() != before:
        raise AssertionError("refused append changed the vector table")
    return back.select("page_id", "chunk_no", "text", "encoder", "embedding")


def similarity_top_k(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """For every stored vector, its 3 nearest other vectors by squared distance (exact)."""
    emb = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    out = retrieval.knn_join(emb, emb, k, ["vec_id"], ["vec_id"], "embedding", exclude_self=True)
    return out.select(
        F.col("q_vec_id").alias("vec_id"), F.col("rank").cast("int").alias("rank"),
        F.col("n_vec_id").alias("neighbour_id"), "distance",
    )


SIMILARITY_TOP_K_SQL = """
WITH e AS (
  SELECT vec_id, embedding FROM embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL)) = 0
),
d AS (
  SELECT a.vec_id, b.vec_id AS neighbour_id,
    list_sum(list_transform(range(1, len(a.embedding) + 1),
      lambda i: (a.embedding[i]::DOUBLE - b.embedding[i]::DOUBLE) * (a.embedding[i]::DOUBLE - b.embedding[i]::DOUBLE))) AS distance
  FROM e a JOIN e b ON a.vec_id <> b.vec_id AND len(a.embedding) = len(b.embedding)
)
SELECT vec_id, row_number() OVER (PARTITION BY vec_id ORDER BY distance, neighbour_id)::INTEGER AS rank,
  neighbour_id, distance
FROM d QUALIFY rank <= 3
"""


def similarity_top_k_approx(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Approximate 3 nearest neighbours per vector from an inverted file index; distances exact."""
    emb = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    out, stated = indexed_knn_join(emb, k, "vec_id", "embedding")
    # The recall measured on held-out queries and the work done, kept with the run.
    spark.createDataFrame([(json.dumps(stated),)], "value string").coalesce(1).write.mode("overwrite").text(
        work_dir(spark, tables_dir, "similarity_top_k_approx_recall"))
    return out.withColumnRenamed("neighbour", "neighbour_id")


def train_text_encoder(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Learn an encoder from the chunks of all pages and save it: one row per term with its
    weight and its vector, so that related passages are found without shared words."""
    path = path or work_dir(spark, tables_dir, "text_encoder", table_version(spark, tables_dir, "corpus_pages"))
    latent_terms.train(chunk_documents(spark, tables_dir).select("text")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def trained_encoder(spark: SparkSession, tables_dir: str) -> latent_terms.LatentTermEncoder:
    """The saved encoder of these tables' pages, trained first if there is none."""
    path = work_dir(spark, tables_dir, "text_encoder", table_version(spark, tables_dir, "corpus_pages"))
    if not path_exists(spark, os.path.join(path, "_SUCCESS")):
        train_text_encoder(spark, tables_dir, path)
    return latent_terms.LatentTermEncoder(path)


def refresh_document_index(pages: DataFrame, path: str, encoder=retrieval.DEFAULT_ENCODER) -> DataFrame:
    """Bring the index stored at ``path`` in line with ``pages``, or build it.

    Only pages that are new or differ from the stored ones are cut and embedded; chunks of
    removed pages and of replaced texts go. The result is the current index, with ``renewed``
    for chunks that the last change wrote. Earlier versions stay readable, and an index made
    by another encoder is refused.
    """
    spark = pages.sparkSession
    table = VersionedTable(spark, path, ["page_id"])
    base = table.manifest()
    made_by = base["properties"].get("encoder", encoder.name)
    if made_by != encoder.name:
        raise retrieval.EncoderMismatch(f"{path} holds vectors of {made_by}; got {encoder.name}")
    mark = F.xxhash64("text", "source", "page", F.to_json(F.array_sort(F.map_entries("metadata"))))
    wanted = checkpoint(one_per_key(pages, "page_id").withColumn("page_mark", mark))
    stored = table.read()
    changed, gone = wanted, None
    if stored is not None:
        held = checkpoint(stored.select("page_id", "page_mark").distinct())
        changed = wanted.join(held, ["page_id", "page_mark"], "left_anti")
        gone = held.join(wanted, ["page_id", "page_mark"], "left_anti").select("page_id")
    chunks = text.chunk_pages(changed, CHUNK_SIZE, CHUNK_OVERLAP).join(changed.select("page_id", "page_mark"), "page_id")
    rows = checkpoint(encoder.embed(chunks, "text", "embedding").select(
        *INDEX_COLUMNS[:-2], F.lit(encoder.name).alias("encoder"), "embedding", "page_mark", F.lit(base["version"] + 1).alias("version")))
    dims = {r[0] for r in rows.select(F.size("embedding")).distinct().collect()} | {base["properties"].get("dim")} - {None}
    if len(dims) > 1:
        raise retrieval.EncoderMismatch(f"vectors of {sorted(dims)} dimensions for {path}")
    if stored is None or not rows.isEmpty() or not gone.isEmpty():
        base = table.commit(base, rows, gone, encoder=encoder.name, dim=next(iter(dims), None))
    return table.read().select(*INDEX_COLUMNS, (F.col("version") == base["version"]).alias("renewed"))
