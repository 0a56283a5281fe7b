import math
import re

import numpy as np
import pytest

from natalis.operators import latent_terms
from natalis.operators.text import python_clean_text, split_text
from natalis.plans import corpus as C
from tests.conftest import assert_same, duck


def test_split_text_examples():
    assert split_text("aaa bbb ccc ddd", 8, 4) == [(0, "aaa bbb"), (4, "bbb ccc"), (8, "ccc ddd")]
    assert split_text("aa bb\n\ncc dd", 9, 0) == [(0, "aa bb"), (7, "cc dd")]
    assert split_text("", 10, 2) == []


@pytest.mark.parametrize("size,overlap", [(50, 10), (200, 40), (2000, 200)])
def test_split_text_properties(size, overlap):
    rng = np.random.default_rng(size)
    words = ["alfa", "beta", "gama", "delta\n", "eps\n\n", "zeta", "x" * (size + 5)]
    text = " ".join(rng.choice(words, 300))
    chunks = split_text(text, size, overlap)
    assert chunks
    for start, chunk in chunks:
        assert len(chunk) <= size
        assert text[start:start + len(chunk)] == chunk
    starts = [s for s, _ in chunks]
    assert starts == sorted(starts)


def test_clean_text_example(spark):
    from pyspark.sql import functions as F

    from natalis.operators.text import clean_text

    df = spark.createDataFrame([("INTRODUÇÃO\n Um  Texto ",), ("Métodos e base  de dados: resumo.",)], "t string")
    got = [r[0] for r in df.select(clean_text(F.col("t"))).collect()]
    assert got == ["um texto", "e : ."]
    assert python_clean_text("INTRODUÇÃO\n Um  Texto ") == "um texto"


def test_clean_text_idempotent(spark, tables):
    once = C.clean_text(spark, tables)
    from pyspark.sql import functions as F

    from natalis.operators.text import clean_text

    twice = once.select("page_id", clean_text(F.col("cleaned")).alias("again"))
    diff = once.join(twice, "page_id").filter(F.col("cleaned") != F.col("again")).count()
    assert diff == 0


def test_chunks_and_statistics(spark, tables):
    chunks = C.chunk_documents(spark, tables).toPandas()
    assert not chunks.duplicated(["page_id", "chunk_no"]).any()
    assert chunks.text.str.len().max() <= 2000
    pages = C.pages(spark, tables).toPandas().set_index("page_id")
    for r in chunks.itertuples():
        src = pages.loc[r.page_id, "text"]
        assert src[r.start_index:r.start_index + len(r.text)] == r.text
        assert r.metadata["source"] == r.source
    stats = C.chunk_statistics(spark, tables).toPandas().iloc[0]
    assert stats.chunks == len(chunks) and stats.max_len <= 2000


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_assemble_context_sql(spark, which, request):
    t = request.getfixturevalue(which)
    assert_same(C.assemble_context(spark, t), C.ASSEMBLE_CONTEXT_SQL, t)


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_similarity_top_k_sql(spark, which, request):
    t = request.getfixturevalue(which)
    assert_same(C.similarity_top_k(spark, t), C.SIMILARITY_TOP_K_SQL, t)


def test_similarity_top_k_approx_recall(spark, tables):
    exact = C.similarity_top_k(spark, tables).toPandas()
    approx = C.similarity_top_k_approx(spark, tables).toPandas()
    want = set(zip(exact.vec_id, exact.neighbour_id))
    got = set(zip(approx.vec_id, approx.neighbour_id))
    assert len(want & got) / len(want) >= 0.9
    assert not approx.duplicated(["vec_id", "neighbour_id"]).any()
    emb = duck(tables).execute("SELECT vec_id, embedding FROM embeddings").df().set_index("vec_id")
    for r in approx.head(50).itertuples():
        a = np.asarray(emb.loc[r.vec_id, "embedding"], dtype=np.float64)
        b = np.asarray(emb.loc[r.neighbour_id, "embedding"], dtype=np.float64)
        assert math.isclose(((a - b) ** 2).sum(), r.distance, rel_tol=1e-6)


def test_trained_encoder_keeps_what_the_best_table_keeps(spark, tmp_path):
    rng = np.random.default_rng(2)
    topics = [[f"T{t}w{i}" for i in range(12)] for t in range(9)]
    texts = [" ".join(rng.choice(topics[i % 9], 25)) + " and, the_end!" for i in range(200)] + ["", None, "único"]
    chunks = spark.createDataFrame([(t,) for t in texts], "text string")
    latent_terms.train(chunks, dim=8).write.parquet(str(tmp_path / "encoder"))
    rows = spark.read.parquet(str(tmp_path / "encoder")).collect()
    found = [re.findall(r"\w+", (t or "").lower()) for t in texts]
    terms = sorted(set(sum(found, [])))
    held = {t: sum(t in f for f in found) for t in terms}
    assert {r.term: r.chunks for r in rows} == held and all(math.isclose(r.idf, math.log(len(texts) / held[r.term])) for r in rows)
    a = np.array([[f.count(t) * math.log(len(texts) / held[t]) for t in terms] for f in found])
    u = np.array([r.vector for r in sorted(rows, key=lambda r: r.term)])
    assert np.allclose(u.T @ u, np.eye(8), atol=1e-6)
    assert ((a @ u) ** 2).sum() >= 0.99 * (np.linalg.svd(a, compute_uv=False)[:8] ** 2).sum()
    encoder = latent_terms.LatentTermEncoder(str(tmp_path / "encoder"))
    asked = spark.createDataFrame([(1, "T3W1"), (2, "t3w2, t3w5"), (3, "t4w1"), (4, None), (5, "unseen")], "id int, text string")
    v = {r.id: np.array(r.e) for r in encoder.embed(asked, "text", "e").collect()}
    assert v[1] @ v[2] > 0.9 > 0.3 > abs(v[1] @ v[3]) and not v[4].any() and not v[5].any()


def test_embeddings_laws(spark, tables):
    emb = C.embed_texts(spark, tables).toPandas()
    dims = emb.embedding.map(len)
    assert dims.nunique() == 1
    norms = emb.embedding.map(lambda v: float(np.linalg.norm(np.asarray(v, dtype=np.float64))))
    assert ((norms - 1).abs() < 1e-5).all()


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_clean_text_sql(spark, which, request):
    t = request.getfixturevalue(which)
    assert_same(C.clean_text(spark, t), C.CLEAN_TEXT_SQL, t)


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_documents_from_pages_sql(spark, which, request):
    t = request.getfixturevalue(which)
    assert_same(C.documents_from_pages(spark, t), C.DOCUMENTS_FROM_PAGES_SQL, t)
