import hashlib
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from natalis.operators import answering as qa
from natalis.plans import answering as A
from tests.conftest import assert_same


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_filter_empty_questions_sql(spark, which, request):
    t = request.getfixturevalue(which)
    assert_same(A.filter_empty_questions(spark, t), A.FILTER_EMPTY_QUESTIONS_SQL, t)


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_conversation_history_sql(spark, which, request):
    t = request.getfixturevalue(which)
    assert_same(A.conversation_history(spark, t), A.CONVERSATION_HISTORY_SQL, t)


def test_history_example(spark):
    # Made-up chat turns for the test.
    msgs = spark.createDataFrame(
        [(1, 0, "human", "primeira"), (1, 1, "ai", "resposta"), (1, 2, "human", "segunda"), (1, 2, "human", "segunda")],
        "conv_id bigint, turn int, role string, text string",
    )
    hist = qa.chat_history(msgs).filter("role = 'human'").orderBy("turn").collect()
    assert [r.history_size for r in hist] == [0, 2]
    assert [tuple(m) for m in hist[1].history] == [("human", "primeira"), ("ai", "resposta")]


def test_render_prompts(spark, tables):
    df = A.render_chat_prompts(spark, tables).toPandas()
    assert (df.message_count == df.messages.map(len)).all()
    assert df.messages.map(lambda m: m[0]["role"] == "system" and m[-1]["role"] == "human").all()


def test_standalone_only_rewrites_with_history(spark, tables):
    df = A.standalone_questions(spark, tables).toPandas()
    hist = A.conversation_history(spark, tables).toPandas()
    m = df.merge(hist, on=["conv_id", "turn"])
    assert (m.rewritten == (m.history_size > 0)).all()
    plain = m[~m.rewritten]
    assert (plain.standalone == plain.question_x).all()


def test_generate_records_errors(spark):
    class Failing:
        def generate(self, prompts, model, temperature):
            if any("boom" in p for p in prompts):
                raise RuntimeError("model down")
            return [p.upper() for p in prompts]

    df = spark.createDataFrame([(1, "ok"), (2, "boom")], "id bigint, prompt string")
    out = {r.id: r for r in qa.generate(df, "prompt", None, None, qa.GeneratorSpec(factory=Failing)).collect()}
    assert out[1].answer == "OK" and out[1].error is None
    assert out[2].answer is None and "model down" in out[2].error


def test_cached_generation(spark, tables):
    calls = spark.sparkContext.accumulator(0)

    class Counting:
        def generate(self, prompts, model, temperature):
            calls.add(len(prompts))
            return [f"{model}:{temperature}:{p[:10]}" for p in prompts]

    out = A.cached_generation(spark, tables, qa.GeneratorSpec(factory=Counting)).toPandas()
    req = spark.read.parquet(f"{tables}/generation_requests.parquet").toPandas()
    assert len(out) == len(req) and out.request_id.is_unique
    assert (out[out.from_cache].answer == out[out.from_cache].cached_answer).all()
    assert out.answer.notna().all()
    misses = req.merge(out[~out.from_cache], on="request_id")
    keys = misses[["model", "temperature", "prompt"]].astype(str).drop_duplicates()
    assert calls.value == len(keys)
    per_key = misses.groupby(["model", misses.temperature.astype(str), "prompt"]).answer.nunique()
    assert (per_key == 1).all()


def test_answer_question_batch(spark, tables):
    df = A.answer_question_batch(spark, tables).toPandas()
    qs = A.filter_empty_questions(spark, tables).toPandas()
    assert set(df.question_id) == set(qs.question_id)
    assert df.context_ids.map(len).max() <= 3
    same = df.groupby("question").context_ids.apply(lambda s: len({str(list(x)) for x in s}))
    assert (same == 1).all()


def test_answer_chat_sessions(spark, tables):
    df = A.answer_chat_sessions(spark, tables).toPandas()
    assert not df.duplicated(["conv_id", "turn"]).any()
    assert (df.rewritten == (df.history_size > 0)).all()
    assert df.answer.notna().all()
    assert df.question.str.len().min() > 0
    empty = spark.read.parquet(f"{tables}/chat_messages.parquet").filter((F.col("role") == "human") & (F.length("text") == 0))
    assert empty.join(spark.createDataFrame(df[["conv_id", "turn"]]), ["conv_id", "turn"]).count() == 0


def test_cache_hits_and_single_generation(spark, tmp_path):
    # Made-up prompts and cache rows for the test.
    from datetime import datetime

    req = spark.createDataFrame(
        [(1, "m", None, "a"), (2, "m", None, "a"), (3, "m", None, "b"), (4, "m", 0.0, "b"), (5, "m", None, "b ")],
        "request_id bigint, model string, temperature double, prompt string",
    )
    cache = spark.createDataFrame(
        [(10, datetime(2024, 1, 1), "m", None, "b", "old"), (11, datetime(2024, 2, 1), "m", None, "b", "new"),
         (12, datetime(2024, 2, 1), "m", None, "b", "other")],
        "cache_id bigint, created_at timestamp, model string, temperature double, prompt string, answer string",
    )
    latest = {r._key: r.cached_answer for r in qa.latest_cache_entries(cache).collect()}
    assert list(latest.values()) == ["new"]
    keyed = req.withColumn("_key", qa.generation_key(F.col("model"), F.col("temperature"), F.col("prompt")))
    hits = keyed.join(qa.latest_cache_entries(cache), "_key", "left").orderBy("request_id").collect()
    assert [r.cached_answer for r in hits] == [None, None, "new", None, None]


def test_answers_use_the_chosen_settings(spark, tables):
    class Settings:
        def generate(self, prompts, model, temperature):
            return [f"{model}:{temperature}"] * len(prompts)

    spec = qa.GeneratorSpec(factory=Settings)
    out = A.answer_question_batch(spark, tables, spec, model="small", temperature=0.5)
    assert {r.answer for r in out.select("answer").distinct().collect()} == {"small:0.5"}


def counted_generator(folder):
    """A generator that leaves a file for every prompt it answers."""
    class Counted:
        def generate(self, prompts, model, temperature):
            for _ in prompts:
                os.close(tempfile.mkstemp(dir=folder)[0])
            return [f"{model}:{temperature}:{hashlib.md5(p.encode()).hexdigest()[:6]}" for p in prompts]

    return qa.GeneratorSpec(factory=Counted)


def test_models_are_compared_on_every_question(spark, odd_tables, tmp_path):
    spec = counted_generator(str(tmp_path))
    out = A.compare_answer_models(spark, odd_tables, spec=spec).toPandas()
    calls = len(os.listdir(tmp_path))
    settings = spark.read.parquet(f"{odd_tables}/generation_requests.parquet").select("model", "temperature").distinct().count()
    assert len(out) == 2 * settings * A.filter_empty_questions(spark, odd_tables).count()
    assert not out.assign(context_ids=0).duplicated(["question_id", "model", "temperature", "retrieval"]).any()
    assert out.answer.notna().all() and out[out.retrieval].cached_answer.isna().all()
    assert (out[~out.retrieval].context_ids.map(len) == 0).all() and (out[out.retrieval].context_ids.map(len) == 3).all()
    again = A.compare_answer_models(spark, odd_tables, spec=spec).toPandas()
    assert 0 < calls == len(os.listdir(tmp_path))
    assert set(map(str, again.itertuples(index=False))) == set(map(str, out.itertuples(index=False)))


def test_replayed_chats_build_on_new_answers(spark, tmp_path):
    # Made-up chats and a made-up page for the test.
    chats = [(1, 0, "ai", "olá"), (1, 1, "human", "um"), (1, 2, "ai", "velha"), (1, 3, "human", ""), (1, 4, "human", "dois"),
             (1, 4, "human", "dois"), (2, 0, "human", "um"), (3, 0, "ai", "olá")]
    spark.createDataFrame(chats, "conv_id bigint, turn int, role string, text string").write.parquet(str(tmp_path / "chat_messages.parquet"))
    spark.createDataFrame([(1, "a.pdf", 0, "peso ao nascer", {"source": "a.pdf"})],
                          "page_id bigint, source string, page int, text string, metadata map<string,string>"
                          ).write.parquet(str(tmp_path / "corpus_pages.parquet"))
    calls = tmp_path / "calls"
    calls.mkdir()
    spec = counted_generator(str(calls))
    got = {(r.conv_id, r.turn): r for r in A.replay_chat_sessions(spark, str(tmp_path), spec, "m", 0.5).collect()}
    assert set(got) == {(1, 1), (1, 4), (2, 0)}
    one, two = got[1, 1], got[1, 4]
    assert [tuple(m) for m in one.history] == [("ai", "olá")]
    assert [tuple(m) for m in two.history] == [("ai", "olá"), ("human", "um"), ("ai", one.answer)]
    assert two.history_size == 3 and two.standalone.startswith("m:0.5:")
    assert got[2, 0].history == [] and got[2, 0].standalone == "um"
    made = len(os.listdir(calls))
    assert A.replay_chat_sessions(spark, str(tmp_path), spec, "m", 0.5).count() == 3 and len(os.listdir(calls)) == made == 5
