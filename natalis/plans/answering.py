"""Question-answering jobs over questions, chats and generation requests."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from natalis.operators import answering as qa
from natalis.operators import retrieval
from natalis.plans import corpus
from natalis.sources.tables import checkpoint, read_table, work_dir

K = 3


def filter_empty_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions to answer: one per id, dropping missing and empty text (whitespace-only text is kept)."""
    return corpus.questions(spark, tables_dir).select("question_id", "asked_at", "question")


FILTER_EMPTY_QUESTIONS_SQL = """
SELECT DISTINCT ON (question_id) question_id, asked_at, question FROM questions
WHERE question IS NOT NULL AND length(question) > 0 ORDER BY question_id
"""


def chat_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chat messages with the columns the history needs."""
    return read_table(spark, tables_dir, "chat_messages").select("conv_id", "turn", "role", "text")


def _human_turns(spark: SparkSession, tables_dir: str) -> DataFrame:
    hist = qa.chat_history(chat_messages(spark, tables_dir))
    return hist.filter(F.col("role") == "human")


def conversation_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each human message with the ordered (role, text) of the earlier turns of its chat."""
    return _human_turns(spark, tables_dir).select(
        "conv_id", "turn", F.col("text").alias("question"), "history", F.col("history_size").cast("int").alias("history_size")
    )


CONVERSATION_HISTORY_SQL = """
WITH m AS (SELECT DISTINCT ON (conv_id, turn) conv_id, turn, role, text FROM chat_messages ORDER BY conv_id, turn),
h AS (
  SELECT conv_id, turn, role, text,
    coalesce(list({'role': role, 'text': text}) OVER (PARTITION BY conv_id ORDER BY turn
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), []) AS history
  FROM m
)
SELECT conv_id, turn, text AS question, history, len(history)::INTEGER AS history_size FROM h WHERE role = 'human'
"""


def render_chat_prompts(spark: SparkSession, tables_dir: str, system_text: str = qa.ANSWER_SYSTEM_TEXT,
                        context: str = "") -> DataFrame:
    """The message list sent for each non-empty human turn: system instruction, history, question."""
    turns = _human_turns(spark, tables_dir).filter(F.length("text") > 0)
    system = qa.fill(system_text, context=F.lit(context))
    return turns.select(
        "conv_id", "turn",
        qa.render_messages(F.col("history"), F.col("text"), system).alias("messages"),
        (F.col("history_size") + 2).cast("int").alias("message_count"),
    )


def _reply_cache(spark: SparkSession, tables_dir: str, spec: qa.GeneratorSpec) -> str:
    """Where the replies of one kind of generator are kept for later runs."""
    return work_dir(spark, tables_dir, "replies", hashlib.sha1(spec.name.encode()).hexdigest()[:12])


def _asked(rows: DataFrame, prompt: Column, model: str | None, temperature: float | None) -> DataFrame:
    return rows.withColumns({"prompt": prompt, "model": F.lit(model).cast("string"), "temperature": F.lit(temperature).cast("double")})


def _standalone(turns: DataFrame, cache: str, spec: qa.GeneratorSpec, model: str | None = None,
                temperature: float | None = None) -> DataFrame:
    """Rewrite questions that have history; others pass through unchanged. A question
    whose rewriting failed is used as it is and not marked as rewritten."""
    asked = _asked(turns.filter(F.size("history") > 0), qa.rewrite_prompt(F.col("history"), F.col("text")), model, temperature)
    rewritten = qa.with_replies(asked.select("conv_id", "turn", "text", "prompt", "model", "temperature"), cache, spec)
    plain = turns.filter(F.size("history") == 0).select("conv_id", "turn", F.lit(False).alias("rewritten"), F.col("text").alias("standalone"))
    return rewritten.select("conv_id", "turn", F.col("answer").isNotNull().alias("rewritten"),
                            F.coalesce("answer", "text").alias("standalone")).unionByName(plain)


def standalone_questions(spark: SparkSession, tables_dir: str, spec: qa.GeneratorSpec = qa.GeneratorSpec()) -> DataFrame:
    """Human turns rewritten to stand alone when they have history; others pass unchanged."""
    turns = _human_turns(spark, tables_dir).filter(F.length("text") > 0)
    st = _standalone(turns, _reply_cache(spark, tables_dir, spec), spec)
    return turns.select("conv_id", "turn", F.col("text").alias("question")).join(st, ["conv_id", "turn"]).select(
        "conv_id", "turn", "question", "rewritten", "standalone"
    )


def generation_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prompts sent to text generators, with model and temperature."""
    return read_table(spark, tables_dir, "generation_requests")


def generate_answers(spark: SparkSession, tables_dir: str, spec: qa.GeneratorSpec = qa.GeneratorSpec()) -> DataFrame:
    """Every request's reply or error from its generator, written once to a table."""
    req = generation_requests(spark, tables_dir).select("request_id", "model", "temperature", "prompt")
    out = qa.generate(req, "prompt", "model", "temperature", spec).select(
        "request_id", "model", "temperature", "answer", "error"
    )
    # Written once, so that reading the result again calls no generator.
    path = work_dir(spark, tables_dir, "generated_answers")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _cached(requests: DataFrame, spark: SparkSession, tables_dir: str) -> DataFrame:
    """``requests`` with ``cached_answer``: the stored reply to the same prompt and settings."""
    cache = qa.latest_cache_entries(read_table(spark, tables_dir, "generation_cache"))
    key = qa.generation_key(F.col("model"), F.col("temperature"), F.col("prompt"))
    return checkpoint(requests.withColumn("_key", key).join(cache, "_key", "left").drop("_key"))


def _answer_uncached(rows: DataFrame, cache_path: str, spec: qa.GeneratorSpec) -> DataFrame:
    """``rows`` with ``answer``: the cached answer, or else the generator's reply."""
    hits = rows.filter(F.col("cached_answer").isNotNull()).withColumn("answer", F.col("cached_answer"))
    return hits.unionByName(qa.with_replies(rows.filter(F.col("cached_answer").isNull()), cache_path, spec))


def cached_generation(spark: SparkSession, tables_dir: str, spec: qa.GeneratorSpec = qa.GeneratorSpec()) -> DataFrame:
    """Answer requests from the cache on an exact (model, temperature, prompt)
    match; generate each distinct missed key once and keep its reply for later runs.
    ``from_cache`` tells of the given cache table alone."""
    requests = generation_requests(spark, tables_dir).select("request_id", "model", "temperature", "prompt")
    out = _answer_uncached(_cached(requests, spark, tables_dir), _reply_cache(spark, tables_dir, spec), spec)
    return out.select("request_id", F.col("cached_answer").isNotNull().alias("from_cache"), "cached_answer", "answer")


# ------------------------------------------------------------------ retrieval answers


EMPTY_CONTEXT = "array<struct<page_id:bigint,chunk_no:int>>"


def retrieve(spark: SparkSession, tables_dir: str, queries: DataFrame, text_col: str, encoder=retrieval.DEFAULT_ENCODER) -> DataFrame:
    """``queries`` with the K index chunks nearest to each text: ``context_ids`` in order and
    ``context``, the chunk texts joined by blank lines. Equal texts are searched once;
    without a vector or a hit both are empty."""
    index = corpus.document_index(spark, tables_dir, encoder)
    keyed = queries.withColumn("_text", F.sha2(text_col, 256))
    texts = keyed.groupBy("_text").agg(F.first(text_col).alias("_query"))
    vectors = encoder.embed(texts, "_query", "embedding").select("_text", "embedding")
    hits = retrieval.knn_join(vectors, index.select("page_id", "chunk_no", "embedding"), K, ["_text"], ["page_id", "chunk_no"])
    chunks = index.select(F.col("page_id").alias("n_page_id"), F.col("chunk_no").alias("n_chunk_no"), "text")
    found = hits.join(chunks, ["n_page_id", "n_chunk_no"]).groupBy(F.col("q__text").alias("_text")).agg(
        F.array_sort(F.collect_list(F.struct("rank", "n_page_id", "n_chunk_no", "text"))).alias("_hits"))
    contexts = found.select(
        "_text",
        F.transform("_hits", lambda h: F.struct(h["n_page_id"].alias("page_id"), h["n_chunk_no"].alias("chunk_no"))).alias("_ids"),
        F.array_join(F.transform("_hits", lambda h: h["text"]), "\n\n").alias("_context"))
    return keyed.join(contexts, "_text", "left").withColumns({
        "context_ids": F.coalesce("_ids", F.array().cast(EMPTY_CONTEXT)), "context": F.coalesce("_context", F.lit("")),
    }).drop("_text", "_ids", "_context")


def _question_prompt() -> Column:
    return qa.fill(qa.QUESTION_TEMPLATE, context=F.col("context"), question=F.col("question"))


def answer_question_batch(spark: SparkSession, tables_dir: str, spec: qa.GeneratorSpec = qa.GeneratorSpec(),
                          model: str | None = None, temperature: float | None = None,
                          encoder=retrieval.DEFAULT_ENCODER) -> DataFrame:
    """Each question answered from its 3 nearest index chunks; replies are kept for later runs.

    ``model`` and ``temperature`` go to the generator; ``encoder`` embeds chunks and questions.
    """
    asked = retrieve(spark, tables_dir, corpus.questions(spark, tables_dir).select("question_id", "question"), "question", encoder)
    out = qa.with_replies(_asked(asked, _question_prompt(), model, temperature), _reply_cache(spark, tables_dir, spec), spec)
    return out.select("question_id", "question", "context_ids", "answer")


def _answer_turns(spark: SparkSession, tables_dir: str, turns: DataFrame, spec: qa.GeneratorSpec, model: str | None,
                  temperature: float | None, encoder) -> DataFrame:
    """``turns`` (``conv_id``, ``turn``, ``text``, ``history``) with ``rewritten``,
    ``standalone`` and ``answer``: chunks are found by the standalone question, and the
    question as asked is answered from them and the history."""
    cache = _reply_cache(spark, tables_dir, spec)
    found = retrieve(spark, tables_dir, _standalone(turns, cache, spec, model, temperature), "standalone", encoder)
    system = qa.fill(qa.ANSWER_SYSTEM_TEXT, context=F.col("context"))
    prompt = qa.messages_as_text(qa.render_messages(F.col("history"), F.col("text"), system))
    return qa.with_replies(_asked(turns.join(found, ["conv_id", "turn"]), prompt, model, temperature), cache, spec)


def answer_chat_sessions(spark: SparkSession, tables_dir: str, spec: qa.GeneratorSpec = qa.GeneratorSpec(),
                         model: str | None = None, temperature: float | None = None,
                         encoder=retrieval.DEFAULT_ENCODER) -> DataFrame:
    """Rewrite each human turn to stand alone, retrieve with the rewrite, and
    answer the original question with the chat's history. Settings as for
    ``answer_question_batch``."""
    turns = _human_turns(spark, tables_dir).filter(F.length("text") > 0).select("conv_id", "turn", "text", "history")
    return _answer_turns(spark, tables_dir, turns, spec, model, temperature, encoder).select(
        "conv_id", "turn", F.col("text").alias("question"), F.size("history").alias("history_size"), "rewritten", "standalone", "answer")


def replay_chat_sessions(spark: SparkSession, tables_dir: str, spec: qa.GeneratorSpec = qa.GeneratorSpec(),
                         model: str | None = None, temperature: float | None = None,
                         encoder=retrieval.DEFAULT_ENCODER) -> DataFrame:
    """Past chats replayed with a chosen model, each answer building on its own earlier ones.

    The first questions of all chats are answered together, then all second ones, and so
    on, so there are as many steps as the longest chat has questions. Recorded answers are
    dropped; a greeting before the first question stays.
    """
    messages = chat_messages(spark, tables_dir).dropDuplicates(["conv_id", "turn"])
    chat = Window.partitionBy("conv_id")
    first = F.min(F.when(F.col("role") == "human", F.col("turn"))).over(chat)
    placed = checkpoint(messages.withColumn("_first", first).withColumn("_asks", (F.col("role") == "human") & (F.length("text") > 0))
                        .withColumn("_step", F.sum(F.col("_asks").cast("int")).over(chat.orderBy("turn"))))
    said = F.struct("turn", "role", "text")
    state = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.when(F.col("turn") < F.col("_first"), said))).alias("_said")).select(
        "conv_id", F.transform("_said", lambda m: F.struct(m["role"].alias("role"), m["text"].alias("text"))).alias("history"))
    questions = placed.filter("_asks").select("conv_id", "turn", "text", "_step")
    done = questions.join(state, "conv_id").limit(0).select(
        "conv_id", "turn", F.col("text").alias("question"), "history", F.size("history").alias("history_size"),
        F.col("text").alias("standalone"), F.col("text").alias("answer"))
    for step in range(1, (questions.agg(F.max("_step")).first()[0] or 0) + 1):
        turns = questions.filter(F.col("_step") == step).drop("_step").join(state, "conv_id")
        answered = checkpoint(_answer_turns(spark, tables_dir, turns, spec, model, temperature, encoder).select(
            "conv_id", "turn", F.col("text").alias("question"), "history", F.size("history").alias("history_size"), "standalone", "answer"))
        done = done.unionByName(answered)
        state = answered.select("conv_id", F.concat("history", F.array(
            F.struct(F.lit("human").alias("role"), F.col("question").alias("text")),
            F.struct(F.lit("ai").alias("role"), F.col("answer").alias("text")))).alias("history"))
    return done


def compare_answer_models(spark: SparkSession, tables_dir: str, settings: list[tuple[str, float | None]] | None = None,
                          spec: qa.GeneratorSpec = qa.GeneratorSpec(), encoder=retrieval.DEFAULT_ENCODER) -> DataFrame:
    """Every question answered under every model setting, with and without retrieved context.

    ``settings`` are pairs of model and temperature, by default those that prompts were
    sent with before. The bare question is first looked up in the table of earlier replies.
    """
    if settings is None:
        settings = [tuple(r) for r in generation_requests(spark, tables_dir).select("model", "temperature").distinct().collect()]
    found = retrieve(spark, tables_dir, corpus.questions(spark, tables_dir).select("question_id", "question"), "question", encoder)
    forms = F.array(
        F.struct(F.lit(False).alias("retrieval"), F.array().cast(EMPTY_CONTEXT).alias("context_ids"), F.col("question").alias("prompt")),
        F.struct(F.lit(True).alias("retrieval"), F.col("context_ids").alias("context_ids"), _question_prompt().alias("prompt")))
    under = F.array(*[F.struct(F.lit(m).cast("string").alias("model"), F.lit(t).cast("double").alias("temperature")) for m, t in settings])
    asked = found.select("question_id", F.inline(forms)).select("*", F.inline(under.cast("array<struct<model:string,temperature:double>>")))
    known = _cached(asked, spark, tables_dir).withColumn("cached_answer", F.when(~F.col("retrieval"), F.col("cached_answer")))
    return _answer_uncached(known, _reply_cache(spark, tables_dir, spec), spec).select(
        "question_id", "model", "temperature", "retrieval", "context_ids", "cached_answer", "answer")
