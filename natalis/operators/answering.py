"""Question answering as batch jobs: chat histories, prompts, text generation
with a reply cache, and question rewriting.

Generators are supplied by the caller as a picklable factory; each task builds
one generator and sends it a batch of prompts. Every generation result is
written to a table before anything reuses it, so recomputing a downstream
stage never calls a model again.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natalis.sources.tables import checkpoint, path_exists

MESSAGE = "array<struct<role:string,text:string>>"

# Instructions sent to the generator.
ANSWER_SYSTEM_TEXT = (
    "Você é um assistente que responde perguntas sobre baixo peso ao nascer usando apenas o contexto "
    "fornecido. Se a resposta não estiver no contexto, diga que não sabe.\n\nContexto:\n{context}"
)
QUESTION_TEMPLATE = (
    "Responda à pergunta usando apenas o contexto abaixo. Se não souber, diga que não sabe.\n\n"
    "Contexto:\n{context}\n\nPergunta: {question}\n\nResposta:"
)
REWRITE_INSTRUCTION = (
    "Troque pronomes e referências da mensagem final pelos assuntos a que se referem, de modo que um "
    "leitor que só veja essa mensagem a entenda. Devolva uma única pergunta completa, sem resposta."
)


# ---------------------------------------------------------------- chat history


def chat_history(messages: DataFrame, key: str = "conv_id", order: str = "turn") -> DataFrame:
    """Each message with the ordered (role, text) of the earlier messages of its chat.

    Messages are repartitioned by chat once; dropping repeated (chat, turn)
    rows and the history window both reuse that partitioning. The output itself
    holds each chat's prefix per message, so one chat is one window partition;
    chats, not messages, are the unit of parallelism.
    """
    once = messages.repartition(key).dropDuplicates([key, order])
    w = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    hist = F.collect_list(F.struct(F.col("role"), F.col("text"))).over(w)
    return once.withColumn("history", hist).withColumn("history_size", F.size("history"))


def render_messages(history: Column, question: Column, system_text: Column) -> Column:
    """System message, then the history, then the human question."""
    system = F.array(F.struct(F.lit("system").alias("role"), system_text.alias("text")))
    human = F.array(F.struct(F.lit("human").alias("role"), question.alias("text")))
    return F.concat(system, history, human)


def fill(template: str, **columns: Column) -> Column:
    """Fill ``{name}`` slots of a template with columns (literal text elsewhere)."""
    parts = re.split(r"(\{\w+\})", template)
    cols = []
    for p in parts:
        if not p:
            continue
        m = re.fullmatch(r"\{(\w+)\}", p)
        cols.append(F.coalesce(columns[m.group(1)], F.lit("")) if m and m.group(1) in columns else F.lit(p))
    return F.concat(*cols) if cols else F.lit("")


def messages_as_text(messages: Column) -> Column:
    """A message list written as ``role: text`` lines, for text-only generators."""
    return F.array_join(F.transform(messages, lambda m: F.concat(m["role"], F.lit(": "), m["text"])), "\n")


def rewrite_prompt(history: Column, question: Column) -> Column:
    return F.concat(
        F.lit(REWRITE_INSTRUCTION + "\n\nHistórico:\n"), messages_as_text(history),
        F.lit("\n\nPergunta: "), question, F.lit("\n\nPergunta reescrita:"),
    )


# ---------------------------------------------------------------- generators


class ExtractiveGenerator:
    """Offline stand-in for a language model, deterministic and free of model
    files: it answers with the sentence of the prompt's context that shares most
    words with the question, and for a rewrite request returns the question joined to the last earlier human
    question. It fails on an empty prompt, like a model endpoint would."""

    def generate(self, prompts: list[str], model: str, temperature: float | None) -> list[str]:
        out = []
        for p in prompts:
            if not p:
                raise ValueError("empty prompt")
            out.append(self._reply(p))
        return out

    @staticmethod
    def _reply(prompt: str) -> str:
        if "Pergunta reescrita:" in prompt:
            question = prompt.rsplit("Pergunta: ", 1)[-1].split("\n\nPergunta reescrita:")[0].strip()
            humans = [line[len("human: "):] for line in prompt.splitlines() if line.startswith("human: ")]
            return f"{question} (sobre: {humans[-1].strip()})" if humans else question
        m = re.search(r"Contexto:\n(.*?)(?:\n\nPergunta:|\Z)", prompt, flags=re.S)
        # In a chat the turns follow the context.
        context = re.split(r"\n(?:human|ai): ", m.group(1) if m else "")[0].strip()
        if not context:
            return "Não sei."
        question = re.split(r"Pergunta: |\nhuman: ", prompt)[-1]
        asked = set(re.findall(r"\w{4,}", question.lower()))
        sentences = re.split(r"(?<=[.!?])\s+", context)
        return max(sentences, key=lambda x: len(asked & set(re.findall(r"\w{4,}", x.lower()))))


@dataclass
class GeneratorSpec:
    """How tasks build a generator: ``factory()`` returns an object with
    ``generate(prompts, model, temperature) -> list of str``."""

    factory: Callable = ExtractiveGenerator
    batch_size: int = 32

    @property
    def name(self) -> str:
        """Tells the replies of one kind of generator from those of another."""
        return f"{self.factory.__module__}.{self.factory.__qualname__}"


def generate(df: DataFrame, prompt_col: str, model_col: str | None, temperature_col: str | None,
             spec: GeneratorSpec = GeneratorSpec()) -> DataFrame:
    """Add ``answer`` and ``error`` for every row: the generator's reply, or the
    failure message with a null answer. One generator per task, prompts sent in
    batches; a failing batch is retried row by row so one bad prompt fails
    alone."""
    factory, batch = spec.factory, spec.batch_size
    schema_fields = df.schema.fields
    from pyspark.sql import types as T

    out_schema = T.StructType(schema_fields + [
        T.StructField("answer", T.StringType()), T.StructField("error", T.StringType()),
    ])

    def run(batches):
        gen = factory()
        for pdf in batches:
            answers, errors = [], []
            prompts = pdf[prompt_col].tolist()
            models = pdf[model_col].tolist() if model_col else [None] * len(pdf)
            temps = pdf[temperature_col].tolist() if temperature_col else [None] * len(pdf)
            for i in range(0, len(prompts), batch):
                chunk = list(zip(prompts[i:i + batch], models[i:i + batch], temps[i:i + batch]))
                groups = {}
                for j, (p, m, t) in enumerate(chunk):
                    t = None if t is None or t != t else float(t)
                    groups.setdefault((m, t), []).append((j, p))
                res = [None] * len(chunk)
                for (m, t), items in groups.items():
                    try:
                        replies = gen.generate([p for _, p in items], m, t)
                        for (j, _), r in zip(items, replies):
                            res[j] = (r, None)
                    except Exception:
                        for j, p in items:
                            try:
                                res[j] = (gen.generate([p], m, t)[0], None)
                            except Exception as exc:
                                res[j] = (None, f"{type(exc).__name__}: {exc}")
                answers += [r[0] for r in res]
                errors += [r[1] for r in res]
            pdf = pdf.copy()
            pdf["answer"] = answers
            pdf["error"] = errors
            yield pdf

    return df.mapInPandas(run, out_schema)


def generation_key(model: Column, temperature: Column, prompt: Column) -> Column:
    """Exact key of a generation request: model, temperature (null as its own
    value) and the prompt byte for byte."""
    return F.sha2(
        F.concat_ws("\u0000", F.coalesce(model, F.lit("\u0001null")), F.coalesce(temperature.cast("string"), F.lit("\u0001null")), prompt), 256
    )


def with_replies(requests: DataFrame, cache_path: str, spec: GeneratorSpec = GeneratorSpec()) -> DataFrame:
    """``requests`` (``model``, ``temperature``, ``prompt`` and other columns) with ``answer``.

    Replies are kept in a table at ``cache_path``, so each distinct prompt and setting is
    generated once over all runs. A failed call leaves no row: its answer is null and the
    next run tries again.
    """
    spark = requests.sparkSession
    keyed = checkpoint(requests.withColumn("_key", generation_key(F.col("model"), F.col("temperature"), F.col("prompt"))))
    missed = keyed.select("_key", "model", "temperature", "prompt")
    if path_exists(spark, cache_path):
        missed = missed.join(spark.read.parquet(cache_path).select("_key"), "_key", "left_anti")
    new = generate(missed.dropDuplicates(["_key"]), "prompt", "model", "temperature", spec)
    new.filter(F.col("answer").isNotNull()).select(
        "_key", "model", "temperature", "prompt", "answer", F.current_timestamp().alias("created_at")
    ).write.mode("append").parquet(cache_path)
    # A task that was repeated may have stored two replies; the first one counts.
    replies = spark.read.parquet(cache_path).groupBy("_key").agg(F.min_by("answer", F.struct("created_at", "answer")).alias("answer"))
    return keyed.join(replies, "_key", "left").drop("_key")


def latest_cache_entries(cache: DataFrame) -> DataFrame:
    """One cache row per key: the latest ``created_at``, ties to the smallest id."""
    keyed = cache.withColumn("_key", generation_key(F.col("model"), F.col("temperature"), F.col("prompt")))
    return keyed.groupBy("_key").agg(
        F.min_by("answer", F.struct(-F.unix_micros("created_at"), F.col("cache_id"))).alias("cached_answer")
    )
