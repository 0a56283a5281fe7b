"""Structured Streaming versions of the incremental jobs.

Each job reads one table folder as a file stream, keeps its progress in a
checkpoint under the shared folder, and writes to a sink that a restart can
neither duplicate nor lose: a file sink (exactly-once through its commit log)
or ``foreachBatch`` writes that replace the output of their batch id. Each job
runs until the available input is consumed and returns the sink's contents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from natalis.functions import codes
from natalis.functions.registry import low_weight_flag, nan_to_null, parse_packed_date
from natalis.operators import prevalence as prev
from natalis.sources.tables import path_exists, table_files, table_path, work_dir

def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table, one file or a folder of files, read as a file stream with its own schema."""
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if any(f.endswith(f"/{name}.parquet") for f in table_files(spark, tables_dir, name)):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)


def refuse_replaced_files(spark: SparkSession, tables_dir: str, name: str, out_dir: str) -> None:
    """Raise if a file that this stream has read was changed or removed since.

    A stream reads each file once, so its result would mix old and new rows. The files
    seen so far are listed beside the output; new files are added to the list.
    """
    seen_path = os.path.join(out_dir, "files")
    now = table_files(spark, tables_dir, name)
    seen = {r.file: r.version for r in spark.read.parquet(seen_path).collect()} if path_exists(spark, seen_path) else {}
    gone = sorted(f for f, version in seen.items() if now.get(f) != version)
    if gone:
        raise RuntimeError(f"{gone[0]} was replaced after the stream in {out_dir} had read it; start the stream in a new folder")
    new = [(f, version) for f, version in now.items() if f not in seen]
    if new:
        spark.createDataFrame(new, "file string, version string").coalesce(1).write.mode("append").parquet(seen_path)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _sink(spark: SparkSession, path: str, checkpoint: str, empty_schema: str) -> DataFrame:
    """Read a stream's output. With no committed batch yet (no input so far)
    the result is empty; a checkpoint that has committed batches but whose
    output is gone cannot be replayed, so that is reported instead."""
    if not path_exists(spark, path):
        if not path_exists(spark, os.path.join(checkpoint, "commits", "0")):
            return spark.createDataFrame([], empty_schema)
        raise RuntimeError(
            f"stream checkpoint {checkpoint} has consumed its input but its output {path} is missing; "
            "remove the checkpoint to rebuild the output from the start"
        )
    return spark.read.parquet(path)


def stream_rate_by_year(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        source: DataFrame | None = None) -> DataFrame:
    """Yearly low-weight rate kept current as registry rows arrive.

    Re-delivered records are dropped by key, however late they come; the per-year sums live in the aggregation state (one row per year), and every
    batch replaces the published table with the complete current result.
    """
    out_dir = out_dir or work_dir(spark, tables_dir, "stream_rate_by_year")
    if source is None:
        refuse_replaced_files(spark, tables_dir, "birth_records", out_dir)
    rows = source if source is not None else table_stream(spark, tables_dir, "birth_records")
    once = rows.dropDuplicates(["record_id"])
    year = F.year(parse_packed_date("DTNASC")).alias("ANO")
    counts = once.select(year, low_weight_flag("PESO", inclusive=True).alias("_low")).groupBy("ANO").agg(
        F.sum("_low").alias("low"), F.count(F.lit(1)).alias("births")
    )
    table = os.path.join(out_dir, "table")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    q = (
        counts.writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .trigger(availableNow=True).start()
    )
    _run(q)
    result = _sink(spark, table, os.path.join(out_dir, "checkpoint"), "ANO int, low bigint, births bigint")
    return result.select("ANO", *prev.rate_columns(F.col("low"), F.col("births")))


HISTORY_SCHEMA = (
    "conv_id bigint, turn int, question string, "
    "history array<struct<role:string,text:string>>, history_size int"
)
CHAT_STATE_SCHEMA = "turns array<int>, roles array<string>, texts array<string>"


def _chat_histories(key, batches, state):
    """Keep one chat's messages in state (one per turn, re-deliveries ignored)
    and emit every human message's history, ordered by turn, whenever the chat
    receives messages."""
    import pandas as pd

    messages = {}
    if state.exists:
        turns, roles, texts = state.get
        messages = {int(t): (r, x) for t, r, x in zip(turns, roles, texts)}
    for pdf in batches:
        for t, r, x in zip(pdf["turn"], pdf["role"], pdf["text"]):
            messages.setdefault(int(t), (r, x))
    order = sorted(messages)
    state.update(([int(t) for t in order], [messages[t][0] for t in order], [messages[t][1] for t in order]))
    rows, history = [], []
    for t in order:
        role, text = messages[t]
        if role == "human":
            rows.append((key[0], t, text, list(history), len(history)))
        history.append({"role": role, "text": text})
    yield pd.DataFrame(rows, columns=["conv_id", "turn", "question", "history", "history_size"])


def stream_conversation_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                source: DataFrame | None = None) -> DataFrame:
    """Chat histories maintained from a stream of messages that may arrive late,
    out of order or twice.

    A stateful operator keyed by chat keeps each chat's messages and, for every
    chat that receives messages in a batch, re-emits the histories of its human
    messages in turn order. Each batch's output is written under its batch id
    (a replayed batch overwrites its own folder); the current history of a
    message is its row from the latest batch.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    out_dir = out_dir or work_dir(spark, tables_dir, "stream_chat_history")
    if source is None:
        refuse_replaced_files(spark, tables_dir, "chat_messages", out_dir)
    rows = source if source is not None else table_stream(spark, tables_dir, "chat_messages")
    table = os.path.join(out_dir, "history")
    updates = rows.select("conv_id", "turn", "role", "text").groupBy("conv_id").applyInPandasWithState(
        _chat_histories, HISTORY_SCHEMA, CHAT_STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(table, f"batch={batch_id}"))

    q = (
        updates.writeStream.outputMode("update").foreachBatch(publish)
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .trigger(availableNow=True).start()
    )
    _run(q)
    versions = _sink(spark, table, os.path.join(out_dir, "checkpoint"), HISTORY_SCHEMA + ", batch int")
    w = Window.partitionBy("conv_id", "turn").orderBy(F.col("batch").desc())
    latest = versions.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    return latest.select("conv_id", "turn", "question", "history", F.col("history_size").cast("int").alias("history_size"))


SCORED_SHEET_SCHEMA = (
    "sheet_id bigint, row_no int, NOME_PACIENTE string, probability double, band string, band_order int"
)


def stream_score_sheets(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        source: DataFrame | None = None) -> DataFrame:
    """Score sheet lines as uploads arrive with the saved model (not refitted).

    Lines delivered twice are dropped by (sheet, line), however late they come;
    the scored rows go to a file sink, exactly once across restarts.
    """
    from natalis.plans.modeling import saved_model, score_sheets

    out_dir = out_dir or work_dir(spark, tables_dir, "stream_scored_sheets")
    model, _ = saved_model(spark, tables_dir)
    if source is None:
        refuse_replaced_files(spark, tables_dir, "patient_sheets", out_dir)
    rows = source if source is not None else table_stream(spark, tables_dir, "patient_sheets")
    once = rows.dropDuplicates(["sheet_id", "row_no"])
    clean = once.select("sheet_id", "row_no", "NOME_PACIENTE", *[nan_to_null(c).alias(c) for c in codes.SHEET_FEATURES])
    scored = score_sheets(model, clean)
    table = os.path.join(out_dir, "table")
    q = (
        scored.writeStream.format("parquet").outputMode("append")
        .option("path", table).option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
        .trigger(availableNow=True).start()
    )
    _run(q)
    return _sink(spark, table, os.path.join(out_dir, "checkpoint"), SCORED_SHEET_SCHEMA)
