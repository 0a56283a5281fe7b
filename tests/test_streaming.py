import os

import pandas as pd
from pyspark.sql import functions as F

from natalis.plans import answering as A
from natalis.plans import prevalence as P
from natalis.streaming import jobs as S


def test_stream_rate_matches_batch_and_restarts(spark, tables, tmp_path):
    out = str(tmp_path / "rates")
    got = S.stream_rate_by_year(spark, tables, out_dir=out).toPandas()
    want = P.rate_by_year(spark, tables).toPandas()
    m = got.merge(want, on="ANO", how="outer")
    assert len(m) == len(want) == len(got)
    assert (m.births_x == m.births_y).all() and (m.AVG_BAIXO_PESO_x == m.AVG_BAIXO_PESO_y).all()
    again = S.stream_rate_by_year(spark, tables, out_dir=out).toPandas()
    assert again.births.sum() == got.births.sum()


def test_stream_rate_in_arrival_batches(spark, tables, tmp_path):
    src = str(tmp_path / "src")
    df = spark.read.parquet(os.path.join(tables, "birth_records.parquet"))
    bounds = df.select(F.percentile_approx(F.unix_micros("loaded_at"), [0.33, 0.66]).alias("q")).first().q
    t = F.unix_micros("loaded_at")
    df.filter(t <= bounds[0]).write.parquet(os.path.join(src, "a"))
    df.filter((t > bounds[0]) & (t <= bounds[1])).write.parquet(os.path.join(src, "b"))
    df.filter(t > bounds[1]).write.parquet(os.path.join(src, "c"))
    stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True).parquet(src)
    got = S.stream_rate_by_year(spark, tables, out_dir=str(tmp_path / "o"), source=stream).toPandas()
    want = P.rate_by_year(spark, tables).toPandas()
    m = got.merge(want, on="ANO", how="outer")
    assert (m.births_x == m.births_y).all() and (m.AVG_BAIXO_PESO_x == m.AVG_BAIXO_PESO_y).all()


def test_stream_rate_restarts_after_stop(spark, tables, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "o")
    df = spark.read.parquet(os.path.join(tables, "birth_records.parquet"))
    cut = df.select(F.percentile_approx(F.unix_micros("loaded_at"), 0.5).alias("q")).first().q
    t = F.unix_micros("loaded_at")

    def stream():
        return spark.readStream.schema(df.schema).option("recursiveFileLookup", True).parquet(src)

    df.filter(t <= cut).write.parquet(os.path.join(src, "a"))
    first = S.stream_rate_by_year(spark, tables, out_dir=out, source=stream()).toPandas()
    # The job stops here; later files arrive and it restarts from its checkpoint.
    df.filter(t > cut).write.parquet(os.path.join(src, "b"))
    second = S.stream_rate_by_year(spark, tables, out_dir=out, source=stream()).toPandas()
    want = P.rate_by_year(spark, tables).toPandas()
    assert first.births.sum() < second.births.sum() == want.births.sum()
    m = second.merge(want, on="ANO", how="outer")
    assert (m.births_x == m.births_y).all() and (m.AVG_BAIXO_PESO_x == m.AVG_BAIXO_PESO_y).all()


def test_streams_without_input_are_empty(spark, tables, tmp_path):
    empty = str(tmp_path / "nothing")
    os.makedirs(empty)
    chats = spark.read.parquet(os.path.join(tables, "chat_messages.parquet")).schema
    births = spark.read.parquet(os.path.join(tables, "birth_records.parquet")).schema
    h = S.stream_conversation_history(spark, tables, out_dir=str(tmp_path / "h"),
                                      source=spark.readStream.schema(chats).parquet(empty))
    r = S.stream_rate_by_year(spark, tables, out_dir=str(tmp_path / "r"),
                              source=spark.readStream.schema(births).parquet(empty))
    assert h.count() == 0 and h.columns == ["conv_id", "turn", "question", "history", "history_size"]
    assert r.count() == 0 and r.columns == ["ANO", "births", "rate", "AVG_BAIXO_PESO"]


def test_stream_history_matches_batch(spark, tables, tmp_path):
    got = S.stream_conversation_history(spark, tables, out_dir=str(tmp_path / "h")).toPandas()
    want = A.conversation_history(spark, tables).toPandas()
    key = ["conv_id", "turn"]
    m = got.merge(want, on=key)
    assert len(m) == len(want) == len(got)
    assert (m.history_size_x == m.history_size_y).all()
    assert all(str(list(a)) == str(list(b)) for a, b in zip(m.history_x, m.history_y))
    again = S.stream_conversation_history(spark, tables, out_dir=str(tmp_path / "h")).toPandas()
    assert len(again) == len(got)


def test_stream_history_late_and_repeated_messages(spark, tables, tmp_path):
    src = str(tmp_path / "src")
    df = spark.read.parquet(os.path.join(tables, "chat_messages.parquet"))
    cut = df.select(F.percentile_approx(F.unix_micros("sent_at"), 0.5).alias("q")).first().q
    t = F.unix_micros("sent_at")
    # Later messages arrive first, and some early ones are delivered twice.
    df.filter(t > cut).write.parquet(os.path.join(src, "a"))
    df.filter(t <= cut).write.parquet(os.path.join(src, "b"))
    df.filter(t <= cut).limit(50).write.parquet(os.path.join(src, "c"))
    stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True).parquet(src)
    got = S.stream_conversation_history(spark, tables, out_dir=str(tmp_path / "h"), source=stream).toPandas()
    want = A.conversation_history(spark, tables).toPandas()
    m = got.merge(want, on=["conv_id", "turn"])
    assert len(m) == len(want) == len(got)
    assert (m.history_size_x == m.history_size_y).all()
    assert all(str(list(a)) == str(list(b)) for a, b in zip(m.history_x, m.history_y))


def test_stream_score_sheets_across_uploads(spark, tables, tmp_path):
    from natalis.plans import modeling as M

    src = str(tmp_path / "src")
    df = spark.read.parquet(os.path.join(tables, "patient_sheets.parquet"))
    cut = df.select(F.percentile_approx(F.unix_micros("uploaded_at"), 0.5).alias("q")).first().q
    t = F.unix_micros("uploaded_at")
    df.filter(t <= cut).write.parquet(os.path.join(src, "a"))
    df.filter(t > cut).write.parquet(os.path.join(src, "b"))
    # The last upload's lines are delivered a second time.
    df.filter(t > cut).write.parquet(os.path.join(src, "c"))
    stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True).parquet(src)
    got = S.stream_score_sheets(spark, tables, out_dir=str(tmp_path / "s"), source=stream).toPandas()
    want = M.score_patient_sheets(spark, tables).toPandas()
    m = got.merge(want, on=["sheet_id", "row_no"])
    assert len(got) == len(want) == len(m)
    assert ((m.probability_x - m.probability_y).abs() < 1e-12).all() and (m.band_x == m.band_y).all()


def test_stream_score_sheets_dedupes(spark, tables, tmp_path):
    out = str(tmp_path / "s")
    got = S.stream_score_sheets(spark, tables, out_dir=out).toPandas()
    assert not got.duplicated(["sheet_id", "row_no"]).any()
    again = S.stream_score_sheets(spark, tables, out_dir=out).toPandas()
    assert len(again) == len(got)
    assert isinstance(got, pd.DataFrame)
