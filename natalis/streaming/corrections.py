"""Published rates that follow corrected and withdrawn birth records.

The table keeps what each record adds to the rates, and the counts by year and state. A
change takes the record's old share out of the counts and puts the new one in, so the registry
is not counted again. Shares, counts and the number of the batch become visible in one
version: a batch that is repeated after a stop finds its number and changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalis.functions.registry import percent, region_of_state, state_abbreviation
from natalis.operators.joins import join_small
from natalis.operators.prevalence import birth_marks
from natalis.sources.tables import checkpoint
from natalis.sources.versions import VersionedTable

# Changes of one batch that are broadcast to the stored shares.
MAX_BROADCAST_ROWS = 200_000


def _counts(marks: DataFrame, sign: int = 1) -> DataFrame:
    return marks.groupBy("ANO", "_uf").agg((sign * F.sum("_low")).alias("low"), (sign * F.count("*")).alias("births"))


def start_summaries(table: VersionedTable, births: DataFrame) -> None:
    """Store what every record of ``births`` adds, and the counts, as the first version."""
    marks = checkpoint(birth_marks(births))
    table.commit(table.manifest(), marks.select("*", F.lit(0).alias("version"), F.lit(False).alias("withdrawn")),
                 counts=table.store(_counts(marks)), batch=-1)


def apply_changes(table: VersionedTable, changes: DataFrame, batch: int) -> None:
    """Bring the stored counts up to date with ``changes``: whole records with a ``version``
    and whether they are ``withdrawn``. A record's highest version counts, whatever the order
    and however often its changes come; null ``record_id`` are left out."""
    base = table.manifest()
    if base["properties"]["batch"] >= batch:
        return
    newest = changes.filter("record_id is not null").groupBy("record_id").agg(F.max("version").alias("version"))
    last = changes.join(newest, ["record_id", "version"]).dropDuplicates(["record_id"])
    marks = birth_marks(last).join(last.select("record_id", "version", "withdrawn"), "record_id")
    marks = checkpoint(marks)
    old = checkpoint(join_small(table.read(), marks.select("record_id"), "record_id", "left_semi", MAX_BROADCAST_ROWS))
    known = old.select("record_id", F.col("version").alias("_known"))
    new = checkpoint(marks.join(known, "record_id", "left").filter("_known is null or version > _known").drop("_known"))
    replaced = old.join(new.select("record_id"), "record_id", "left_semi")
    counts = table.spark.read.parquet(os.path.join(table.path, base["properties"]["counts"]))
    moved = counts.unionByName(_counts(replaced.filter("not withdrawn"), -1)).unionByName(_counts(new.filter("not withdrawn")))
    total = moved.groupBy("ANO", "_uf").agg(F.sum("low").alias("low"), F.sum("births").alias("births")).filter("births > 0")
    table.commit(base, new, new.select("record_id"), counts=table.store(total.coalesce(1)), batch=batch)


def summaries(table: VersionedTable) -> DataFrame:
    """The current rates by year, year and region, and year and state:
    ``level, year, grp, births, low, rate``."""
    counts = table.spark.read.parquet(os.path.join(table.path, table.manifest()["properties"]["counts"]))
    code = F.lpad(F.col("_uf").cast("string"), 2, "0")
    levels = F.array(*[F.struct(F.lit(level).alias("level"), grp.alias("grp")) for level, grp in (
        ("year", F.lit(None).cast("string")), ("region", region_of_state(code)), ("state", state_abbreviation(code)))])
    return (counts.select(F.col("ANO").alias("year"), "low", "births", F.inline(levels)).groupBy("level", "year", "grp")
            .agg(F.sum("births").alias("births"), F.sum("low").alias("low"))
            .withColumn("rate", percent(F.col("low"), F.col("births"))))


def follow_changes(births: DataFrame, changes: DataFrame, folder: str) -> DataFrame:
    """The rates of ``births`` after all that the stream ``changes`` has to offer now.

    ``folder`` keeps the table and the stream's progress; a later call goes on from there.
    """
    table = VersionedTable(births.sparkSession, os.path.join(folder, "table"), ["record_id"])
    if not table.versions():
        start_summaries(table, births)
    query = (changes.writeStream.foreachBatch(lambda batch, number: apply_changes(table, batch, number))
             .option("checkpointLocation", os.path.join(folder, "checkpoint")).trigger(availableNow=True).start())
    query.awaitTermination()
    return summaries(table)
