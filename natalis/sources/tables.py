"""Table access and working storage.

Tables are Parquet datasets named ``<name>.parquet`` inside a tables folder.
Jobs that write intermediate or published results use a working folder under
the cluster's shared checkpoint directory (``spark.checkpoint.dir``), never a
machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import json
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def shared_root(spark: SparkSession) -> str:
    """The shared folder this session may write to.

    Taken from ``spark.checkpoint.dir``, or from the checkpoint folder set on the
    SparkContext. In local mode, where one machine runs every task, an unset
    folder is created; on a cluster an unset folder raises, because a job must
    not fall back to a folder that only one machine can see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # In local mode every task runs on this machine, so a local folder is shared.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="natalis-local-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "Set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared "
            "folder; jobs write their tables, models and stream checkpoints under it."
        )
    return root


def work_dir(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """A stable working folder for one tables folder: same input and library
    version, same place. Saved models, indexes and stream checkpoints are reused
    from it; a new library version starts from a fresh folder, so state written
    in an older layout is never read back."""
    from natalis import __version__

    place = tables_dir if "://" in tables_dir else os.path.abspath(tables_dir)
    digest = hashlib.sha1(place.encode("utf-8")).hexdigest()[:12]
    return os.path.join(shared_root(spark), "natalis", __version__, digest, *parts)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def table_files(spark: SparkSession, tables_dir: str, name: str) -> dict[str, str]:
    """Each data file of a table with its size and modification time."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
    files = {}
    while found.hasNext():
        f = found.next()
        if not f.getPath().getName().startswith(("_", ".")):
            files[f.getPath().toString()] = f"{f.getLen()}-{f.getModificationTime()}"
    return files


def table_version(spark: SparkSession, tables_dir: str, *names: str) -> str:
    """A name for the present content of some tables: it changes when their files do."""
    files = [sorted(table_files(spark, tables_dir, name).items()) for name in names]
    return hashlib.sha1(json.dumps(files).encode("utf-8")).hexdigest()[:12]


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` reliably in the shared checkpoint folder and cut its lineage."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(shared_root(spark), "rdd-checkpoints"))
    return df.checkpoint(eager=True)
