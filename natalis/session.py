"""Session settings for running the jobs.

On a cluster the session comes from the platform; ``configure`` only sets what
the jobs rely on and leaves everything already set alone.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution (coalescing to about
# 128 MB per shuffle partition, skew-join splitting), UTC timestamps and Arrow
# transfer for the pandas stages.
JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply JOB_SETTINGS where the application's configuration does not
    already name the key (settings given at submit time win)."""
    given = spark.sparkContext.getConf()
    for key, value in JOB_SETTINGS.items():
        if not given.contains(key):
            spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for development and tests (no web UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("natalis")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
