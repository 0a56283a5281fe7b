"""Run one job from the command line and write its result.

    python -m natalis list
    python -m natalis <job> <tables_dir> <output_path> [--format parquet|csv|json]

Uses the active Spark configuration (``spark-submit`` settings included); set
``spark.checkpoint.dir`` to shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from natalis.plans import answering, corpus, files, modeling, prevalence, publishing, scores, training_data
from natalis.streaming import jobs as streaming

MODULES = [prevalence, scores, training_data, publishing, modeling, corpus, answering, files, streaming]


def jobs() -> dict:
    """Every public function whose first two parameters are (spark, tables_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> int:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="natalis", description="Run a natalis job over a tables folder.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)
    if args.job == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name}: {doc}")
        return 0
    if args.job not in registry or not args.tables_dir or not args.output:
        parser.error("give a known job, a tables folder and an output path (see 'list')")
    from pyspark.sql import SparkSession

    from natalis.session import configure

    spark = configure(SparkSession.builder.appName(f"natalis-{args.job}").getOrCreate())
    result = registry[args.job](spark, args.tables_dir)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).csv(args.output)
    else:
        getattr(writer, args.format)(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
