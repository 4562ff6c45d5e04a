"""Run one job from the command line.

    python -m strata <job> <tables folder> [--out PATH] [--show N]
    python -m strata --csv <file or folder> --out <layers folder>
    spark-submit strata/__main__.py <job> <tables folder> ...

The job's result is shown (first N rows) or, with --out, written as Parquet.
``python -m strata --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from strata.plans import jobs, layers, operator_jobs
from strata.sources.layers import parquet_overwrite

_HELPERS = {"responses", "lines", "deliveries", "silver_rows", "current_answers"}


def available() -> dict:
    out = {}
    for mod in (jobs, operator_jobs):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_") and name not in _HELPERS:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="strata", description="Run a survey analytics job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
    parser.add_argument("--csv", help="build bronze, silver and gold under --out from this CSV file or folder")
    args = parser.parse_args(argv)
    registry = available()
    if args.list:
        print("\n".join(sorted(registry)))
        return 0
    if args.csv and not args.out:
        parser.error("--csv needs --out, the folder for the layers")
    if not args.csv and (args.job not in registry or not args.tables):
        parser.error("give a job name from --list and a tables folder")
    builder = SparkSession.builder.appName(f"strata-{args.job or 'csv'}")
    if not args.ui:
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    if args.csv:
        layers.refresh_from_files(spark, args.csv, args.out)
        return 0
    result = registry[args.job](spark, args.tables)
    if args.out:
        parquet_overwrite(result, args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
