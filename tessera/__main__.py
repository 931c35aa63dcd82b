"""Command line for running the jobs with ``spark-submit`` or ``python -m``.

    python -m tessera histogram TABLES_DIR OUT_DIR [--text-dir DIR] [--tolerant]
    python -m tessera run MODULE.JOB TABLES_DIR OUT_DIR

``histogram`` is the time-of-day job: it fails on a malformed line unless
``--tolerant`` is given, and writes ``('bucket', n)`` lines under OUT_DIR.
``run`` calls any job ``tessera.plans.MODULE.JOB(spark, TABLES_DIR)`` and
writes its result as Parquet to OUT_DIR, which must not exist.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m tessera", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    hist = sub.add_parser("histogram", help="records per six-hour part of the day")
    hist.add_argument("tables_dir", help="folder holding log_lines.parquet")
    hist.add_argument("out_dir", help="output folder (must not exist)")
    hist.add_argument("--text-dir", help="read log text files from this folder instead of the table")
    hist.add_argument("--tolerant", action="store_true", help="quarantine malformed lines instead of failing")
    run = sub.add_parser("run", help="run one job and store its result")
    run.add_argument("job", help="MODULE.JOB in tessera.plans, e.g. logs.count_by_key")
    run.add_argument("tables_dir", help="folder of Parquet tables")
    run.add_argument("out_dir", help="output folder for the result (must not exist)")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tessera-{args.command}").getOrCreate()
    from tessera.plans import logs

    if args.command == "histogram":
        job = logs.time_of_day_histogram_tolerant if args.tolerant else logs.time_of_day_histogram
        for row in job(spark, args.tables_dir, args.out_dir, text_dir=args.text_dir).collect():
            print(f"{row['bucket']}\t{row['n']}")
        return 0
    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"tessera.plans.{module_name}"), func_name)
    job(spark, args.tables_dir).write.mode("errorifexists").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
