"""Run one named job and write its result as Parquet.

    spark-submit --py-files stockpile.zip -m stockpile daily_run <source_dir> <output_path> [--as-of DATE]
    python -m stockpile --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from stockpile import jobs


def job_names() -> list[str]:
    """Public job functions of :mod:`stockpile.jobs` (session + source folder first)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if not name.startswith("_") and fn.__module__ == jobs.__name__ and params[:2] == ["spark", "source_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stockpile", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source_dir", nargs="?", help="folder of <table>.parquet source tables")
    parser.add_argument("output", nargs="?", help="Parquet folder for the result (overwritten)")
    parser.add_argument("--as-of", dest="as_of", help="business date for date-windowed jobs")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name in job_names():
            summary = (inspect.getdoc(getattr(jobs, name)) or "").splitlines()
            print(f"{name:34} {summary[0] if summary else ''}")
        return 0
    if not (args.job and args.source_dir and args.output):
        parser.error("job, source_dir and output are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"stockpile-{args.job}").getOrCreate()
    if args.as_of:
        spark.conf.set("stockpile.as_of", args.as_of)
    getattr(jobs, args.job)(spark, args.source_dir).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
