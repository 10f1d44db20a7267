"""Run a job from the command line.

Locally with ``python -m starmart``; on a cluster with ``spark-submit
--py-files starmart.zip starmart/__main__.py`` and the same arguments.
Examples::

    python -m starmart fact_sales /data/extracts/2027-01-09 --output /warehouse/exports/fact_sales
    python -m starmart full_refresh /data/extracts/2027-01-09 --database warehouse
    python -m starmart full_refresh /data/csv/2027-01-09 --database warehouse --format csv --as-of "2027-01-09 02:00:00"
    python -m starmart --list

A job's result is written as Parquet to ``--output`` (replacing what is
there), or its first rows are shown when no output is given.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from starmart import jobs
from starmart.functions.dates import AS_OF_SETTING
from starmart.plans.refresh import full_refresh


def available_jobs() -> dict[str, object]:
    """Job name to function, for every ``(spark, source_dir)`` job of :mod:`starmart.jobs`."""
    found = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        found[name.removesuffix("_job")] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, or full_refresh")
    parser.add_argument("source_dir", nargs="?", help="folder with one Parquet table per source")
    parser.add_argument("--output", help="write the result as Parquet to this folder")
    parser.add_argument("--database", help="warehouse database for full_refresh")
    parser.add_argument("--format", default="parquet", help="format of the sources of full_refresh: parquet or csv")
    parser.add_argument("--as-of", help="time of the run, to repeat a past one; by default now")
    parser.add_argument("--show", type=int, default=20, help="rows to show when there is no output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    names = available_jobs()
    if args.list:
        for name in sorted([*names, "full_refresh"]):
            print(name)
        return 0
    if not args.job or not args.source_dir:
        parser.error("a job and a source folder are needed")
    if args.job != "full_refresh" and args.job not in names:
        parser.error(f"unknown job {args.job!r}; see --list")
    if args.job == "full_refresh" and not args.database:
        parser.error("full_refresh needs --database")

    spark = SparkSession.builder.appName(f"starmart {args.job}").getOrCreate()
    if args.as_of:
        spark.conf.set(AS_OF_SETTING, args.as_of)
    if args.job == "full_refresh":
        result = full_refresh(spark, args.source_dir, args.database, fmt=args.format)
    else:
        result = names[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
