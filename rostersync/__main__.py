"""Run one job from the command line.

    python -m rostersync department_membership /data/export --output /data/out/members
    spark-submit --py-files rostersync.zip rostersync/__main__.py sync_run /data/export --as-of 2025-09-01

The job's result is written as Parquet to ``--output`` (a folder that must not
exist yet), or its first rows are printed with ``--show``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from rostersync import jobs
from rostersync.config import CONF_AS_OF, CONF_NAMING


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rostersync", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source", help="folder holding one <table>.parquet per input table")
    parser.add_argument("--as-of", help="cut-off date of the export, YYYY-MM-DD")
    parser.add_argument("--naming", choices=("compat", "unique"))
    parser.add_argument("--output", help="new folder to write the result to, as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"rostersync {args.job}").getOrCreate()
    if args.as_of:
        spark.conf.set(CONF_AS_OF, args.as_of)
    if args.naming:
        spark.conf.set(CONF_NAMING, args.naming)
    result = getattr(jobs, args.job)(spark, args.source)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
