"""Run one job from the command line.

    python -m aurum JOB TABLES_DIR [--out PATH] [--show N]
    python -m aurum refresh TABLES_DIR --place PATH [--as-of DATE] [--start DATE] [--csv]

JOB is a function of :mod:`aurum.jobs` (``full_backfill``, ``refresh``, ``gap_report``, ...). The
result is written to ``--out`` as Parquet, or its first rows are printed with ``--show``. Jobs that
publish tables or keep state do so at ``--place``, and those that publish say where each table lies.
Spark settings come from the usual ``spark-submit`` configuration; ``spark.checkpoint.dir`` must name
a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from aurum import jobs
from aurum.plans.publication import last_published


def job_names() -> list[str]:
    return sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
                  and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m aurum", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--place", help="publish the tables, or keep the job's state, in this folder")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="run for this day instead of the job's own")
    parser.add_argument("--start", type=dt.date.fromisoformat, help="first day of symbols without stored rows")
    parser.add_argument("--csv", dest="fmt", action="store_const", const="csv", help="publish CSV files with a header too")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    options = {name: getattr(args, name) for name in ("place", "as_of", "start", "fmt") if getattr(args, name) is not None}
    if unknown := options.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} does not take {', '.join(sorted(unknown))}")
    spark = SparkSession.builder.appName(f"aurum-{args.job}").getOrCreate()
    result = job(spark, args.tables_dir, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if args.place and (published := last_published(spark, args.place)):
        for name, path in published.paths.items():
            print(f"{name}: {path}")
            if args.fmt:
                print(f"{name} as CSV: {path}_csv")
    if not args.out and not args.show:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
