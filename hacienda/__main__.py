"""Command line: run one job, or rebuild every table.

    spark-submit -m hacienda refresh RAW_DIR [--warehouse DIR]
    spark-submit -m hacienda run JOB RAW_DIR --out PATH [--format parquet] [--from-warehouse DIR]
    python -m hacienda list

The session comes from ``spark-submit`` (or a local one when run with
``python``); its ``spark.sql.warehouse.dir`` and ``spark.checkpoint.dir`` are
used as they are.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from hacienda import jobs


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hacienda", description="Municipal finance tables on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    refresh = sub.add_parser("refresh", help="rebuild and write every clean and analytic table")
    refresh.add_argument("raw_dir")
    refresh.add_argument("--warehouse")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job", choices=job_names())
    run.add_argument("raw_dir")
    run.add_argument("--out", required=True, help="a new folder; existing data is never overwritten")
    run.add_argument("--format", default="parquet")
    run.add_argument("--from-warehouse", help="read the tables a refresh wrote there instead of recomputing them")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"hacienda-{args.command}").getOrCreate()
    if args.command == "refresh":
        jobs.full_refresh(spark, args.raw_dir, args.warehouse).show(truncate=False)
    else:
        layers = None
        if args.from_warehouse:
            from hacienda.plans.layers import WrittenLayers

            layers = WrittenLayers(spark, args.from_warehouse, args.raw_dir)
        job = getattr(jobs, args.job)
        result = job(spark, args.raw_dir, layers=layers) if layers is not None else job(spark, args.raw_dir)
        result.write.format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
