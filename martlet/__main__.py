"""Command line: run the daily load or one named job.

    python -m martlet daily-run --tables <folder> --root <shared folder> [--through 2024-12-31]
    python -m martlet job customer_retention --tables <folder> --out <folder>

``daily-run`` loads every pending business day up to ``--through`` into the
stored mart under ``--root`` and resumes after the last finished day; a
scheduler calls it once a day.  ``job`` computes one named job and writes its
result as Parquet.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from martlet import jobs
from martlet.operators.dimension import DIMENSIONS
from martlet.plans.warehouse import run_daily_load
from martlet.sources.tables import MartInputs, read_table


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="martlet")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily-run", help="load pending business days into the stored mart")
    daily.add_argument("--tables", required=True)
    daily.add_argument("--root", required=True)
    daily.add_argument("--through", type=dt.date.fromisoformat)
    one = sub.add_parser("job", help="compute one named job and write it as Parquet")
    one.add_argument("name")
    one.add_argument("--tables", required=True)
    one.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"martlet-{args.command}").getOrCreate()
    if args.command == "daily-run":
        inputs = MartInputs.read(spark, args.tables)
        dims = {spec.name: read_table(spark, args.tables, spec.name) for spec in DIMENSIONS}
        report = run_daily_load(spark, inputs, dims, args.root, args.through)
        print(f"report rows: {report.count() if report is not None else 0}")
    else:
        job = getattr(jobs, args.name, None)
        if job is None or args.name.startswith("_"):
            parser.error(f"unknown job {args.name}")
        job(spark, args.tables).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
