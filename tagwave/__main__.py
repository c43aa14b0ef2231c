"""Run one job from the command line.

    python -m tagwave trends.keyword_trending /data/tables --out /data/out/trending
    python -m tagwave topic.console_report /data/tables --print

The job is named as module.function under tagwave.plans; the result is
written as Parquet to --out, or printed with --print (report lines as text).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m tagwave")
    parser.add_argument("job", help="module.function under tagwave.plans, e.g. trends.keyword_trending")
    parser.add_argument("tables", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--print", action="store_true", help="print the result rows")
    args = parser.parse_args()
    module, _, func = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"tagwave.plans.{module}"), func)
    spark = SparkSession.builder.appName(f"tagwave {args.job}").getOrCreate()
    result = job(spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.print or not args.out:
        if "line" in result.columns and "line_no" in result.columns:
            from tagwave.operators.snapshots import print_report
            print_report(result, result.columns[0])
        else:
            for row in result.toLocalIterator():
                print(row)


if __name__ == "__main__":
    main()
