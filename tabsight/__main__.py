"""Run one report over a folder of tables, or one analysis on a file.

    python -m tabsight REPORT DATA_DIR OUTPUT [--format parquet|csv|json]
    python -m tabsight analyse FILE JOB OUTPUT [--params JSON] [--reader JSON]

On a cluster the same file runs under spark-submit; the session comes from
``SparkSession.builder.getOrCreate()`` and so carries the submitted settings.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from tabsight.plans import (joblog_reports, listing_reports, requested_runs,
                            run_reports, service_jobs, upload_reports)
from tabsight.streaming import reports as stream_reports

REPORT_MODULES = (listing_reports, service_jobs, run_reports, joblog_reports,
                  upload_reports, requested_runs, stream_reports)


def find_report(name: str):
    """The report function called ``name`` in the report modules."""
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown report: {name}")


def analyse(argv: list[str]) -> int:
    """Load a file, run a job on it, write its outputs and show its result."""
    parser = argparse.ArgumentParser(prog="python -m tabsight analyse", description=analyse.__doc__)
    parser.add_argument("file")
    parser.add_argument("job", choices=list(service_jobs.JOBS))
    parser.add_argument("output")
    parser.add_argument("--params", type=json.loads, default={}, help='such as \'{"cols": ["lat", "lon"], "k": 3}\'')
    parser.add_argument("--reader", type=json.loads, default={}, help='such as \'{"multiLine": true}\'')
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tabsight-{args.job}").getOrCreate()
    service_jobs.analyse_file(spark, args.file, args.job, args.output, reader=args.reader,
                              **args.params).show(100, truncate=False)
    return 0


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["analyse"]:
        return analyse(argv[1:])
    parser = argparse.ArgumentParser(prog="python -m tabsight", description=__doc__.split("\n")[0])
    parser.add_argument("report")
    parser.add_argument("data_dir")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tabsight-{args.report}").getOrCreate()
    result = find_report(args.report)(spark, args.data_dir)
    if args.format == "csv":
        from tabsight.sinks.results import _flatten_for_csv
        _flatten_for_csv(result).write.mode("overwrite").option("header", True).csv(args.output)
    else:
        getattr(result.write.mode("overwrite"), args.format)(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
