"""Command line: run the monthly report, or one job, over a folder of tables.

    python -m lifecyclekit report --tables /data/lifecycle --output /reports/lifecycle.csv
    python -m lifecyclekit job core_metrics --tables /data/lifecycle --output /out/core_metrics

``--start`` and ``--end`` set the report window (month starts, end excluded).
A job's result is written as Parquet to ``--output``, or shown when no output
is given.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from .config import ReportConfig
from .plans import customer_jobs, jobs, rerun
from .streaming import jobs as stream_jobs


def find_job(name: str):
    """The job function called ``name`` in the batch, rerun or streaming jobs."""
    if not name or name.startswith("_"):
        return None
    for module in (jobs, customer_jobs, rerun, stream_jobs):
        job = getattr(module, name, None)
        if inspect.isfunction(job) and job.__module__ == module.__name__:
            params = list(inspect.signature(job).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                return job
    return None


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lifecyclekit", description=__doc__.splitlines()[0])
    parser.add_argument("command", choices=["report", "job"])
    parser.add_argument("name", nargs="?", help="job name, for the job command")
    parser.add_argument("--tables", required=True, help="folder of <table>.parquet inputs")
    parser.add_argument("--output", help="report CSV file, or Parquet folder of a job's result")
    parser.add_argument("--start", default="2024-01-01")
    parser.add_argument("--end", default="2026-04-01")
    parser.add_argument("--lifecycle", help="stored lifecycle table to reuse")
    args = parser.parse_args(argv)

    config = ReportConfig(start=args.start, end=args.end)
    spark = SparkSession.builder.appName("lifecyclekit").getOrCreate()
    if args.command == "report":
        jobs.monthly_lifecycle_report(spark, args.tables, config, output_path=args.output,
                                      lifecycle_path=args.lifecycle)
        return
    job = find_job(args.name or "")
    if job is None:
        parser.error(f"unknown job {args.name!r}")
    result = job(spark, args.tables, config)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
