"""Command line: list the jobs, or run one and write or show its result.

    spark-submit --py-files fareline.zip -m fareline list
    python -m fareline run monthly_zone_revenue --source /data/trips --output /lake/revenue
    python -m fareline run distance_bands --source /data/trips --param start="2019-10-01" --show

Parameters are given as ``name=value``; values are read as JSON when they
parse (numbers, lists, true/false) and as text otherwise.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable

from pyspark.sql import SparkSession

from .jobs import checks, ingest, models, reports, streams, warehouse

_MODULES = (warehouse, reports, checks, ingest, streams, models)

#: Checks that belong to a job: any row they return fails its run.
_CHECKS = {"monthly_zone_revenue": checks.check_not_null_revenue}


def available_jobs() -> dict[str, Callable]:
    """Every public job: a function of (spark, source_dir, ...) returning a DataFrame."""
    jobs = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            returns = sig.return_annotation
            returns = returns if isinstance(returns, str) else getattr(returns, "__name__", "")
            if list(sig.parameters)[:2] == ["spark", "source_dir"] and returns == "DataFrame":
                jobs[name] = fn
    return dict(sorted(jobs.items()))


def _value(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fareline", description="Run trip analytics jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--source", required=True, help="folder holding the raw tables")
    run.add_argument("--output", help="write the result here as Parquet (replacing it)")
    run.add_argument("--show", action="store_true", help="print the first rows of the result")
    run.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            summary = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name}: {summary}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"fareline {args.job}").getOrCreate()
    result = jobs[args.job](spark, args.source, **{k: _value(v) for k, v in params.items()})
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show or not args.output:
        result.show(20, truncate=False)
    if args.job in _CHECKS and not (faults := _CHECKS[args.job](spark, args.source)).isEmpty():
        print(f"{args.job}: {faults.count()} rows fail {_CHECKS[args.job].__name__}", file=sys.stderr)
        return 1
    # A report of checks fails the run, once it is written, if a check ended in error.
    if "status" in result.columns:
        report = spark.read.parquet(args.output) if args.output else result
        return int(not report.where("status = 'error'").isEmpty())
    return 0


if __name__ == "__main__":
    sys.exit(main())
