"""Command line: run one job over a folder of extracts.

    python -m wardflow list
    python -m wardflow run billing_by_department --source /data/extracts/2025-01-01
    python -m wardflow run daily_admissions --source DIR --output OUT --format csv

Without ``--output`` the first rows are shown; with it the whole result is
written (Parquet or CSV folder) by the cluster, never collected.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from .plans import analysis, care, deliveries, insight, logs, quality, reporting, stages, staging
from .sources.tables import write_csv_table
from .streaming import jobs as streaming_jobs

MODULES = (staging, reporting, quality, care, analysis, logs, insight, stages, deliveries, streaming_jobs)


def available_jobs() -> dict[str, object]:
    """Every public job of the form ``(spark, folder) -> DataFrame``, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            rest_defaulted = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "folder"] and rest_defaulted:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wardflow", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--source", required=True, help="folder holding the extracts")
    run.add_argument("--output", help="write the whole result here instead of showing it")
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    run.add_argument("--rows", type=int, default=20, help="rows to show without --output")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").splitlines()
            print(f"{name:42s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; see `python -m wardflow list`", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"wardflow-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.source)
    if args.output:
        if args.format == "csv":
            write_csv_table(result, args.output)
        else:
            result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
