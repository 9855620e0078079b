"""Command line: list the jobs, or run one over a folder of tables.

    python -m lakewatch list
    python -m lakewatch run daily_monitoring_run /data/lake --as_of 2026-09-16 --stage PROD
    python -m lakewatch run monitor_backfill /data/lake --start_date 2026-09-01 --output /data/out/verdicts

Options after the folder are passed to the job as keyword parameters (dates as ``YYYY-MM-DD``,
numbers as numbers). The result is shown, or written as parquet with ``--output``. The session
comes from ``SparkSession.builder``, so ``spark-submit`` settings apply; jobs that keep state
write under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from lakewatch.plans import custom, diagnosis, monitoring, quality, runs, service, trends
from lakewatch.streaming import daily_monitor, error_alarm, monitor_counts, run_log_worker, silence

JOB_MODULES = (monitoring, quality, runs, service, trends, custom, daily_monitor, error_alarm, monitor_counts,
               run_log_worker, diagnosis, silence)


def jobs() -> dict[str, Callable]:
    """Public functions whose first two parameters are ``(spark, data_dir)``."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            names = list(inspect.signature(fn).parameters)
            if names[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def _value(text: str):
    for convert in (int, float):
        try:
            return convert(text)
        except ValueError:
            pass
    return text


def _options(extra: list[str]) -> dict:
    options, key = {}, None
    for item in extra:
        if item.startswith("--"):
            key = item[2:]
            options[key] = True
        elif key is not None:
            options[key] = _value(item)
            key = None
        else:
            raise SystemExit(f"unexpected argument {item!r}")
    return options


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m lakewatch", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--output", help="write the result as parquet here instead of showing it")
    run.add_argument("--show", type=int, default=20, help="rows to show")
    args, extra = parser.parse_known_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:40s} {doc}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; see `python -m lakewatch list`", file=sys.stderr)
        return 2

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"lakewatch {args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir, **_options(extra))
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
