"""Command line: run one query, the load, or the whole daily run.

    python -m orderlens query best_performing_product --root s3a://bucket/tables --out s3a://bucket/out
    python -m orderlens load --root s3a://bucket/tables --base s3a://bucket/staging [--landing s3a://bucket/orders_data]
    python -m orderlens daily-run --root s3a://bucket/tables --base s3a://bucket/runs [--ingestion-date 2022-11-12]

    python -m orderlens update --root s3a://bucket/tables --base s3a://bucket/kept [--landing s3a://bucket/orders_data]

The same module works under ``spark-submit``; the session comes from the submitting
configuration (master, shuffle partitions, ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderlens.params import ReportParams
from orderlens.plans import checks, customer_jobs, history, incremental, landing, monitoring, order_jobs, reports, runs, snapshots, staging
from orderlens.session import build_session
from orderlens.sources.files import list_objects, read_csv_objects
from orderlens.streaming import feeds, watermark

JOB_MODULES = (reports, checks, landing, monitoring, snapshots, staging, order_jobs, customer_jobs, history, incremental, runs, feeds, watermark)


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Every job ``run_<name>(spark, root, params)`` of the package, by name."""
    return {
        name[len("run_"):]: getattr(module, name)
        for module in JOB_MODULES
        for name in dir(module)
        if name.startswith("run_") and getattr(getattr(module, name), "__module__", None) == module.__name__
    }


def _params(args: argparse.Namespace) -> ReportParams:
    changes = {
        key: getattr(args, key)
        for key in ("window_start", "window_end", "as_of", "ingestion_date", "late_days", "overdue_days")
        if getattr(args, key, None) is not None
    }
    return ReportParams(**changes)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    def with_params(p: argparse.ArgumentParser) -> None:
        p.add_argument("--root", required=True, help="folder holding <table>.parquet for every source table")
        p.add_argument("--window-start", dest="window_start")
        p.add_argument("--window-end", dest="window_end")
        p.add_argument("--as-of", dest="as_of")
        p.add_argument("--ingestion-date", dest="ingestion_date")
        p.add_argument("--late-days", dest="late_days", type=int)
        p.add_argument("--overdue-days", dest="overdue_days", type=int)

    query = sub.add_parser("query", help="run one query and write or show its result")
    query.add_argument("name", choices=sorted(available_queries()))
    with_params(query)
    query.add_argument("--out", help="write the result here as Parquet (default: show it)")

    load = sub.add_parser("load", help="land the CSV feeds and dimensions, all or nothing")
    with_params(load)
    load.add_argument("--base", required=True, help="folder for staging runs")
    load.add_argument("--landing", help="prefix of dropped CSV objects (default: the csv_drops table)")

    daily = sub.add_parser("daily-run", help="land, validate, report, export and publish")
    with_params(daily)
    daily.add_argument("--base", required=True, help="folder for runs and published reports")
    daily.add_argument("--landing", help="prefix of dropped CSV objects (default: the csv_drops table)")

    update = sub.add_parser("update", help="merge what landed since the last update, report and publish")
    with_params(update)
    update.add_argument("--base", required=True, help="folder for the kept tables and published reports")
    update.add_argument("--landing", help="prefix of dropped CSV objects (default: the csv_drops table)")

    objects = sub.add_parser("objects", help="list the dropped CSV objects under a prefix")
    objects.add_argument("--landing", required=True)
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> DataFrame:
    """Parse ``argv``, run the command and return its result DataFrame."""
    args = _parser().parse_args(argv)
    spark = spark or build_session("orderlens")
    params = _params(args)
    if args.command == "query":
        result = available_queries()[args.name](spark, args.root, params)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        else:
            result.show(50, truncate=False)
        return result
    if args.command == "objects":
        result = list_objects(spark, args.landing)
        result.show(1000, truncate=False)
        return result
    drops = read_csv_objects(spark, args.landing) if args.landing else None
    if args.command == "load":
        result = runs.extract_load(spark, args.root, args.base, drops)
    elif args.command == "update":
        result = incremental.daily_update(spark, args.root, args.base, params, drops)
    else:
        result = runs.daily_report(spark, args.root, args.base, params, drops=drops)
    result.show(truncate=False)
    return result


if __name__ == "__main__":
    main(sys.argv[1:])
