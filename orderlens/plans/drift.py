"""A kept report on how far each landing day's values differ from those of the weeks before.

Each update reads only the days that landed since the last one. It adds their summaries and compares them with the kept
summaries of earlier days, whose rows are never read again.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.drift import BASELINE_DAYS, compare_days, summarize_days
from orderlens.params import ReportParams
from orderlens.session import new_work_dir
from orderlens.sinks.commit import COMMITTED, marked_runs, new_version
from orderlens.sources.tables import Tables

CHECKED = {"customer_orders": ("unit_price", "quantity", "amount"), "product_reviews": ("review",)}
DRIFT = "drift"
MICROS_PER_DAY = 86_400_000_000


def _day_start(day: dt.date):
    return F.timestamp_micros(F.lit((day - dt.date(1970, 1, 1)).days * MICROS_PER_DAY).cast("long"))


def _kept(spark: SparkSession, base: str, name: str) -> DataFrame | None:
    versions = list(marked_runs(spark, base, DRIFT, COMMITTED))
    return spark.read.parquet(*[f"{v}/{name}" for v in versions]) if versions else None


def update_drift_report(spark: SparkSession, base: str, feeds: dict[str, DataFrame], last_day: dt.date | None = None) -> DataFrame:
    """Add the days after the last kept one to the report under ``base``, and return the whole report.

    ``last_day`` should be the last full day; without it, all that has landed is added. A stopped update leaves no trace.
    """
    kept = _kept(spark, base, "summaries")
    since = None if kept is None else kept.agg(F.max("landing_day")).first()[0]
    new = feeds
    if since is not None:
        new = {name: rows.where(F.col("ingested_at") >= _day_start(since + dt.timedelta(days=1))) for name, rows in new.items()}
    if last_day is not None:
        new = {name: rows.where(F.col("ingested_at") < _day_start(last_day + dt.timedelta(days=1))) for name, rows in new.items()}

    version = new_version(spark, base, DRIFT)
    summaries = version.write(reduce(DataFrame.unionByName, [summarize_days(new[name], name, columns) for name, columns in CHECKED.items()]), "summaries")
    if since is not None:
        earlier = kept.where(F.col("landing_day") > F.lit(since - dt.timedelta(days=BASELINE_DAYS)))
        summaries = summaries.unionByName(earlier)
    report = compare_days(summaries)
    version.commit(report if since is None else report.where(F.col("landing_day") > F.lit(since)))
    return _kept(spark, base, "rows")


def run_feed_drift_report(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Per checked column and landing day, its median and how far its values differ from the four weeks before."""
    t = Tables(spark, root)
    return update_drift_report(spark, new_work_dir(spark, "feed-drift"), {name: getattr(t, name) for name in CHECKED})
