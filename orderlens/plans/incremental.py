"""Daily runs that start from kept fact tables and merge only what landed since the run before.

Each update is a new version of all fact tables, in a folder of its own that becomes visible when its marker is
written. A version holds the current orders and shipments, only the new reviews, since these never change, and a log
of what each run changed. An update that was stopped leaves no trace, so the next one starts where the last committed
one ended and merges nothing twice. Runs that were missed are caught up in one pass, and still logged each.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.operators.current import latest_per_key
from orderlens.params import DEFAULT_PARAMS, ReportParams
from orderlens.plans.runs import build_reports, committed_load, export_reports, extract_load, published_base
from orderlens.session import new_work_dir
from orderlens.sinks.commit import COMMITTED, has_marker, latest_marked_run, marked_runs, new_run_dir, new_version, write_marker
from orderlens.sources.tables import Tables

#: The fact tables and their keys; reviews have none.
KEYS = {"customer_orders": "order_id", "product_reviews": None, "shipment_deliveries": "shipment_id"}
FACTS = "facts"
PUBLISHED = "_PUBLISHED"
LOG = "run_id long, started long, table_name string, landed_rows long, added_rows long, changed_rows long, kept_rows long"


@dataclass(frozen=True)
class Run:
    """A run that reports on what had landed when it ``started`` (UTC, microseconds since 1970)."""

    run_id: int
    started: int


def published_runs(report_runs: DataFrame) -> list[Run]:
    """The runs that published, in the order in which they started; the log has a row per run."""
    runs = report_runs.where("published").select("run_id", F.unix_micros("started_at").alias("started"))
    return [Run(*r) for r in runs.orderBy("started", "run_id").collect()]


def _instant(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros).cast("long"))


def run_of(landed: Column, runs: list[Run], first: int = 0) -> Column:
    """The position of the first run that started at or after ``landed``, by binary search."""
    if len(runs) == 1:
        return F.lit(first)
    half = len(runs) // 2
    return F.when(landed <= _instant(runs[half - 1].started), run_of(landed, runs[:half], first)).otherwise(
        run_of(landed, runs[half:], first + half)
    )


def kept_facts(spark: SparkSession, base: str) -> dict[str, DataFrame] | None:
    """The fact tables as of the last committed update under ``base``; None before the first."""
    versions = list(marked_runs(spark, base, FACTS, COMMITTED))
    if not versions:
        return None
    return {
        name: spark.read.parquet(*[f"{v}/{name}" for v in (versions[:1] if key else versions)]) for name, key in KEYS.items()
    }


def update_log(spark: SparkSession, base: str) -> DataFrame:
    """One row per run and fact table over all committed updates under ``base``."""
    return spark.read.schema(LOG).parquet(*[f"{v}/log" for v in marked_runs(spark, base, FACTS, COMMITTED)])


def _changes(new: DataFrame, kept: DataFrame | None, key: str) -> DataFrame:
    """Keys added and changed by each run (``at``); a key changes when its newest row differs but for its landing time."""
    columns = [c for c in new.columns if c not in (key, "ingested_at", "at")]
    row = F.struct(*columns).alias("row")
    # One row per key and run, so a key that landed very often is few rows.
    newest = latest_per_key(new, [key, "at"]).select(key, "at", row)
    if kept is not None:
        before = kept.join(new.select(key).distinct(), key, "left_semi")
        newest = newest.unionByName(before.select(key, F.lit(-1).alias("at"), row))
    steps = newest.withColumn("before", F.lag("row").over(Window.partitionBy(key).orderBy("at"))).where("at >= 0")
    return steps.groupBy("at").agg(
        F.count_if(F.col("before").isNull()).alias("added"), F.count_if(F.col("before") != F.col("row")).alias("changed")
    )


def update_facts(spark: SparkSession, base: str, feeds: dict[str, DataFrame], runs: list[Run]) -> str | None:
    """Merge what landed for the ``runs`` that are not yet merged, and commit all fact tables together.

    ``feeds`` are the append-only feeds by name; only rows with an ``ingested_at`` after the last merged run are read.
    Returns the newest committed version's folder; it stays the same when no run is due.
    """
    before = latest_marked_run(spark, base, FACTS, COMMITTED)
    kept, since, sizes = None, None, dict.fromkeys(KEYS, 0)
    if before:
        kept = kept_facts(spark, base)
        last = spark.read.schema(LOG).parquet(f"{before}/log").orderBy(F.desc("started"), F.desc("run_id")).limit(len(KEYS)).collect()
        since, sizes = (last[0].started, last[0].run_id), {r.table_name: r.kept_rows for r in last}
    due = [r for r in runs if since is None or (r.started, r.run_id) > since]
    if not due:
        return before

    version = new_version(spark, base, FACTS)
    log = []
    for name, key in KEYS.items():
        landed = F.col("ingested_at")
        new = feeds[name].where(landed <= _instant(due[-1].started))
        if since:
            new = new.where(landed > _instant(since[0]))
        at = new.withColumn("at", run_of(landed, due))
        counts = {r["at"]: r["count"] for r in at.groupBy("at").count().collect()}
        if key:
            changes = {r["at"]: (r.added, r.changed) for r in _changes(at, kept and kept[name], key).collect()}
            version.write(latest_per_key(new if kept is None else kept[name].unionByName(new), key), name)
        else:
            changes = {i: (n, 0) for i, n in counts.items()}
            version.write(new, name)
        for i, run in enumerate(due):
            added, changed = changes.get(i, (0, 0))
            sizes[name] += added
            log.append((run.run_id, run.started, name, counts.get(i, 0), added, changed, sizes[name]))
    version.write(spark.createDataFrame(log, LOG).coalesce(1), "log")
    write_marker(spark, version.path, COMMITTED)
    return version.path


def publish_reports(
    spark: SparkSession, base: str, products: DataFrame, dates: DataFrame, params: ReportParams | None = None
) -> None:
    """Build the three reports from the kept fact tables and publish their CSV files, once for each version."""
    version = latest_marked_run(spark, base, FACTS, COMMITTED)
    if version is None or has_marker(spark, version, PUBLISHED):
        return
    facts = kept_facts(spark, base)
    reports = build_reports(
        spark, facts["customer_orders"], facts["product_reviews"], facts["shipment_deliveries"], products, dates, params or DEFAULT_PARAMS
    )
    target = new_run_dir(published_base(base), "daily")
    export_reports(spark, reports, target)
    write_marker(spark, target)
    write_marker(spark, version, PUBLISHED)


def daily_update(
    spark: SparkSession, root: str, base: str, params: ReportParams | None = None, drops: DataFrame | None = None
) -> DataFrame:
    """The whole daily run on kept tables under ``base``; returns the log of all updates.

    Dimensions come from the newest committed load, so a load with rejected rows leaves the reports on the one before it.
    Without any committed load, facts are merged but nothing is published.
    """
    extract_load(spark, root, base, drops)
    started = spark.sql("SELECT unix_micros(current_timestamp())").first()[0]
    t = Tables(spark, root)
    update_facts(spark, base, {name: getattr(t, name) for name in KEYS}, [Run(started, started)])
    if staged := committed_load(spark, base):
        publish_reports(spark, base, staged["dim_products"], staged["dim_dates"], params)
    return update_log(spark, base)


def run_incremental_report_run(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """What each published run changed in the kept fact tables, after all of them ran and published their reports.

    The last run is an update of its own, as it is every day; the runs before it are caught up together.
    """
    t = Tables(spark, root)
    base = new_work_dir(spark, "incremental-run")
    feeds = {name: getattr(t, name) for name in KEYS}
    runs = published_runs(t.report_runs)
    for known in (runs[:-1], runs):
        update_facts(spark, base, feeds, known)
    if not runs:
        return spark.createDataFrame([], LOG).drop("started")
    publish_reports(spark, base, t.products, t.dates, params)
    return update_log(spark, base).drop("started")
