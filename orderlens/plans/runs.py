"""The project's runs: land and stage, validate, report, export and publish.

``extract_load`` lands the three CSV feeds and snapshots the four dimensions into a new
run folder and commits it only when nothing was rejected. ``daily_report`` is the whole
run: it lands, stages the fact tables at current state, runs the validation gate, writes
the two shipment intermediates and the three reports, exports the reports as CSV and
publishes them only when every rule passes and no report value is missing. Every table of
a run goes into the run's own folder and a marker is written last, so a stopped run is
never visible and earlier published output is never touched.

Tables are written and read back between steps, which cuts lineage: each later step
starts from Parquet rather than recomputing the merge, and a lost executor only costs the
step it was running.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.contracts import DIMENSION_KEYS
from orderlens.operators import holidays, products, quality, shipments
from orderlens.operators.current import current_orders, current_shipments
from orderlens.operators.order_analysis import apply_dropped_orders, apply_dropped_shipments
from orderlens.params import DEFAULT_PARAMS, ReportParams
from orderlens.plans.snapshots import snapshot_dimensions
from orderlens.session import new_work_dir
from orderlens.sinks.commit import COMMITTED, latest_marked_run, new_run_dir, write_marker
from orderlens.sinks.csv_export import CSV_OPTIONS, export_summary, write_report_csv
from orderlens.sources import csv_lines
from orderlens.sources.tables import read_table

FEED_TABLES = {"orders": "orders", "reviews": "reviews", "shipment_deliveries": "shipment_deliveries"}
_MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")
REPORT_SCHEMAS = {
    "agg_public_holiday": "ingestion_date date, " + ", ".join(f"tt_order_hol_{month} int" for month in _MONTHS),
    "agg_shipments": "ingestion_date date, tt_late_shipments int, tt_undelivered_items int",
    "best_performing_product": (
        "ingestion_date date, product_name string, most_ordered_day date, is_public_holiday boolean, tt_review_points int, "
        "pct_one_star_review double, pct_two_star_review double, pct_three_star_review double, "
        "pct_four_star_review double, pct_five_star_review double, pct_early_shipments double, pct_late_shipments double"
    ),
}


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def extract_load(spark: SparkSession, root: str, base: str, drops: DataFrame | None = None) -> DataFrame:
    """Land feeds and dimensions into a new run folder under ``base``; commit all or none.

    ``drops`` are the raw lines of the dropped CSV objects: the ``csv_drops`` table under
    ``root`` by default, or ``sources.files.read_csv_objects`` over a landing prefix.
    Returns one row per staging table with source, staged and rejected row counts and
    whether the run was committed (every rejected count zero). An uncommitted run stays
    invisible to readers, which keep using the previous committed staging.
    """
    return extract_load_into(spark, root, new_run_dir(base, "load"), drops)


def extract_load_into(spark: SparkSession, root: str, run: str, drops: DataFrame | None = None) -> DataFrame:
    """``extract_load`` into the given (new) run folder."""
    drops = drops if drops is not None else read_table(spark, root, "csv_drops")
    # Each line is parsed once; staging, quarantine and the counts are projections of it.
    classified = _write(csv_lines.classify_lines(drops), f"{run}/_lines")
    _write(csv_lines.rejected_lines(classified), f"{run}/quarantine")
    for feed, table in FEED_TABLES.items():
        _write(csv_lines.accepted_rows(classified, feed), f"{run}/staging/{table}")
    feeds = csv_lines.feed_line_counts(classified).select(
        F.col("feed").alias("table_name"), "source_rows", "staged_rows", "rejected_rows"
    )
    health = snapshot_dimensions(spark, root, f"{run}/staging")
    dims = health.select(
        "table_name",
        F.col("rows").alias("source_rows"),
        F.col("rows").alias("staged_rows"),
        "rejected_rows",
    )
    rows = [feeds, dims]
    counts = _write(reduce(DataFrame.unionByName, rows), f"{run}/_load_counts")
    committed = counts.agg(F.max("rejected_rows")).first()[0] == 0
    summary = _write(counts.withColumn("committed", F.lit(committed)), f"{run}/load_summary")
    if committed:
        write_marker(spark, run, COMMITTED)
    return summary


def committed_load(spark: SparkSession, base: str) -> dict[str, DataFrame] | None:
    """The staged tables of the newest committed load under ``base``; None before the first."""
    run = latest_marked_run(spark, base, "load", COMMITTED)
    if run is None:
        return None
    return {name: spark.read.parquet(f"{run}/staging/{name}") for name in (*FEED_TABLES.values(), *DIMENSION_KEYS)}


def run_extract_load_run(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Land the feeds and dimensions of ``root`` into a fresh staging folder."""
    return extract_load(spark, root, new_work_dir(spark, "staging"))


def build_reports(
    spark: SparkSession,
    orders: DataFrame,
    reviews: DataFrame,
    ships: DataFrame,
    products_dim: DataFrame,
    dates: DataFrame,
    p: ReportParams,
) -> dict[str, DataFrame]:
    """The three reports from staged (current-state) facts and dimensions."""
    return {
        "agg_public_holiday": holidays.agg_public_holiday(
            orders, dates, p.window_start, p.window_end, p.ingestion_date
        ),
        "agg_shipments": shipments.agg_shipments(
            ships, orders, p.late_days, p.as_of, p.overdue_days, p.ingestion_date
        ),
        "best_performing_product": products.best_performing_product(
            reviews, products_dim, orders, ships, dates, p.late_days, p.ingestion_date
        ),
    }


def export_reports(spark: SparkSession, reports: dict[str, DataFrame], target: str) -> DataFrame:
    """Write each report as one CSV object under ``target`` and summarise what was written."""
    for name, report in reports.items():
        write_report_csv(report, f"{target}/{name}")
    return reduce(DataFrame.unionByName, [export_summary(spark, name, f"{target}/{name}") for name in reports])


def run_export_report_csv(
    spark: SparkSession, root: str, params: ReportParams | None = None, target: str | None = None
) -> DataFrame:
    """Build the three reports from the tables of ``root`` and export them as CSV."""
    p = params or DEFAULT_PARAMS
    target = target or new_work_dir(spark, "export")
    reports = build_reports(
        spark,
        current_orders(read_table(spark, root, "customer_orders")),
        read_table(spark, root, "product_reviews"),
        current_shipments(read_table(spark, root, "shipment_deliveries")),
        read_table(spark, root, "dim_products"),
        read_table(spark, root, "dim_dates"),
        p,
    )
    return export_reports(spark, reports, target)


def _null_cells(df: DataFrame) -> DataFrame:
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in df.columns])
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(any_null).alias("null_rows"))


def _write_bucketed(
    df: DataFrame, path: str, table: str, key: str, buckets: int, partitioned_by_key: bool = False
) -> DataFrame:
    """Write ``df`` at ``path`` as a catalog table bucketed and sorted by ``key``.

    Unless ``df`` is already hash-partitioned on ``key`` into the bucket count, rows are
    first repartitioned that way, so each bucket is written as one file rather than one
    file per upstream task.
    """
    (
        (df if partitioned_by_key else df.repartition(buckets, key))
        .write.mode("errorifexists")
        .bucketBy(buckets, key)
        .sortBy(key)
        .option("path", path)
        .saveAsTable(table)
    )
    return df.sparkSession.table(table)


def daily_report(
    spark: SparkSession,
    root: str,
    base: str,
    params: ReportParams | None = None,
    buckets: int | None = None,
    drops: DataFrame | None = None,
) -> DataFrame:
    """The whole run into a new folder under ``base``; returns one row per report."""
    return _run_reports(spark, root, base, params, buckets, drops)[0]


def report_from_drops(
    spark: SparkSession,
    root: str,
    base: str,
    params: ReportParams | None = None,
    drops: DataFrame | None = None,
) -> DataFrame:
    """The whole run over the facts as the dropped CSV objects leave them; returns the three reports side by side.

    Accepted order and shipment lines replace the row of their key, and each accepted review line adds a review.
    Always one row, whether or not the run published; without a rated product its columns are null.
    """
    p = params or DEFAULT_PARAMS
    # One run date for all reports, also when the run passes midnight.
    p = p.with_(ingestion_date=p.ingestion_date or spark.sql("SELECT current_date()").first()[0])
    _, reports = _run_reports(spark, root, base, p, drops=drops, apply_drops=True)
    return (
        reports["agg_public_holiday"]
        .join(reports["agg_shipments"], "ingestion_date")
        .join(reports["best_performing_product"], "ingestion_date", "left")
    )


def _run_reports(
    spark: SparkSession,
    root: str,
    base: str,
    params: ReportParams | None = None,
    buckets: int | None = None,
    drops: DataFrame | None = None,
    apply_drops: bool = False,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The run's summary and its written reports; with ``apply_drops`` the landed lines update the facts first.

    ``drops`` are the lines of the dropped CSV objects, by default those of the ``csv_drops`` table.

    ``buckets`` is the bucket count of the staged fact tables (the session's shuffle
    partition count by default).
    """
    p = params or DEFAULT_PARAMS
    run = new_run_dir(base, "daily")
    extract_load_into(spark, root, f"{run}/load", drops)

    # Both current fact tables are bucketed by order_id: every later shipment-to-order
    # join of the run reads matching buckets side by side instead of shuffling both sides.
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    table_prefix = "orderlens_" + re.sub(r"[^0-9A-Za-z]", "_", run.rsplit("/", 1)[-1])
    # The order merge already hash-partitions by order_id into the shuffle partition count.
    merged_by_order = buckets == int(spark.conf.get("spark.sql.shuffle.partitions"))
    orders = current_orders(read_table(spark, root, "customer_orders"))
    ships = current_shipments(read_table(spark, root, "shipment_deliveries"))
    # Reviews have no key to merge and are the largest table, so they are not copied; the
    # one DataFrame below fixes its file listing for every step of the run.
    staged_reviews = read_table(spark, root, "product_reviews")
    if apply_drops:
        landed = {feed: spark.read.parquet(f"{run}/load/staging/{table}") for feed, table in FEED_TABLES.items()}
        orders = apply_dropped_orders(orders, landed["orders"])
        ships = apply_dropped_shipments(ships, landed["shipment_deliveries"])
        review = ["review", "product_id"]
        staged_reviews = staged_reviews.select(*review).unionByName(landed["reviews"].select(*review))
    staged_orders = _write_bucketed(
        orders,
        f"{run}/staging/customer_orders", f"{table_prefix}_customer_orders", "order_id", buckets,
        partitioned_by_key=merged_by_order,
    )
    staged_ships = _write_bucketed(
        ships,
        f"{run}/staging/shipment_deliveries", f"{table_prefix}_shipment_deliveries", "order_id", buckets,
    )
    dims = {name: spark.read.parquet(f"{run}/load/staging/{name}") for name in DIMENSION_KEYS}

    gate = _write(
        quality.validation_gate(
            staged_orders,
            staged_reviews,
            staged_ships,
            staged_orders,
            dims,
            spark.read.parquet(f"{run}/load/quarantine"),
        ),
        f"{run}/checks/validation_gate",
    )

    late = _write(shipments.late_shipments(staged_ships, staged_orders), f"{run}/analytics/late_shipments")
    undelivered = _write(
        shipments.undelivered_shipments(staged_ships, staged_orders, p.as_of), f"{run}/analytics/undelivered_shipments"
    )
    built = build_reports(spark, staged_orders, staged_reviews, staged_ships, dims["dim_products"], dims["dim_dates"], p)
    built["agg_shipments"] = shipments.shipment_report(late, undelivered, p.late_days, p.overdue_days, p.ingestion_date)
    reports = {name: _write(df, f"{run}/analytics/{name}") for name, df in built.items()}

    health = reduce(
        DataFrame.unionByName,
        [_null_cells(df).select(F.lit(name).alias("report_name"), "rows", "null_rows") for name, df in reports.items()],
    ).collect()
    gate_ok = gate.agg(F.min(F.col("passed").cast("int"))).first()[0] == 1
    reports_ok = all(r["rows"] >= 1 and r["null_rows"] == 0 for r in health)
    publish = gate_ok and reports_ok

    export_reports(spark, reports, f"{run}/export")
    if publish:
        published = f"{published_base(base)}/{run.rsplit('/', 1)[-1]}"
        export_reports(spark, reports, published)
        write_marker(spark, published)

    stamp = F.lit(p.ingestion_date) if p.ingestion_date is not None else F.current_date()
    summary = reduce(
        DataFrame.unionByName,
        [
            _count(df).select(
                F.lit(name).alias("report_name"),
                stamp.alias("ingestion_date"),
                F.col("n").alias("report_rows"),
                F.lit(publish).alias("published"),
            )
            for name, df in reports.items()
        ],
    )
    result = _write(summary, f"{run}/summary")
    # The catalog entries only served the joins above; the files belong to the run and stay.
    for fact in ("customer_orders", "shipment_deliveries"):
        spark.sql(f"DROP TABLE {table_prefix}_{fact}")
    write_marker(spark, run)
    return result, reports


def published_base(base: str) -> str:
    return f"{base.rstrip('/')}/published"


def latest_published_reports(spark: SparkSession, base: str) -> dict[str, DataFrame] | None:
    """The reports of the newest run under ``base`` that published, read from their CSV
    exports; None when no run has published. Unfinished publications are ignored."""
    run = latest_marked_run(spark, published_base(base), "daily")
    if run is None:
        return None
    return {
        name: spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").csv(f"{run}/{name}")
        for name, schema in REPORT_SCHEMAS.items()
    }


def run_daily_report_run(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """The project's whole daily run over the tables of ``root``, in a fresh folder."""
    return daily_report(spark, root, new_work_dir(spark, "daily-run"), params)


def run_report_run_from_csv_drops(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """The three reports after the dropped CSV objects have updated the facts, in one row."""
    return report_from_drops(spark, root, new_work_dir(spark, "drops-run"), params)
