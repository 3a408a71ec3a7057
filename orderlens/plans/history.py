"""The kept history of the published reports.

Each run replaces the reports of the run before it. The history keeps one row per ingestion date, so that days can be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import report_history
from orderlens.params import DEFAULT_PARAMS, ReportParams
from orderlens.session import new_work_dir
from orderlens.sinks.commit import committed_rows, new_version
from orderlens.sources.tables import Tables

HISTORY = "report-history"


def update_report_history(
    spark: SparkSession, runs: DataFrame, tables: Tables, base: str, params: ReportParams | None = None
) -> DataFrame:
    """Add the published runs that the history under ``base`` lacks, and return the whole history.

    ``runs`` is the log of report runs. A later published run of a date replaces the row of that date. A failed update leaves
    the history as it was.
    """
    p = params or DEFAULT_PARAMS
    before = committed_rows(spark, base, HISTORY)
    runs = report_history.published_runs(runs)
    if before is not None:
        runs = runs.join(before.select("ingestion_date", "run_id"), ["ingestion_date", "run_id"], "left_anti")
    version = new_version(spark, base, HISTORY)
    runs = version.write(runs, "runs")
    # One run a day. Without a new run, no row landed early enough to be read.
    starts = [r.start for r in runs.select(F.unix_micros("started_at").alias("start")).distinct().orderBy("start").collect()] or [0]

    order_columns = ["order_id", "order_date", "product_id", "quantity", "ingested_at"]
    shipment_columns = ["shipment_id", "order_id", "shipment_date", "delivery_date", "ingested_at"]
    orders = report_history.version_spans(tables.orders.select(*order_columns), "order_id", starts)
    shipments = report_history.version_spans(tables.shipments.select(*shipment_columns), "shipment_id", starts)
    best = version.write(report_history.best_products(tables.reviews, tables.products, starts), "best-products")
    rows = report_history.report_rows(
        runs, best, version.write(orders, "orders"), version.write(shipments, "shipments"), tables.dates, starts, p
    )
    if before is not None:
        rows = before.join(runs.select("ingestion_date"), "ingestion_date", "left_anti").unionByName(rows)
    return version.commit(rows)


def run_report_history(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """The three reports of every published run, one row per ingestion date."""
    tables = Tables(spark, root)
    return update_report_history(spark, tables.report_runs, tables, new_work_dir(spark, "history"), params)
