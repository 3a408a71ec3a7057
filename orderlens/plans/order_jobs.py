"""Order jobs beyond the reports: fulfilment, sales, holiday effects and landed order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import order_analysis
from orderlens.operators.current import current_orders, current_shipments, latest_per_key
from orderlens.params import DEFAULT_PARAMS, ReportParams
from orderlens.session import new_work_dir
from orderlens.sinks.commit import committed_rows, new_version
from orderlens.sources import csv_lines
from orderlens.sources.tables import Tables

#: Tables kept up to date from dropped objects: their key and how their lines are read.
STAGED = {"orders": ("order_id", csv_lines.load_orders), "shipments": ("shipment_id", csv_lines.load_shipments)}


def run_order_fulfilment(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Every current order from placing to delivery in one row."""
    t = Tables(spark, root)
    return order_analysis.order_fulfilment(current_orders(t.orders), current_shipments(t.shipments))


def run_sales_by_state_and_category(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Monthly orders, units and sales by the customer's state and the product's category."""
    t = Tables(spark, root)
    return order_analysis.sales_by_state_and_category(current_orders(t.orders), t.customers, t.addresses, t.products)


def run_holiday_order_uplift(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Each public holiday's orders against ordinary working days of its weekday."""
    p = params or DEFAULT_PARAMS
    t = Tables(spark, root)
    return order_analysis.holiday_order_uplift(current_orders(t.orders), t.dates, p.window_start, p.window_end)


def upsert_dropped_lines(spark: SparkSession, base: str, feed: str, rows: DataFrame, drops: DataFrame) -> DataFrame:
    """Apply the accepted lines of ``drops`` to the committed rows of ``feed`` (a key of ``STAGED``) under ``base``.

    The first call starts from ``rows``, the table's own feed. A failed call leaves the version before it in place, and
    applying the same objects again changes nothing.
    """
    key, load = STAGED[feed]
    before = committed_rows(spark, base, feed)
    if before is None:
        before = latest_per_key(rows, key)
    return new_version(spark, base, feed).commit(order_analysis.apply_dropped_lines(before, load(drops), key))


def run_apply_dropped_orders(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Current orders after the accepted lines of the dropped order objects."""
    t = Tables(spark, root)
    return upsert_dropped_lines(spark, new_work_dir(spark, "staged-orders"), "orders", t.orders, t.csv_drops)


def run_apply_dropped_shipments(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Current shipments after the accepted lines of the dropped shipment objects."""
    t = Tables(spark, root)
    return upsert_dropped_lines(spark, new_work_dir(spark, "staged-shipments"), "shipments", t.shipments, t.csv_drops)
