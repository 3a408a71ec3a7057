"""Monitoring and estimate jobs over the tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import estimates, monitoring
from orderlens.operators.current import current_orders, current_shipments
from orderlens.params import DEFAULT_PARAMS, ReportParams
from orderlens.sources.tables import Tables


def run_daily_ingest_summary(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Rows and distinct keys landed per fact table and UTC day."""
    t = Tables(spark, root)
    return monitoring.daily_ingest_summary(t.orders, t.reviews, t.shipments)


def run_late_arriving_orders(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Order versions that landed long after their order date."""
    p = params or DEFAULT_PARAMS
    return monitoring.late_arriving_orders(Tables(spark, root).orders, p.lateness_days)


def run_daily_order_volume(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Orders, units and amount per order date, at current state."""
    return monitoring.daily_order_volume(current_orders(Tables(spark, root).orders))


def run_approx_distinct_customers_by_month(
    spark: SparkSession, root: str, params: ReportParams | None = None
) -> DataFrame:
    """Estimated distinct ordering customers per calendar month."""
    return estimates.approx_distinct_customers_by_month(current_orders(Tables(spark, root).orders))


def run_approx_ship_lag_quantiles(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Approximate median, p90 and p99 days to ship per order month."""
    t = Tables(spark, root)
    return estimates.approx_ship_lag_quantiles(current_shipments(t.shipments), current_orders(t.orders))


def run_approx_top_reviewed_products(
    spark: SparkSession, root: str, params: ReportParams | None = None
) -> DataFrame:
    """Products holding at least one percent of all review rows."""
    return estimates.heavy_hitter_products(Tables(spark, root).reviews)
