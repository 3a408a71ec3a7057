"""Validation jobs: constraint checks over the tables under ``root`` and the publish gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.contracts import DIMENSION_KEYS
from orderlens.operators import quality
from orderlens.operators.current import current_orders, current_shipments, order_correction_log
from orderlens.params import ReportParams
from orderlens.sources import csv_lines
from orderlens.sources.tables import Tables, read_table


def _dims(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in DIMENSION_KEYS}


def run_required_column_nulls(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Missing values per required fact column, at current state."""
    t = Tables(spark, root)
    return quality.required_column_nulls(current_orders(t.orders), t.reviews, current_shipments(t.shipments))


def run_dimension_key_violations(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Dimension key values that are null or shared by several rows."""
    return quality.dimension_key_violations(_dims(spark, root))


def run_orphan_order_products(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Current orders naming a product missing from the catalogue."""
    t = Tables(spark, root)
    return quality.orphan_order_products(current_orders(t.orders), t.products)


def run_orphan_order_customers(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Current orders naming a customer missing from the customer dimension."""
    t = Tables(spark, root)
    return quality.orphan_order_customers(current_orders(t.orders), t.customers)


def run_orphan_review_products(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Review rows per product missing from the catalogue."""
    t = Tables(spark, root)
    return quality.orphan_review_products(t.reviews, t.products)


def run_orphan_shipment_orders(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Current shipments pointing to an order that never landed."""
    t = Tables(spark, root)
    return quality.orphan_shipment_orders(current_shipments(t.shipments), t.orders)


def run_review_rating_range_check(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Missing or out-of-range ratings per product and rating."""
    return quality.review_rating_range_check(Tables(spark, root).reviews)


def run_shipment_state_anomalies(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Current shipments whose dates contradict each other or the order date."""
    t = Tables(spark, root)
    return quality.shipment_state_anomalies(current_shipments(t.shipments), current_orders(t.orders))


def run_order_correction_log(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Orders corrected after first landing, with first and latest versions."""
    return order_correction_log(Tables(spark, root).orders)


def run_validation_gate(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Every load and key rule with its violation count and whether it passed.

    Each fact table is merged to its current state once and read in one pass for all of
    its rules.
    """
    t = Tables(spark, root)
    return quality.validation_gate(
        current_orders(t.orders),
        t.reviews,
        current_shipments(t.shipments),
        t.orders,
        _dims(spark, root),
        csv_lines.quarantine_malformed_lines(t.csv_drops),
    )
