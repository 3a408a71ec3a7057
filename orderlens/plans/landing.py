"""Landing jobs over the raw lines of dropped CSV objects (the ``csv_drops`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.params import ReportParams
from orderlens.sources import csv_lines
from orderlens.sources.tables import read_table


def _drops(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "csv_drops")


def run_csv_object_manifest(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Inventory of dropped objects: feed, drop date, line counts, bytes and header."""
    return csv_lines.object_manifest(_drops(spark, root))


def run_load_orders_csv(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Conforming order lines as typed rows."""
    return csv_lines.load_orders(_drops(spark, root))


def run_load_reviews_csv(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Conforming review lines as typed rows; identical reviews stay separate."""
    return csv_lines.load_reviews(_drops(spark, root))


def run_load_shipments_csv(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Conforming shipment lines as typed rows with nullable dates."""
    return csv_lines.load_shipments(_drops(spark, root))


def run_quarantine_malformed_lines(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Data lines that no feed load accepts."""
    return csv_lines.quarantine_malformed_lines(_drops(spark, root))
