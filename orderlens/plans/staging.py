"""Staging of the versioned fact feeds: one current row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.current import current_orders, current_shipments
from orderlens.params import ReportParams
from orderlens.sources.tables import Tables


def run_stage_current_orders(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """The orders feed merged to its latest version per order, columns unchanged."""
    return current_orders(Tables(spark, root).orders)


def run_stage_current_shipments(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Shipment updates merged to the latest state per shipment, columns unchanged."""
    return current_shipments(Tables(spark, root).shipments)


def write_staged(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new staging table at ``path`` and return the written table.

    The path must not exist yet (nothing is overwritten); the merge is a pure function of
    the whole feed, so writing it again to a new path gives the same content.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
