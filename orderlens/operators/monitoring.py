"""Feed monitoring and daily series.

Landing days and hours are taken in UTC from the microsecond timestamp itself, so the
results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.exprs import days_between, utc_date


def daily_ingest_summary(orders: DataFrame, reviews: DataFrame, shipments: DataFrame) -> DataFrame:
    """Rows and distinct keys landed per fact table and UTC landing day.

    Reviews have no key, so their ``distinct_keys`` is null.
    """

    def per_day(df: DataFrame, table: str, key: str | None) -> DataFrame:
        keys = F.count_distinct(key) if key else F.lit(None).cast("bigint")
        return (
            df.groupBy(utc_date("ingested_at").alias("ingest_date"))
            .agg(F.count(F.lit(1)).alias("rows"), keys.alias("distinct_keys"))
            .select(F.lit(table).alias("table_name"), "ingest_date", "rows", "distinct_keys")
        )

    return (
        per_day(orders, "customer_orders", "order_id")
        .unionByName(per_day(reviews, "product_reviews", None))
        .unionByName(per_day(shipments, "shipment_deliveries", "shipment_id"))
    )


def late_arriving_orders(orders: DataFrame, lateness_days: int) -> DataFrame:
    """Order versions that landed more than ``lateness_days`` after their order date.

    Exact re-sends share ``(order_id, ingested_at)`` and collapse to one row.
    """
    late = orders.where(F.col("order_date").isNotNull()).select(
        "order_id",
        "order_date",
        "ingested_at",
        days_between(utc_date("ingested_at"), "order_date").alias("days_late"),
    )
    return late.where(F.col("days_late") > lateness_days).dropDuplicates(["order_id", "ingested_at"])


def daily_order_volume(orders: DataFrame) -> DataFrame:
    """Per order date: orders, units and sales amount over current orders, returns included."""
    return (
        orders.where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum(F.col("quantity").cast("bigint")).alias("total_quantity"),
            F.sum(F.col("amount").cast("bigint")).alias("total_amount"),
        )
    )
