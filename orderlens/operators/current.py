"""Current state of versioned feeds.

Orders and shipments arrive as feeds where a key can land several times: exact re-sends
(same ``ingested_at``) and later versions. The current row of a key is the one with the
greatest ``ingested_at``; rows equal in key and ``ingested_at`` are identical, so the pick
is unique in value.

The merge is a top-1-per-key window. Spark plans it with a partial ``WindowGroupLimit``
before the shuffle, so re-sends and superseded versions are dropped map-side, and only the
columns a query needs are read. Keys are order and shipment ids, which are not skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | list[str], order_col: str = "ingested_at") -> DataFrame:
    """One row per key: the row with the greatest ``order_col``; all columns unchanged."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop(
        "_version_rank"
    )


def current_orders(orders: DataFrame) -> DataFrame:
    """Orders feed merged into one current row per ``order_id``."""
    return latest_per_key(orders, "order_id")


def current_shipments(shipments: DataFrame) -> DataFrame:
    """Shipment updates merged into one current row per ``shipment_id``.

    The latest state wins even when it carries fewer dates than an earlier one.
    """
    return latest_per_key(shipments, "shipment_id")


def order_correction_log(orders: DataFrame) -> DataFrame:
    """Orders corrected after first landing, with their first and latest versions.

    A version is a distinct row; exact re-sends share ``ingested_at`` and count once, so the
    number of versions is the number of distinct ``ingested_at`` values of the order.
    """
    return (
        orders.groupBy("order_id")
        .agg(
            F.count_distinct("ingested_at").alias("versions"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
            F.min_by("quantity", "ingested_at").alias("first_quantity"),
            F.max_by("quantity", "ingested_at").alias("last_quantity"),
            F.min_by("amount", "ingested_at").alias("first_amount"),
            F.max_by("amount", "ingested_at").alias("last_amount"),
        )
        .where(F.col("versions") >= 2)
    )
