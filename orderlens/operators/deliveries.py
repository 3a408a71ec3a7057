"""How long deliveries take, counting shipments that are still under way."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.exprs import date_lit, days_between


def delivery_time_curves(shipments: DataFrame, orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Per product, the share of shipments still undelivered after each number of days from the order (Kaplan-Meier).

    Shipments that are open at ``as_of`` count as at risk up to their age, then leave the curve. Shipments are counted
    per product and day before the curve is built, so a hot product is at most one row per day.
    """
    day = date_lit(as_of)
    orders = orders.where(F.col("order_date") <= day).select("order_id", "product_id", "order_date")
    arrived = F.coalesce(F.col("delivery_date") <= day, F.lit(False))
    followed = shipments.join(orders, "order_id").select(
        "product_id", arrived.alias("arrived"), days_between(F.when(arrived, F.col("delivery_date")).otherwise(day), "order_date").alias("days")
    )
    per_day = followed.where("days >= 0").groupBy("product_id", "days").agg(
        F.count("*").alias("n"), F.count_if("arrived").alias("delivered")
    )
    by_days = Window.partitionBy("product_id").orderBy("days")
    per_day = per_day.withColumn("at_risk", F.sum("n").over(Window.partitionBy("product_id").orderBy(F.desc("days"))))
    left = F.product(1 - F.col("delivered") / F.col("at_risk")).over(by_days)
    return per_day.withColumn("undelivered_share", left).where("delivered > 0").select(
        "product_id", "days", "at_risk", "delivered", "undelivered_share"
    )
