"""Questions about orders that combine them with shipments, customers, products or the calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.exprs import days_between
from orderlens.operators.holidays import public_holidays


def order_fulfilment(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Every current order with the progress of its current shipments.

    An order without shipments has zero counts and null dates; shipments of unknown orders are left out.
    """
    progress = shipments.groupBy("order_id").agg(
        F.count("*").alias("shipments"),
        F.count("shipment_date").alias("shipped"),
        F.count("delivery_date").alias("delivered"),
        F.min("shipment_date").alias("first_shipment_date"),
        F.max("delivery_date").alias("last_delivery_date"),
    )
    joined = orders.select("order_id", "customer_id", "product_id", "order_date").join(progress, "order_id", "left")
    return joined.na.fill(0, ["shipments", "shipped", "delivered"]).select(
        "*",
        days_between("first_shipment_date", "order_date").alias("days_to_ship"),
        days_between("last_delivery_date", "order_date").alias("days_to_deliver"),
    )


def sales_by_state_and_category(
    orders: DataFrame, customers: DataFrame, addresses: DataFrame, products: DataFrame
) -> DataFrame:
    """Orders, units and sales per month, customer's state and product category.

    Orders are summed per month, customer and product before any join, so a hot customer or product is a few rows. A
    customer whose rows lead to no state or to several has a null state.
    """
    code = F.trim("postal_code")
    places = addresses.select(code.alias("code"), "state").distinct()
    states = (
        customers.select("customer_id", code.alias("code"))
        .distinct()
        .join(places, "code")
        .groupBy("customer_id")
        .agg(F.min("state").alias("state"), F.max("state").alias("_last"))
        .where("state = _last")
        .drop("_last")
    )
    sums = (
        orders.where("order_date is not null")
        .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"), "customer_id", "product_id")
        .agg(F.count("*").alias("orders"), F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount"))
    )
    return (
        sums.join(states, "customer_id", "left")
        .join(products.select("product_id", "category").distinct(), "product_id", "left")
        .groupBy("year", "month", "state", "category")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("quantity").alias("total_quantity"),
            F.sum("amount").alias("total_amount"),
        )
    )


def holiday_order_uplift(
    orders: DataFrame, dates: DataFrame, start: dt.date | str, end: dt.date | str, reach_days: int = 28
) -> DataFrame:
    """Orders on each public holiday against the mean of the same weekday's working days around it."""
    per_day = orders.groupBy(F.col("order_date").alias("day")).agg(F.count("*").alias("orders"))
    days = dates.select(F.col("calendar_dt").alias("day"), "day_of_the_week_num", "working_day")
    days = days.join(per_day, "day", "left").na.fill(0, ["orders"])
    holidays = public_holidays(dates, start, end).select("calendar_dt")
    holidays = holidays.join(days.withColumnRenamed("day", "calendar_dt"), "calendar_dt").select(
        "calendar_dt", "day_of_the_week_num", F.col("orders").alias("holiday_orders")
    )
    baseline = holidays.select("calendar_dt", "day_of_the_week_num").join(days.where("working_day"), "day_of_the_week_num")
    baseline = (
        baseline.where(F.abs(F.date_diff("day", "calendar_dt")) <= reach_days)
        .groupBy("calendar_dt")
        .agg(F.count("*").alias("baseline_days"), F.avg("orders").alias("baseline_orders"))
    )
    uplift = 100 * (F.col("holiday_orders") - F.col("baseline_orders")) / F.nullif("baseline_orders", F.lit(0.0))
    return (
        holidays.join(baseline, "calendar_dt", "left")
        .na.fill(0, ["baseline_days"])
        .select("calendar_dt", "holiday_orders", "baseline_days", "baseline_orders", uplift.alias("uplift_pct"))
    )


def apply_dropped_lines(rows: DataFrame, lines: DataFrame, key: str) -> DataFrame:
    """Current ``rows``, each replaced by the newest accepted line of a dropped object with its ``key`` if there is one.

    ``lines`` are typed rows with ``object_key`` and ``line_number``, whose greatest pair is the newest. ``rows``
    may already carry lines that were applied before, so objects can be applied in any order and repeatedly.
    """
    source = ["object_key", "line_number"]
    columns = [c for c in lines.columns if c not in (key, *source)]
    if "object_key" not in rows.columns:
        rows = rows.withColumn("object_key", F.lit(None).cast("string")).withColumn(
            "line_number", F.lit(None).cast("bigint")
        )
    # Lines are few beside the rows, so they alone are reduced; the rows are joined once.
    newest = lines.groupBy(key).agg(F.max_by(F.struct(*columns, *source), F.struct(*source)).alias("line"))
    place = F.struct(F.col("line.object_key"), F.col("line.line_number"))
    # A feed row has no object and is older than all lines.
    newer = F.col("line").isNotNull() & (F.col("object_key").isNull() | (place > F.struct(*source)))
    return rows.join(newest, key, "full").select(
        key, *[F.when(newer, F.col(f"line.{c}")).otherwise(F.col(c)).alias(c) for c in (*columns, *source)]
    )


def apply_dropped_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Current orders after the accepted order lines of dropped objects."""
    return apply_dropped_lines(orders, lines, "order_id")


def apply_dropped_shipments(shipments: DataFrame, lines: DataFrame) -> DataFrame:
    """Current shipments after the accepted shipment lines of dropped objects."""
    return apply_dropped_lines(shipments, lines, "shipment_id")
