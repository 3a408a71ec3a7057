"""Shipping punctuality: late shipments, undelivered orders and their shares.

Inputs are the current states of the shipment and order feeds. The only fact-to-fact join
is shipments to orders on ``order_id``; both sides are projected to the few columns needed
before it, and it runs as a sort-merge join on a key that is not skewed (an order has at
most a handful of shipments). Product-level aggregates pre-aggregate map-side, which keeps
a hot product from landing in one task.

A shipment is late when it has no delivery date and left ``late_days`` or more after its
order; a delivered shipment is never late, however slowly it shipped. A shipment is
undelivered when it has neither a shipment nor a delivery date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.exprs import (
    checked_int,
    complement_pct,
    date_lit,
    days_between,
    is_late_undelivered,
    pct_half_up,
)


def _with_order(shipments: DataFrame, orders: DataFrame, order_cols=("order_date",)) -> DataFrame:
    return shipments.join(orders.select("order_id", *order_cols), "order_id")


def late_shipments(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Every undelivered shipment with its order date and days taken to ship, late or not."""
    undelivered = shipments.where(F.col("delivery_date").isNull()).select("order_id", "shipment_date")
    return _with_order(undelivered, orders).select(
        "shipment_date",
        "order_date",
        days_between("shipment_date", "order_date").alias("days_passed"),
    )


def late_shipment_count(late: DataFrame, late_days: int) -> DataFrame:
    """Distinct shipment dates among ``late_shipments`` rows at least ``late_days`` old."""
    return late.where(F.col("days_passed") >= late_days).agg(
        F.count_distinct("shipment_date").alias("late_shipments")
    )


def late_shipment_rows(late: DataFrame, late_days: int) -> DataFrame:
    """Number of ``late_shipments`` rows at least ``late_days`` old, counting shipments."""
    return late.where(F.col("days_passed") >= late_days).agg(F.count(F.lit(1)).alias("late_shipment_rows"))


def undelivered_shipments(shipments: DataFrame, orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Shipments neither shipped nor delivered, with their order's age at ``as_of``."""
    unshipped = shipments.where(
        F.col("shipment_date").isNull() & F.col("delivery_date").isNull()
    ).select("order_id")
    return _with_order(unshipped, orders).select(
        "order_id",
        "order_date",
        days_between(date_lit(as_of), "order_date").alias("days_passed"),
    )


def undelivered_order_count(undelivered: DataFrame, overdue_days: int) -> DataFrame:
    """Distinct orders among ``undelivered_shipments`` rows at least ``overdue_days`` old."""
    return undelivered.where(F.col("days_passed") >= overdue_days).agg(
        F.count_distinct("order_id").alias("undelivered_orders")
    )


def agg_shipments(
    shipments: DataFrame,
    orders: DataFrame,
    late_days: int,
    as_of: dt.date,
    overdue_days: int,
    ingestion_date: dt.date | None = None,
) -> DataFrame:
    """The shipment report: late shipment dates and overdue undelivered orders.

    One join of undelivered shipments to orders feeds both counts; a global aggregate
    always returns exactly one row, with zeros on empty input.
    """
    joined = _with_order(
        shipments.where(F.col("delivery_date").isNull()).select("order_id", "shipment_date"), orders
    )
    late = days_between("shipment_date", "order_date") >= late_days
    overdue = F.col("shipment_date").isNull() & (
        days_between(date_lit(as_of), "order_date") >= overdue_days
    )
    stamp: Column = date_lit(ingestion_date) if ingestion_date is not None else F.current_date()
    return joined.agg(
        F.count_distinct(F.when(late, F.col("shipment_date"))).alias("late"),
        F.count_distinct(F.when(overdue, F.col("order_id"))).alias("overdue"),
    ).select(
        stamp.alias("ingestion_date"),
        checked_int("late", "tt_late_shipments").alias("tt_late_shipments"),
        checked_int("overdue", "tt_undelivered_items").alias("tt_undelivered_items"),
    )


def shipment_report(
    late: DataFrame, undelivered: DataFrame, late_days: int, overdue_days: int, ingestion_date: dt.date | None = None
) -> DataFrame:
    """``agg_shipments`` from written ``late_shipments`` and ``undelivered_shipments`` rows, without joining them again."""
    stamp: Column = date_lit(ingestion_date) if ingestion_date is not None else F.current_date()
    return (
        late_shipment_count(late, late_days)
        .unionByName(undelivered_order_count(undelivered, overdue_days), allowMissingColumns=True)
        .agg(F.max("late_shipments").alias("late"), F.max("undelivered_orders").alias("overdue"))
        .select(
            stamp.alias("ingestion_date"),
            checked_int("late", "tt_late_shipments").alias("tt_late_shipments"),
            checked_int("overdue", "tt_undelivered_items").alias("tt_undelivered_items"),
        )
    )


def orders_never_shipped(
    orders: DataFrame, shipment_feed: DataFrame, as_of: dt.date, overdue_days: int
) -> DataFrame:
    """Overdue orders with no shipment row of any version: what the undelivered count misses."""
    aged = orders.where(F.col("order_date").isNotNull()).select(
        "order_id",
        "order_date",
        days_between(date_lit(as_of), "order_date").alias("days_passed"),
    )
    return aged.where(F.col("days_passed") >= overdue_days).join(
        shipment_feed.select("order_id"), "order_id", "left_anti"
    )


def _punctuality(joined: DataFrame, keys: list[Column | str], late_days: int) -> DataFrame:
    return (
        joined.groupBy(*keys)
        .agg(
            F.count("shipment_date").alias("shipped_rows"),
            F.count_if(is_late_undelivered(late_days)).alias("late_rows"),
        )
        .withColumn("pct_late_shipments", pct_half_up("late_rows", "shipped_rows"))
    )


def late_share_by_product(shipments: DataFrame, orders: DataFrame, late_days: int) -> DataFrame:
    """Per product of the order: late undelivered rows over rows with a shipment date, in %."""
    joined = _with_order(
        shipments.select("order_id", "shipment_date", "delivery_date"),
        orders,
        ("order_date", "product_id"),
    )
    return _punctuality(joined, ["product_id"], late_days)


def early_share_by_product(late_share: DataFrame) -> DataFrame:
    """100 minus the rounded late share, not rounded again; 'early' only means not late."""
    return late_share.select("product_id", complement_pct("pct_late_shipments").alias("pct_early_shipments"))


def shipment_punctuality_by_order_month(
    shipments: DataFrame, orders: DataFrame, late_days: int
) -> DataFrame:
    """Late share of shipped rows per calendar year and month of the order date."""
    joined = _with_order(
        shipments.select("order_id", "shipment_date", "delivery_date"), orders
    ).where(F.col("order_date").isNotNull())
    return _punctuality(
        joined,
        [F.year("order_date").alias("year"), F.month("order_date").alias("month")],
        late_days,
    )


def undelivered_orders_by_as_of(
    shipments: DataFrame,
    orders: DataFrame,
    first_monday: dt.date,
    last_monday: dt.date,
    overdue_days: int,
) -> DataFrame:
    """The overdue undelivered-order count evaluated at every Monday of a span.

    An order is counted at ``as_of`` when ``as_of - order_date >= overdue_days``, so it
    enters the backlog at the first Monday on or after ``order_date + overdue_days`` and
    stays. Each order is therefore assigned that entry Monday once, orders are counted per
    entry Monday, and a running sum over the Mondays gives the series. No order is paired
    with more than one Monday; the running sum only sees one row per Monday of the span,
    a size set by the parameters rather than the data.
    """
    unshipped_orders = (
        shipments.where(F.col("shipment_date").isNull() & F.col("delivery_date").isNull())
        .select("order_id")
        .join(orders.select("order_id", "order_date"), "order_id")
        .where(F.col("order_date").isNotNull())
        .dropDuplicates(["order_id"])
    )
    eligible = F.date_add("order_date", overdue_days)
    # Monday on or after the eligible day; weekday() is 0 for Monday.
    entry = F.date_add(eligible, F.pmod(F.lit(7) - F.weekday(eligible), F.lit(7)))
    entry = F.greatest(entry, date_lit(first_monday))
    per_entry = (
        unshipped_orders.select(entry.alias("as_of"))
        .where(F.col("as_of") <= date_lit(last_monday))
        .groupBy("as_of")
        .agg(F.count(F.lit(1)).alias("entered"))
    )
    mondays = per_entry.sparkSession.range(1).select(
        F.explode(
            F.sequence(date_lit(first_monday), date_lit(last_monday), F.expr("INTERVAL 7 DAYS"))
        ).alias("as_of")
    )
    running = Window.orderBy("as_of").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        mondays.join(per_entry, "as_of", "left")
        .select(
            "as_of",
            F.sum(F.coalesce(F.col("entered"), F.lit(0))).over(running).cast("bigint").alias("undelivered_orders"),
        )
    )
