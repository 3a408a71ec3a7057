"""Orders placed on public holidays.

A public holiday is a calendar weekday (``day_of_the_week_num`` 1-5) whose ``working_day``
is false; weekend days never count, even when not working days. The calendar has one row
per day over a fixed span, so its size is bounded independently of the data and it is
broadcast to the order side of every join here.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.exprs import checked_int, date_lit

MONTH_COLUMNS = (
    "tt_order_hol_jan",
    "tt_order_hol_feb",
    "tt_order_hol_mar",
    "tt_order_hol_apr",
    "tt_order_hol_may",
    "tt_order_hol_jun",
    "tt_order_hol_jul",
    "tt_order_hol_aug",
    "tt_order_hol_sep",
    "tt_order_hol_oct",
    "tt_order_hol_nov",
    "tt_order_hol_dec",
)


def public_holidays(
    dates: DataFrame, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Calendar days that are public holidays, optionally inside an inclusive window."""
    cond = F.col("day_of_the_week_num").between(1, 5) & (F.col("working_day") == F.lit(False))
    if start is not None:
        cond = cond & (F.col("calendar_dt") >= date_lit(start))
    if end is not None:
        cond = cond & (F.col("calendar_dt") <= date_lit(end))
    return dates.where(cond).select("calendar_dt", "month_of_the_year_num", "day_of_the_week_num")


def _holiday_orders(orders: DataFrame, dates: DataFrame, start, end) -> DataFrame:
    holidays = public_holidays(dates, start, end).select(
        F.col("calendar_dt").alias("order_date"),
        F.year("calendar_dt").alias("year"),
        F.col("month_of_the_year_num").alias("month"),
    )
    return orders.select("order_id", "order_date").join(F.broadcast(holidays), "order_date")


def holiday_orders_by_month(
    orders: DataFrame, dates: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Distinct holiday orders per month number, years merged; empty months are absent.

    ``orders`` is the current state of the orders feed.
    """
    return (
        _holiday_orders(orders, dates, start, end)
        .groupBy("month")
        .agg(F.count_distinct("order_id").alias("orders"))
    )


def holiday_orders_by_year_month(
    orders: DataFrame, dates: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Distinct holiday orders per calendar year and month of the holiday."""
    return (
        _holiday_orders(orders, dates, start, end)
        .groupBy("year", "month")
        .agg(F.count_distinct("order_id").alias("orders"))
        .select(F.col("year").cast("int").alias("year"), "month", "orders")
    )


def monthly_counts_to_report(by_month: DataFrame, ingestion_date: Column | None = None) -> DataFrame:
    """Turn (month, orders) rows into the one-row, twelve-column holiday report.

    A global aggregate always yields exactly one row, so missing months and empty input
    become zeros rather than nulls or a missing row.
    """
    stamp = ingestion_date if ingestion_date is not None else F.current_date()
    sums = [
        F.coalesce(F.sum(F.when(F.col("month") == m, F.col("orders"))), F.lit(0)).alias(name)
        for m, name in enumerate(MONTH_COLUMNS, start=1)
    ]
    return by_month.agg(*sums).select(
        stamp.alias("ingestion_date"), *[checked_int(name, name).alias(name) for name in MONTH_COLUMNS]
    )


def agg_public_holiday(
    orders: DataFrame,
    dates: DataFrame,
    start: dt.date,
    end: dt.date,
    ingestion_date: dt.date | None = None,
) -> DataFrame:
    """The holiday report: holiday orders for each of the twelve month numbers."""
    stamp = date_lit(ingestion_date) if ingestion_date is not None else None
    return monthly_counts_to_report(holiday_orders_by_month(orders, dates, start, end), stamp)


def order_day_holiday_flags(orders: DataFrame, dates: DataFrame) -> DataFrame:
    """Every day with orders, flagged as public holiday or not (no date window).

    A day missing from the calendar is not a holiday.
    """
    holidays = (
        public_holidays(dates)
        .select(F.col("calendar_dt").alias("order_date"), F.lit(True).alias("_holiday"))
        .dropDuplicates(["order_date"])
    )
    per_day = (
        orders.where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(F.count_distinct("order_id").alias("orders"))
    )
    return per_day.join(F.broadcast(holidays), "order_date", "left").select(
        "order_date",
        F.coalesce(F.col("_holiday"), F.lit(False)).alias("is_public_holiday"),
        "orders",
    )


def flag_public_holiday(days: DataFrame, dates: DataFrame, day_col: str) -> DataFrame:
    """Add ``is_public_holiday`` for ``day_col``: null if the day is null, else whether the
    calendar holds it as a public holiday."""
    holidays = (
        public_holidays(dates)
        .select(F.col("calendar_dt").alias("_holiday_dt"), F.lit(True).alias("_holiday"))
        .dropDuplicates(["_holiday_dt"])
    )
    return (
        days.join(F.broadcast(holidays), F.col(day_col) == F.col("_holiday_dt"), "left")
        .withColumn(
            "is_public_holiday",
            F.when(F.col(day_col).isNotNull(), F.coalesce(F.col("_holiday"), F.lit(False))),
        )
        .drop("_holiday_dt", "_holiday")
    )

