"""Report jobs: each reads the tables under ``root`` and returns a lazy DataFrame.

Every job takes ``(spark, root)`` plus optional ``ReportParams``; defaults reproduce the
published reports (holiday window 2021-10-01..2022-11-11, as-of 2022-09-05, late after 6
days, overdue after 15). Facts are merged to their current state first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import holidays, products, shipments
from orderlens.operators.current import current_orders, current_shipments
from orderlens.params import DEFAULT_PARAMS, ReportParams
from orderlens.sources.tables import Tables


def _p(params: ReportParams | None) -> ReportParams:
    return params or DEFAULT_PARAMS


# Holidays ------------------------------------------------------------------------------


def run_public_holidays(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Public holidays in the reporting window."""
    p = _p(params)
    return holidays.public_holidays(Tables(spark, root).dates, p.window_start, p.window_end)


def run_holiday_orders_by_month(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Distinct current orders on public holidays per month number, years merged."""
    p = _p(params)
    t = Tables(spark, root)
    return holidays.holiday_orders_by_month(current_orders(t.orders), t.dates, p.window_start, p.window_end)


def run_holiday_orders_by_year_month(
    spark: SparkSession, root: str, params: ReportParams | None = None
) -> DataFrame:
    """Distinct current orders on public holidays per calendar year and month."""
    p = _p(params)
    t = Tables(spark, root)
    return holidays.holiday_orders_by_year_month(
        current_orders(t.orders), t.dates, p.window_start, p.window_end
    )


def run_agg_public_holiday(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """The one-row holiday report, stamped with the run date."""
    p = _p(params)
    t = Tables(spark, root)
    return holidays.agg_public_holiday(
        current_orders(t.orders), t.dates, p.window_start, p.window_end, p.ingestion_date
    )


def run_order_day_holiday_flags(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Every order day flagged as public holiday or not."""
    t = Tables(spark, root)
    return holidays.order_day_holiday_flags(current_orders(t.orders), t.dates)


# Shipments -----------------------------------------------------------------------------


def _current_facts(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, root)
    return current_shipments(t.shipments), current_orders(t.orders)


def run_late_shipments(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Undelivered shipments with their order date and days taken to ship."""
    return shipments.late_shipments(*_current_facts(spark, root))


def run_late_shipment_count(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Distinct shipment dates with a late undelivered shipment."""
    return shipments.late_shipment_count(run_late_shipments(spark, root), _p(params).late_days)


def run_late_shipment_rows(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Late undelivered shipments, counted as shipments rather than dates."""
    return shipments.late_shipment_rows(run_late_shipments(spark, root), _p(params).late_days)


def run_undelivered_shipments(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Shipments neither shipped nor delivered, aged at the as-of date."""
    return shipments.undelivered_shipments(*_current_facts(spark, root), _p(params).as_of)


def run_undelivered_order_count(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Distinct overdue orders with an unshipped shipment."""
    return shipments.undelivered_order_count(run_undelivered_shipments(spark, root, params), _p(params).overdue_days)


def run_agg_shipments(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """The one-row shipment report, stamped with the run date."""
    p = _p(params)
    return shipments.agg_shipments(
        *_current_facts(spark, root), p.late_days, p.as_of, p.overdue_days, p.ingestion_date
    )


def run_orders_never_shipped(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Overdue current orders with no shipment row at all."""
    p = _p(params)
    t = Tables(spark, root)
    return shipments.orders_never_shipped(current_orders(t.orders), t.shipments, p.as_of, p.overdue_days)


def run_late_share_by_product(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Per product, the late share of shipped shipments."""
    return shipments.late_share_by_product(*_current_facts(spark, root), _p(params).late_days)


def run_early_share_by_product(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Per product, 100 minus the rounded late share."""
    return shipments.early_share_by_product(run_late_share_by_product(spark, root, params))


def run_shipment_punctuality_by_order_month(
    spark: SparkSession, root: str, params: ReportParams | None = None
) -> DataFrame:
    """Late share of shipped shipments per month of order date."""
    return shipments.shipment_punctuality_by_order_month(*_current_facts(spark, root), _p(params).late_days)


def run_undelivered_orders_by_as_of(
    spark: SparkSession,
    root: str,
    params: ReportParams | None = None,
    first_monday: dt.date = dt.date(2021, 1, 4),
    last_monday: dt.date = dt.date(2022, 12, 26),
) -> DataFrame:
    """Weekly backlog: the overdue undelivered-order count at every Monday of the span."""
    return shipments.undelivered_orders_by_as_of(
        *_current_facts(spark, root), first_monday, last_monday, _p(params).overdue_days
    )


# Products ------------------------------------------------------------------------------


def run_best_product(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """The catalogue product with the highest sum of ratings."""
    t = Tables(spark, root)
    return products.best_product(t.reviews, t.products)


def run_top_products_by_review_sum(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """The top-k catalogue products by sum of ratings."""
    t = Tables(spark, root)
    return products.top_products_by_review_sum(t.reviews, t.products, _p(params).top_k)


def _most_ordered_day(spark: SparkSession, root: str, by: str) -> DataFrame:
    t = Tables(spark, root)
    return products.most_ordered_day(current_orders(t.orders), t.products, by)


def run_most_ordered_day(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Per product, the day of its largest single order."""
    return _most_ordered_day(spark, root, "max_quantity")


def run_most_ordered_day_by_total_quantity(
    spark: SparkSession, root: str, params: ReportParams | None = None
) -> DataFrame:
    """Per product, the day with the largest total quantity."""
    return _most_ordered_day(spark, root, "total_quantity")


def run_most_ordered_day_by_order_count(
    spark: SparkSession, root: str, params: ReportParams | None = None
) -> DataFrame:
    """Per product, the day with the most orders."""
    return _most_ordered_day(spark, root, "order_count")


def run_review_points(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Per product, the number and the sum of its ratings."""
    return products.review_points(Tables(spark, root).reviews)


def run_star_distribution(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Per product, the share of ratings at each of one to five stars."""
    return products.star_distribution(Tables(spark, root).reviews)


def run_review_star_counts(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Per product, the count of ratings at each star level."""
    return products.review_star_counts(Tables(spark, root).reviews)


def run_product_scorecard(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """The best-product measures for every catalogue product."""
    t = Tables(spark, root)
    return products.product_scorecard(
        t.reviews,
        t.products,
        current_orders(t.orders),
        current_shipments(t.shipments),
        t.dates,
        _p(params).late_days,
    )


def run_best_performing_product(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """The one-row best-product report, stamped with the run date."""
    p = _p(params)
    t = Tables(spark, root)
    return products.best_performing_product(
        t.reviews,
        t.products,
        current_orders(t.orders),
        current_shipments(t.shipments),
        t.dates,
        p.late_days,
        p.ingestion_date,
    )
