"""Jobs that look ahead: order forecasts, lasting changes in demand and the risk of late shipments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.exprs import utc_date
from orderlens.operators import demand, shipment_risk
from orderlens.operators.current import current_orders, current_shipments
from orderlens.params import DEFAULT_PARAMS, ReportParams
from orderlens.session import new_work_dir
from orderlens.sources.tables import Tables


def run_daily_order_volume_forecast(
    spark: SparkSession, root: str, params: ReportParams | None = None, first_day: dt.date | None = None, days: int = 28
) -> DataFrame:
    """Expected orders and units per product and day, by default for the four weeks after the last order."""
    t = Tables(spark, root)
    if first_day is None:
        # An order dated after it landed is a typing error.
        last = t.orders.where(F.col("order_date") <= utc_date("ingested_at")).agg(F.max("order_date")).first()[0]
        first_day = (last or (params or DEFAULT_PARAMS).as_of) + dt.timedelta(days=1)
    return demand.order_forecast(current_orders(t.orders), t.dates, first_day, days)


def run_order_volume_changes(
    spark: SparkSession,
    root: str,
    params: ReportParams | None = None,
    start: dt.date = dt.date(2021, 1, 4),
    end: dt.date = dt.date(2022, 12, 25),
    min_weeks: int = 4,
    strictness: int = 8,
) -> DataFrame:
    """Stretches of weeks with steady order numbers per product, from Monday ``start`` to Sunday ``end``."""
    weeks, rest = divmod((end - start).days + 1, 7)
    if start.weekday() or rest:
        raise ValueError(f"{start} to {end} are not whole weeks from a Monday")
    return demand.volume_changes(current_orders(Tables(spark, root).orders), start, weeks, min_weeks, strictness)


def run_late_shipment_risk_model(
    spark: SparkSession, root: str, params: ReportParams | None = None, promised_days: int = 10, held_out_days: int = 90
) -> DataFrame:
    """Each shipment's risk of arriving over ``promised_days`` after its order, learned from those before the last ``held_out_days``."""
    t, as_of = Tables(spark, root), (params or DEFAULT_PARAMS).as_of
    path = new_work_dir(spark, "shipment-risk")
    shipment_risk.shipments_to_judge(
        current_shipments(t.shipments), current_orders(t.orders), t.products, t.customers, t.dates, promised_days
    ).write.parquet(path)
    return shipment_risk.late_shipment_risk(spark.read.parquet(path), as_of - dt.timedelta(days=held_out_days), as_of)
