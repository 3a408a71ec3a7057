"""Streaming versions of the feed merges and counters.

Each job streams a table under ``root`` to completion through an ``UpdateLog``, in a fresh folder under the shared checkpoint
folder (or the given ``work_dir``, to resume an earlier run), and returns the final table.

What a log merges is either the latest row by ``ingested_at`` or a sum of counts, so the final result is the same for any
arrival order and batch split, and no state is kept between micro-batches.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.exprs import utc_hour_start
from orderlens.operators.current import current_orders, current_shipments
from orderlens.operators.holidays import holiday_orders_by_month
from orderlens.params import DEFAULT_PARAMS, ReportParams
from orderlens.session import new_work_dir
from orderlens.sources.tables import read_table
from orderlens.streaming.update_log import UpdateLog, run_until_caught_up, table_stream


def summed(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One row per ``keys`` with the sums of all other columns."""
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in rows.columns if c not in keys])


def order_landings(orders: DataFrame) -> DataFrame:
    """Each order row as a count of one for its order and its UTC hour of landing."""
    return orders.select(utc_hour_start("ingested_at").alias("window_start"), "order_id", F.lit(1).cast("bigint").alias("rows"))


def star_counts(reviews: DataFrame) -> DataFrame:
    """Each review as counts of one or zero: ratings at each star, other values and nulls."""
    r = F.col("review")
    kinds = {f"stars_{k}": r == k for k in range(1, 6)}
    kinds |= {"other_ratings": ~r.between(1, 5), "null_ratings": r.isNull()}
    return reviews.select("product_id", *[F.when(kind, 1).otherwise(0).cast("bigint").alias(name) for name, kind in kinds.items()])


merge_order_landings = partial(summed, keys=("window_start", "order_id"))
merge_star_counts = partial(summed, keys=("product_id",))


def _keep_current(stream: DataFrame, merge, work_dir: str | None, purpose: str) -> DataFrame:
    """Stream what is available into a log and return its merged rows."""
    spark = stream.sparkSession
    work = work_dir or new_work_dir(spark, purpose)
    log = UpdateLog(f"{work}/log", merge)
    run_until_caught_up(stream, log, f"{work}/checkpoint")
    return log.current(spark, stream.schema)


def run_stream_order_upserts(
    spark: SparkSession, root: str, params: ReportParams | None = None, work_dir: str | None = None
) -> DataFrame:
    """Stream the orders feed into one current row per order."""
    return _keep_current(table_stream(spark, root, "customer_orders"), current_orders, work_dir, "stream-order-upserts")


def run_stream_shipment_upserts(
    spark: SparkSession, root: str, params: ReportParams | None = None, work_dir: str | None = None
) -> DataFrame:
    """Stream shipment updates into one current row per shipment."""
    stream = table_stream(spark, root, "shipment_deliveries")
    return _keep_current(stream, current_shipments, work_dir, "stream-shipment-upserts")


def run_stream_holiday_orders_by_month(
    spark: SparkSession, root: str, params: ReportParams | None = None, work_dir: str | None = None
) -> DataFrame:
    """Keep holiday orders per month current as the orders feed streams in.

    The log holds the latest date of each order, so a correction moves the order to its new month.
    """
    p = params or DEFAULT_PARAMS
    stream = table_stream(spark, root, "customer_orders").select("order_id", "order_date", "ingested_at")
    orders = _keep_current(stream, current_orders, work_dir, "stream-holiday-orders")
    return holiday_orders_by_month(orders, read_table(spark, root, "dim_dates"), p.window_start, p.window_end)


def run_stream_order_arrivals_by_hour(
    spark: SparkSession, root: str, params: ReportParams | None = None, work_dir: str | None = None
) -> DataFrame:
    """Order rows and distinct orders landed per UTC hour, as the feed streams in."""
    stream = order_landings(table_stream(spark, root, "customer_orders"))
    per_order_hour = _keep_current(stream, merge_order_landings, work_dir, "stream-order-arrivals")
    return per_order_hour.groupBy("window_start").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("distinct_orders")
    )


def run_stream_review_star_counts(
    spark: SparkSession, root: str, params: ReportParams | None = None, work_dir: str | None = None
) -> DataFrame:
    """Per-product star counts kept current as reviews stream in."""
    stream = star_counts(table_stream(spark, root, "product_reviews"))
    return _keep_current(stream, merge_star_counts, work_dir, "stream-review-stars")
