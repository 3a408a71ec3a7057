"""Approximate measures that stay cheap at any scale.

* Distinct customers per month use HyperLogLog++ (``approx_count_distinct``): a fixed-size
  sketch per group, merged across partitions, instead of shuffling every customer id.
* Ship-lag quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``).
* Heavy-hitter products take two passes. ``freqItems`` (the Karp-Schenker-Papadimitriou
  frequent-items summary) keeps at most ``1 / support`` counters per partition and returns
  a superset of the products above ``support``; that candidate list therefore has a proven
  size bound and is broadcast. One more pass counts the candidates exactly, together with
  the table total, so the reported shares are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.exprs import days_between


def approx_distinct_customers_by_month(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null customers per (year, month) of current order dates."""
    return (
        orders.where(F.col("order_date").isNotNull())
        .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate"))
    )


def approx_ship_lag_quantiles(
    shipments: DataFrame, orders: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Per (year, month) of order date: exact shipped count and p50/p90/p99 of days to ship."""
    lags = (
        shipments.where(F.col("shipment_date").isNotNull())
        .select("order_id", "shipment_date")
        .join(
            orders.where(F.col("order_date").isNotNull()).select("order_id", "order_date"),
            "order_id",
        )
        .select(
            F.year("order_date").alias("year"),
            F.month("order_date").alias("month"),
            days_between("shipment_date", "order_date").alias("lag"),
        )
    )
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return (
        lags.groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("shipped_rows"), q.alias("_q"))
        .select(
            "year",
            "month",
            "shipped_rows",
            F.col("_q")[0].cast("int").alias("lag_p50"),
            F.col("_q")[1].cast("int").alias("lag_p90"),
            F.col("_q")[2].cast("int").alias("lag_p99"),
        )
    )


def heavy_hitter_products(
    reviews: DataFrame, min_share: float = 0.01, support: float = 0.009
) -> DataFrame:
    """Products holding at least ``min_share`` of all review rows, with their shares.

    ``support`` must be below ``min_share`` so every qualifying product is a candidate.
    """
    candidates = reviews.stat.freqItems(["product_id"], support).select(
        F.explode("product_id_freqItems").alias("candidate")
    ).distinct()
    tagged = reviews.select("product_id").join(
        F.broadcast(candidates), F.col("product_id") == F.col("candidate"), "left"
    )
    # One row per candidate plus one for all other rows: a handful of rows in total.
    counts = tagged.groupBy("candidate").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return (
        counts.select("candidate", (F.col("n") / total).alias("share"))
        .where(F.col("candidate").isNotNull() & (F.col("share") >= min_share))
        .select(F.col("candidate").alias("product_id"), F.col("share").alias("share_estimate"))
    )
