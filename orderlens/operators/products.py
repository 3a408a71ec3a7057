"""Product measures and the best-performing-product report.

Reviews are the largest table and one product may hold a large share of them, so every
review measure is one map-side-combined aggregation per product (``review_summary``);
nothing partitions raw review rows by product. Per-product day rankings first aggregate
orders to one row per (product, day), so a ranking window sees at most one row per
calendar day of a product, never its raw orders.

Ties: the best product is the lowest ``product_id`` among the highest review sums; the
most-ordered day is the earliest among the top days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.exprs import checked_int, complement_pct, date_lit, is_late_undelivered, pct_half_up
from orderlens.operators.holidays import flag_public_holiday

STAR_SHARE_COLUMNS = (
    "pct_one_star_review",
    "pct_two_star_review",
    "pct_three_star_review",
    "pct_four_star_review",
    "pct_five_star_review",
)

DAY_MEASURES = {
    # ranking measure -> (aggregate over a product's current orders of one day, output name)
    "max_quantity": (lambda: F.max("quantity"), "max_quantity"),
    "total_quantity": (lambda: F.sum("quantity"), "total_quantity"),
    "order_count": (lambda: F.count("order_id"), "orders"),
}


def review_summary(reviews: DataFrame) -> DataFrame:
    """One pass over reviews: per product, counts of each rating and the rating sum.

    ``rows`` counts all review rows, ``tt_review_points`` the non-null ratings (the
    report's "points" figure is a count), ``review_points_sum`` their sum (null when
    there are none); ``stars_k`` counts ratings equal to k, ``other_ratings`` non-null
    ratings outside 1..5 and ``null_ratings`` missing ones. Identical rows are separate
    reviews and each counts.
    """
    r = F.col("review")
    stars = [F.count_if(r == k).alias(f"stars_{k}") for k in range(1, 6)]
    return reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("review").alias("tt_review_points"),
        F.sum("review").alias("review_points_sum"),
        *stars,
        F.count_if(r.isNotNull() & ~r.between(1, 5)).alias("other_ratings"),
        F.count_if(r.isNull()).alias("null_ratings"),
    )


def with_star_shares(summary: DataFrame) -> DataFrame:
    """Add the five rating shares: 100 * stars_k / non-null ratings, to two decimals."""
    return summary.select(
        "*",
        *[
            pct_half_up(f"stars_{k}", "tt_review_points").alias(name)
            for k, name in enumerate(STAR_SHARE_COLUMNS, start=1)
        ],
    )


def review_points(reviews: DataFrame) -> DataFrame:
    """Per product in the reviews: the number of ratings (the report's points) and their sum."""
    return review_summary(reviews).select("product_id", "tt_review_points", "review_points_sum")


def star_distribution(reviews: DataFrame) -> DataFrame:
    """Per product: non-null ratings and the share of them at each of one to five stars."""
    return with_star_shares(review_summary(reviews)).select(
        "product_id", F.col("tt_review_points").alias("total"), *STAR_SHARE_COLUMNS
    )


def review_star_counts(reviews: DataFrame) -> DataFrame:
    """Per product: ratings at each star, other non-null values and missing ratings."""
    return review_summary(reviews).select(
        "product_id", *[f"stars_{k}" for k in range(1, 6)], "other_ratings", "null_ratings"
    )


def _ranked_catalogue(summary: DataFrame, products: DataFrame) -> DataFrame:
    """Catalogue products with at least one non-null rating, with their names."""
    return summary.where(F.col("review_points_sum").isNotNull()).join(
        products.select("product_id", "product_name"), "product_id"
    )


def _by_review_sum() -> list[Column]:
    return [F.col("review_points_sum").desc(), F.col("product_id").asc()]


def top_products_by_review_sum(reviews: DataFrame, products: DataFrame, k: int) -> DataFrame:
    """The ``k`` catalogue products with the highest review sums, ranked 1..k.

    The global top-k runs as a partial top-k per partition plus a final merge; the rank
    window then only sees those ``k`` rows.
    """
    top = _ranked_catalogue(review_summary(reviews), products).orderBy(*_by_review_sum()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*_by_review_sum())).alias("rank"),
        "product_id",
        "product_name",
        "review_points_sum",
    )


def best_product(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """The catalogue product with the highest sum of ratings (no row if none is rated)."""
    return (
        _ranked_catalogue(review_summary(reviews), products)
        .orderBy(*_by_review_sum())
        .limit(1)
        .select("product_id", "product_name", "review_points_sum")
    )


def most_ordered_day(
    orders: DataFrame, products: DataFrame | None, by: str = "max_quantity", keep_undated: bool = False
) -> DataFrame:
    """Per product, the order day ranking first by ``by``; ties go to the earliest day.

    ``by`` is ``max_quantity`` (largest single order), ``total_quantity`` or
    ``order_count``. ``orders`` is the current state; products missing from ``products``
    (when given) are left out. Orders without a date are left out too, unless
    ``keep_undated``: then they rank after every dated day, so a product whose orders are
    all undated keeps a row with a null day.
    """
    make_agg, out_name = DAY_MEASURES[by]
    dated = F.col("order_date").isNotNull()
    per_day = (orders if keep_undated else orders.where(dated)).groupBy("product_id", "order_date").agg(
        make_agg().alias(out_name)
    )
    if products is not None:
        per_day = per_day.join(products.select("product_id"), "product_id", "left_semi")
    w = Window.partitionBy("product_id").orderBy(
        dated.desc(), F.col(out_name).desc(), F.col("order_date").asc()
    )
    return (
        per_day.withColumn("_day_rank", F.row_number().over(w))
        .where("_day_rank = 1")
        .select("product_id", F.col("order_date").alias("most_ordered_day"), out_name)
    )


def product_order_measures(orders: DataFrame, shipments: DataFrame, late_days: int) -> DataFrame:
    """Per product, in one pass over orders: its peak day and its shipping punctuality.

    Current orders are left-joined to current shipments once and aggregated to one row
    per (product, day): the largest single order (repeating an order once per shipment
    does not change a maximum) and the shipment counts. One window per product over those
    day rows then both picks the peak day (dated days first, largest order, earliest day)
    and totals the shipment counts; it sees at most one row per calendar day of a product.

    Columns: product_id, most_ordered_day (null if the product's orders are all undated),
    joined_rows (shipments joined to its orders), shipped_rows, late_rows,
    pct_late_shipments and pct_early_shipments (null without shipped rows).
    """
    joined = orders.select("order_id", "order_date", "product_id", "quantity").join(
        shipments.select("order_id", "shipment_id", "shipment_date", "delivery_date"), "order_id", "left"
    )
    per_day = joined.groupBy("product_id", "order_date").agg(
        F.max("quantity").alias("max_quantity"),
        F.count("shipment_id").alias("joined_rows"),
        F.count("shipment_date").alias("shipped_rows"),
        F.count_if(is_late_undelivered(late_days)).alias("late_rows"),
    )
    dated = F.col("order_date").isNotNull()
    rank = Window.partitionBy("product_id").orderBy(dated.desc(), F.col("max_quantity").desc(), F.col("order_date").asc())
    whole = Window.partitionBy("product_id")
    totals = per_day.select(
        "product_id",
        F.when(dated, F.col("order_date")).alias("most_ordered_day"),
        F.row_number().over(rank).alias("_day_rank"),
        *[F.sum(c).over(whole).alias(c) for c in ("joined_rows", "shipped_rows", "late_rows")],
    ).where("_day_rank = 1")
    late = F.when(F.col("joined_rows") > 0, pct_half_up("late_rows", "shipped_rows"))
    return totals.select(
        "product_id", "most_ordered_day", "joined_rows", "shipped_rows", "late_rows", late.alias("pct_late_shipments")
    ).withColumn("pct_early_shipments", complement_pct("pct_late_shipments"))


def product_scorecard(
    reviews: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    shipments: DataFrame,
    dates: DataFrame,
    late_days: int,
) -> DataFrame:
    """The best-product report's measures for every catalogue product with a review row or
    a current order; a measure with no basis is null.

    Reviews are aggregated once and orders are merged and joined to shipments once
    (``product_order_measures``).
    """
    summary = with_star_shares(review_summary(reviews)).select(
        "product_id", "review_points_sum", "tt_review_points", *STAR_SHARE_COLUMNS
    )
    measures = product_order_measures(orders, shipments, late_days).select(
        "product_id", "most_ordered_day", "pct_late_shipments", "pct_early_shipments", F.lit(True).alias("_ordered")
    )
    card = (
        products.select("product_id", "product_name")
        .join(summary, "product_id", "left")
        .join(measures, "product_id", "left")
        .where(F.col("tt_review_points").isNotNull() | F.col("_ordered").isNotNull())
    )
    card = flag_public_holiday(card, dates, "most_ordered_day")
    return card.select(
        "product_id",
        "product_name",
        "review_points_sum",
        "tt_review_points",
        *STAR_SHARE_COLUMNS,
        "most_ordered_day",
        "is_public_holiday",
        "pct_late_shipments",
        "pct_early_shipments",
    )


REPORT_COLUMNS = (
    "ingestion_date",
    "product_name",
    "most_ordered_day",
    "is_public_holiday",
    "tt_review_points",
    *STAR_SHARE_COLUMNS,
    "pct_early_shipments",
    "pct_late_shipments",
)


def best_performing_product(
    reviews: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    shipments: DataFrame,
    dates: DataFrame,
    late_days: int,
    ingestion_date: dt.date | None = None,
) -> DataFrame:
    """The one-row report on the best-reviewed product (no row when nothing is rated).

    The report is the scorecard row of the product with the highest review sum, so every
    measure is computed for the winner chosen from the data, and reviews are aggregated
    once for both the ranking and the review measures. The per-product measures are small
    pre-aggregated tables; the final pick is a global top-1.
    """
    card = product_scorecard(reviews, products, orders, shipments, dates, late_days)
    winner = card.where(F.col("review_points_sum").isNotNull()).orderBy(*_by_review_sum()).limit(1)
    stamp = date_lit(ingestion_date) if ingestion_date is not None else F.current_date()
    return winner.select(
        stamp.alias("ingestion_date"),
        "product_name",
        "most_ordered_day",
        "is_public_holiday",
        checked_int("tt_review_points", "tt_review_points").alias("tt_review_points"),
        *STAR_SHARE_COLUMNS,
        "pct_early_shipments",
        "pct_late_shipments",
    )
