"""What each of many report runs reported, from one pass over the facts.

A run sees the fact rows that had landed when it started. With the runs in order of their start, a version of an order or
shipment is current for a span of consecutive runs: from the first that sees it (``seen_from``) to the last before the next
version (``seen_until``, exclusive). Facts are aggregated by span first; only the few aggregated rows are then repeated for
each ``run`` of their span. So the facts are read once, however many runs there are.

``starts`` are the runs' start times in ascending order, as microseconds since 1970. There is about one run a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.exprs import checked_int, complement_pct, date_lit, days_between, is_late_undelivered, pct_half_up
from orderlens.operators.holidays import MONTH_COLUMNS, flag_public_holiday, public_holidays
from orderlens.operators.products import STAR_SHARE_COLUMNS, with_star_shares
from orderlens.params import ReportParams

SPAN = ("seen_from", "seen_until")


def published_runs(runs: DataFrame) -> DataFrame:
    """The last published run of each ``ingestion_date``; failed runs count for nothing."""
    return runs.where("published").groupBy("ingestion_date").agg(
        F.max("run_id").alias("run_id"), F.max_by("started_at", "run_id").alias("started_at")
    )


def runs_before(time: str, starts: list[int]) -> Column:
    """How many runs started before ``time``, which is the number of the first run to see a row landed then."""
    return F.size(F.filter(F.lit(starts), lambda start: start < F.unix_micros(time)))


def _seen(facts: DataFrame, starts: list[int]) -> DataFrame:
    landed = F.col("ingested_at") <= F.timestamp_micros(F.lit(starts[-1]))
    return facts.where(landed).withColumn("seen_from", runs_before("ingested_at", starts))


def version_spans(feed: DataFrame, key: str, starts: list[int]) -> DataFrame:
    """The versions of each ``key`` that were current for some run, with their spans of runs."""
    landing = Window.partitionBy(key).orderBy("ingested_at")
    until = F.lead("seen_from", 1, len(starts)).over(landing)
    return _seen(feed, starts).withColumn("seen_until", until).where("seen_from < seen_until").drop("ingested_at")


def _per_run(spans: DataFrame) -> DataFrame:
    return spans.withColumn("run", F.explode(F.sequence("seen_from", F.col("seen_until") - 1))).drop(*SPAN)


def _with_orders(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Shipments with their order, for the runs to which both versions were current."""
    ours = orders.select("order_id", "order_date", "product_id", *[F.col(c).alias(f"order_{c}") for c in SPAN])
    return (
        shipments.join(ours, "order_id")
        .withColumn("seen_from", F.greatest("seen_from", "order_seen_from"))
        .withColumn("seen_until", F.least("seen_until", "order_seen_until"))
        .where("seen_from < seen_until")
    )


def best_products(reviews: DataFrame, products: DataFrame, starts: list[int]) -> DataFrame:
    """Per run, the catalogue product with the highest sum of ratings by then, and its review figures."""
    r = F.col("review")
    landed = _seen(reviews, starts).groupBy("product_id", "seen_from").agg(
        F.count("review").alias("tt_review_points"),
        F.coalesce(F.sum("review"), F.lit(0)).alias("review_points_sum"),
        *[F.count_if(r == k).alias(f"stars_{k}") for k in range(1, 6)],
    )
    figures = [c for c in landed.columns if c not in ("product_id", "seen_from")]
    # One row per product and run that saw new reviews of it, so a product's window holds no more rows than there are runs.
    landing = Window.partitionBy("product_id").orderBy("seen_from")
    totals = landed.select(
        "product_id",
        "seen_from",
        F.lead("seen_from", 1, len(starts)).over(landing).alias("seen_until"),
        *[F.sum(c).over(landing.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in figures],
    )
    rated = _per_run(totals.where("tt_review_points > 0").join(products.select("product_id", "product_name"), "product_id"))
    highest = F.struct("review_points_sum", -F.col("product_id"))
    best = rated.groupBy("run").agg(F.max_by(F.struct(*rated.columns), highest).alias("best")).select("best.*")
    return with_star_shares(best)


def holiday_counts(orders: DataFrame, dates: DataFrame, p: ReportParams) -> DataFrame:
    """Per run, the holiday orders of each month number."""
    holidays = public_holidays(dates, p.window_start, p.window_end).select(
        F.col("calendar_dt").alias("order_date"), F.col("month_of_the_year_num").alias("month")
    )
    spans = orders.join(F.broadcast(holidays), "order_date").groupBy("month", *SPAN).agg(F.count("order_id").alias("orders"))
    months = [F.sum(F.when(F.col("month") == m, F.col("orders"))).alias(c) for m, c in enumerate(MONTH_COLUMNS, start=1)]
    return _per_run(spans).groupBy("run").agg(*months)


def shipment_counts(shipments: DataFrame, orders: DataFrame, p: ReportParams) -> tuple[DataFrame, DataFrame]:
    """Per run, the late shipment dates, and the overdue orders with an unshipped shipment."""
    joined = _with_orders(shipments.where(F.col("delivery_date").isNull()), orders)
    late = joined.where(days_between("shipment_date", "order_date") >= p.late_days).select("shipment_date", *SPAN).distinct()
    overdue = joined.where(
        F.col("shipment_date").isNull() & (days_between(date_lit(p.as_of), "order_date") >= p.overdue_days)
    )
    runs = F.array_distinct(F.flatten(F.collect_set(F.sequence("seen_from", F.col("seen_until") - 1))))
    overdue = overdue.groupBy("order_id").agg(runs.alias("runs")).select(F.explode("runs").alias("run"))
    return (
        _per_run(late).groupBy("run").agg(F.count_distinct("shipment_date").alias("tt_late_shipments")),
        overdue.groupBy("run").agg(F.count("*").alias("tt_undelivered_items")),
    )


def order_figures(best: DataFrame, orders: DataFrame, shipments: DataFrame, p: ReportParams) -> tuple[DataFrame, DataFrame]:
    """Per run, the peak order day of its best product, and how punctually that product shipped."""
    best = F.broadcast(best.select("run", "product_id"))  # one row per run
    sold = orders.join(F.broadcast(best.select("product_id").distinct()), "product_id")
    days = sold.where(F.col("order_date").isNotNull()).groupBy("product_id", "order_date", *SPAN).agg(
        F.max("quantity").alias("quantity")
    )
    largest = F.struct("quantity", -F.unix_date("order_date"))  # the earliest day on ties
    peak = _per_run(days).join(best, ["run", "product_id"]).groupBy("run").agg(
        F.max_by("order_date", largest).alias("most_ordered_day")
    )
    shipped = _with_orders(shipments, sold).groupBy("product_id", *SPAN).agg(
        F.count("shipment_date").alias("shipped_rows"), F.count_if(is_late_undelivered(p.late_days)).alias("late_rows")
    )
    shipped = _per_run(shipped).join(best, ["run", "product_id"]).groupBy("run").agg(
        F.sum("shipped_rows").alias("shipped_rows"), F.sum("late_rows").alias("late_rows")
    )
    punctual = shipped.select("run", pct_half_up("late_rows", "shipped_rows").alias("pct_late_shipments"))
    return peak, punctual.withColumn("pct_early_shipments", complement_pct("pct_late_shipments"))


def report_rows(
    runs: DataFrame,
    best: DataFrame,
    orders: DataFrame,
    shipments: DataFrame,
    dates: DataFrame,
    starts: list[int],
    p: ReportParams,
) -> DataFrame:
    """The three reports of every run in one row each.

    ``orders`` and ``shipments`` come from ``version_spans``, ``best`` from ``best_products``. Counts without rows are zero;
    without a rated product, the columns on the best product are null.
    """
    found = runs.withColumn("run", runs_before("started_at", starts))
    for figures in (
        holiday_counts(orders, dates, p), *shipment_counts(shipments, orders, p), best, *order_figures(best, orders, shipments, p)
    ):
        found = found.join(figures, "run", "left")
    counts = [*MONTH_COLUMNS, "tt_late_shipments", "tt_undelivered_items"]
    return flag_public_holiday(found, dates, "most_ordered_day").select(
        "ingestion_date",
        "run_id",
        *[checked_int(F.coalesce(c, F.lit(0)), c).alias(c) for c in counts],
        "product_name",
        "most_ordered_day",
        "is_public_holiday",
        checked_int("tt_review_points", "tt_review_points").alias("tt_review_points"),
        *STAR_SHARE_COLUMNS,
        "pct_early_shipments",
        "pct_late_shipments",
    )
