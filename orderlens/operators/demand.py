"""How many orders each product gets: lasting changes of the past and a forecast of the coming weeks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.exprs import date_lit

#: Products cut at once; bounds the memory that the medians of all stretches take.
PRODUCTS_AT_ONCE = 256
#: Public holidays are one kind of day, the weekdays 1 to 7 (Monday to Sunday) are the others.
HOLIDAY = 0
DAY_KINDS = range(8)
#: A product's own weekly pattern counts as much as the common one once it rests on this many orders per kind of day.
PATTERN_ORDERS = 25
#: Whole weeks, so that a day and the same day one year earlier are the same weekday.
YEAR = 364


def weekly_orders(orders: DataFrame, first_week: dt.date, weeks: int) -> DataFrame:
    """Per product an array with its number of orders in each of ``weeks`` weeks from ``first_week``, 0 where none."""
    week = F.floor(F.date_diff("order_date", date_lit(first_week)) / 7).cast("int")
    per_week = orders.where(F.col("product_id").isNotNull() & week.between(0, weeks - 1)).groupBy("product_id", week.alias("week")).count()
    filled = F.map_from_entries(F.collect_list(F.struct("week", "count")))
    counts = F.transform(F.sequence(F.lit(0), F.lit(weeks - 1)), lambda w: F.coalesce(F.try_element_at("filled", w), F.lit(0)))
    return per_week.groupBy("product_id").agg(filled.alias("filled")).select("product_id", counts.alias("orders"))


def cheapest_cuts(series: np.ndarray, least: int, strictness: int) -> list[list[int]]:
    """The starts of each row's segments in its cheapest cutting; see :func:`volume_changes`.

    Costs are whole numbers (all multiplied by the number of steps between weeks), so equal cuttings compare as equal.
    """
    rows, weeks = series.shape
    steps = max(1, weeks - 1)
    per_cut = strictness * np.abs(np.diff(series, axis=1)).sum(axis=1)
    spread = np.zeros((rows, weeks + 1, weeks + 1), dtype=np.int64)  # [row, start, end]: distances to the segment's median
    for length in range(min(least, weeks), weeks + 1):
        ordered = np.sort(np.lib.stride_tricks.sliding_window_view(series, length, axis=1), axis=2)
        starts = np.arange(weeks - length + 1)
        spread[:, starts, starts + length] = ordered[:, :, (length + 1) // 2 :].sum(axis=2) - ordered[:, :, : length // 2].sum(axis=2)

    # From the last start to the first: the cost from here to the end, then the number of cuts as the lower digits.
    # The first of equal ends is the earliest cut.
    digits = weeks + 1
    best = np.zeros((rows, weeks + 1), dtype=np.int64)
    end = np.full((rows, weeks + 1), weeks)
    for start in range(weeks - least, -1, -1):
        best[:, start] = spread[:, start, weeks] * steps * digits
        cuts = np.arange(start + least, weeks - least + 1)
        if len(cuts):
            costs = (spread[:, start, cuts] * steps + per_cut[:, None]) * digits + 1 + best[:, cuts]
            cheapest = costs.argmin(axis=1)
            cost = costs[np.arange(rows), cheapest]
            better = cost < best[:, start]
            best[better, start], end[better, start] = cost[better], cuts[cheapest[better]]
    found = []
    for row in end:
        starts = [0]
        while row[starts[-1]] < weeks:
            starts.append(int(row[starts[-1]]))
        found.append(starts)
    return found


def volume_changes(orders: DataFrame, first_week: dt.date, weeks: int, min_weeks: int = 4, strictness: int = 8) -> DataFrame:
    """Cut each product's weekly order counts where they shifted lastingly; one row per segment.

    A cutting costs each week's distance to its segment's median, and for every cut ``strictness`` times the mean
    change from week to week. The cheapest cutting counts; of equal ones that with the fewest, then the earliest cuts.
    Orders are counted before a product's weeks come together, so a hot product is one row of ``weeks`` numbers.
    """
    if min_weeks < 1 or weeks < 1:
        raise ValueError("weeks and min_weeks must be at least 1")

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), PRODUCTS_AT_ONCE):
                part = batch.iloc[at : at + PRODUCTS_AT_ONCE]
                series = np.stack(part["orders"].to_list()).astype(np.int64)
                rows = [
                    (product, start, end - 1, float(np.median(counts[start:end])))
                    for product, counts, starts in zip(part["product_id"], series, cheapest_cuts(series, min_weeks, strictness), strict=True)
                    for start, end in zip(starts, [*starts[1:], weeks], strict=True)
                ]
                yield pd.DataFrame(rows, columns=["product_id", "first", "last", "median_orders"])

    found = weekly_orders(orders, first_week, weeks).mapInPandas(segments, "product_id long, first int, last int, median_orders double")
    monday = lambda week: F.date_add(date_lit(first_week), F.col(week) * 7)
    return found.select("product_id", monday("first").alias("first_week"), monday("last").alias("last_week"), "median_orders")


def calendar_of_demand(daily: DataFrame, dates: DataFrame, first_day: dt.date, history_days: int, days: int) -> DataFrame:
    """Every day from ``history_days`` before ``first_day`` to ``days`` after it, with its ``kind`` and its ``season``.

    ``season`` compares all orders of the two weeks around the same day one year earlier with the average. Where these are
    under a fifth of it, as before the first orders, the day counts as an average one.
    """
    kind = F.when((F.col("day_of_the_week_num") <= 5) & ~F.col("working_day"), HOLIDAY).otherwise(F.col("day_of_the_week_num"))
    ahead = F.date_diff("calendar_dt", date_lit(first_day))
    calendar = dates.select(F.col("calendar_dt").alias("day"), kind.alias("kind"), ahead.alias("ahead")).where(F.col("ahead").between(-history_days, days - 1))
    around = F.explode(F.transform(F.sequence(F.lit(YEAR - 6), F.lit(YEAR + 7)), lambda n: F.date_add("day", n)))
    year_before = daily.groupBy("day").agg(F.sum("orders").alias("orders")).select(around.alias("day"), "orders").groupBy("day").agg(F.sum("orders").alias("before"))
    season = F.col("before") / F.avg("before").over(Window.partitionBy())  # one row per day of the calendar
    return calendar.join(year_before, "day", "left").withColumn("season", F.when(season >= 0.2, season).otherwise(1.0)).drop("before")


def order_forecast(
    orders: DataFrame, dates: DataFrame, first_day: dt.date, days: int = 28, history_days: int = YEAR, half_life: int = 56
) -> DataFrame:
    """Expected orders and units per product for each of ``days`` days from ``first_day``.

    A product's daily level is its orders over the days since its first order in the history. A day counts by its season (see
    :func:`calendar_of_demand`), and half as much every ``half_life`` days. Each weekday, and public holidays together, have a
    factor that all products share; a product with many orders moves to its own. New and rare products are drawn to the
    average product's level. Only orders dated before ``first_day`` are used. Orders are counted per product and day first.
    """
    if not 1 <= days <= YEAR - 7:
        raise ValueError(f"days must be from 1 to {YEAR - 7}")
    daily = orders.where(F.col("product_id").isNotNull() & (F.col("order_date") < date_lit(first_day)))
    daily = daily.groupBy("product_id", F.col("order_date").alias("day")).agg(F.count("*").alias("orders"), F.sum("quantity").alias("units"))
    calendar = calendar_of_demand(daily, dates, first_day, history_days, days)
    past = calendar.where("ahead < 0").withColumn("weight", F.pow(F.lit(0.5), -F.col("ahead") / half_life))

    def of_kinds(value: Column, name: str) -> list[Column]:
        return [F.sum(F.when(F.col("kind") == k, value).otherwise(0.0)).alias(f"{name}_{k}") for k in DAY_KINDS]

    products = daily.join(F.broadcast(past), "day").groupBy("product_id").agg(
        F.min("day").alias("first"),
        F.sum(F.col("weight") * F.col("units")).alias("units"),
        *of_kinds(F.col("weight") * F.col("orders"), "orders"),
    )
    # How much of each kind of day a product was on sale follows from the day of its first order.
    since = past.select(F.col("day").alias("first")).join(past, F.col("day") >= F.col("first"))
    products = products.join(F.broadcast(since.groupBy("first").agg(*of_kinds(F.col("weight") * F.col("season"), "days"))), "first")

    # One row: all products' orders and days by kind of day.
    total = products.agg(*[F.sum(f"{name}_{k}").alias(f"{name}_{k}") for name in ("orders", "days") for k in DAY_KINDS]).first()
    all_orders, all_days = (sum(total[f"{name}_{k}"] or 0.0 for k in DAY_KINDS) for name in ("orders", "days"))
    mean = all_orders / all_days if all_orders else 1.0
    factor = {k: (total[f"orders_{k}"] + mean) / (total[f"days_{k}"] * mean + mean) if all_orders else 1.0 for k in DAY_KINDS}

    sold = sum(F.col(f"orders_{k}") for k in DAY_KINDS)
    level = (sold + 1) / (sum(F.col(f"days_{k}") * factor[k] for k in DAY_KINDS) + 1 / mean)
    products = products.withColumns({"level": level, "units_per_order": F.col("units") / sold})
    common = {k: F.col("level") * factor[k] for k in DAY_KINDS}
    own = [common[k] * (F.col(f"orders_{k}") + PATTERN_ORDERS) / (F.col(f"days_{k}") * common[k] + PATTERN_ORDERS) for k in DAY_KINDS]
    rates = products.select("product_id", "units_per_order", F.posexplode(F.array(*own)).alias("kind", "rate"))
    expected = F.col("rate") * F.col("season")
    return rates.join(F.broadcast(calendar.where("ahead >= 0")), "kind").select(
        "product_id",
        F.col("day").alias("order_date"),
        expected.alias("expected_orders"),
        (expected * F.col("units_per_order")).alias("expected_quantity"),
    )
