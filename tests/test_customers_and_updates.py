"""Customer jobs, delivery curves and incremental runs. All rows of small tables are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from orderlens.operators import deliveries
from orderlens.operators.current import current_orders, current_shipments
from orderlens.params import ReportParams
from orderlens.plans import incremental, runs
from orderlens.sinks.commit import COMMITTED, marked_runs
from orderlens.sources.tables import Tables

D = dt.date


def test_open_shipments_leave_the_curve_at_their_age(spark):
    orders = spark.createDataFrame([(i, 7, D(2022, 9, 1)) for i in range(4)] + [(9, 7, None)], "order_id long, product_id long, order_date date")
    days = [D(2022, 9, 2), D(2022, 9, 3), None, D(2022, 9, 9)]
    ships = spark.createDataFrame([*enumerate(days), (0, D(2022, 8, 1)), (9, D(2022, 9, 2))], "order_id long, delivery_date date")
    found = deliveries.delivery_time_curves(ships, orders, D(2022, 9, 5)).orderBy("days").collect()
    assert [tuple(r) for r in found] == [(7, 1, 4, 1, 0.75), (7, 2, 3, 1, 0.75 * (1 - 1 / 3))]


def test_updates_read_new_rows_only_and_report_like_a_full_run(spark, data_dir, tmp_path):
    t = Tables(spark, f"{data_dir}/sf0.001")
    base, params = str(tmp_path), ReportParams(ingestion_date=D(2022, 12, 31))
    known = incremental.published_runs(t.report_runs)
    feeds = {name: getattr(t, name) for name in incremental.KEYS}
    half = len(known) // 2
    first = incremental.update_facts(spark, base, feeds, known[:half])
    assert incremental.update_facts(spark, base, feeds, known[:half]).endswith(first)  # nothing is merged twice
    # A row that was merged is not read again, so changing the feed's past changes nothing.
    past = F.col("ingested_at") <= F.timestamp_micros(F.lit(known[half - 1].started))
    incremental.update_facts(spark, base, {name: df.where(~past) for name, df in feeds.items()}, known)
    (tmp_path / "facts-99999999T000000000000-stopped").mkdir()  # an update that never committed
    for _ in range(2):
        incremental.publish_reports(spark, base, t.products, t.dates, params)
    assert len(list(marked_runs(spark, runs.published_base(base), "daily"))) == 1
    assert len(list(marked_runs(spark, base, "facts", COMMITTED))) == 2

    landed = {name: df.where(F.col("ingested_at") <= F.timestamp_micros(F.lit(known[-1].started))) for name, df in feeds.items()}
    full = runs.build_reports(
        spark, current_orders(landed["customer_orders"]), landed["product_reviews"], current_shipments(landed["shipment_deliveries"]),
        t.products, t.dates, params,
    )
    for name, report in runs.latest_published_reports(spark, base).items():
        assert report.collect() == full[name].collect()
