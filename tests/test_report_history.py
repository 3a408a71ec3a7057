"""The history holds what the reports say over only the rows that each run saw."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from orderlens.operators.current import current_orders, current_shipments
from orderlens.params import DEFAULT_PARAMS
from orderlens.plans.history import run_report_history, update_report_history
from orderlens.plans.runs import build_reports
from orderlens.sources.tables import Tables
from tests.conftest import assert_same_rows, write_tables

RUNS = "run_id bigint, ingestion_date date, started_at timestamp, published boolean"


def _reported(spark, tables, run) -> tuple:
    """The run's reports, built one by one from the facts landed by its start."""
    seen = lambda facts: facts.where(F.col("ingested_at") <= F.lit(run.started_at))
    reports = build_reports(
        spark, current_orders(seen(tables.orders)), seen(tables.reviews), current_shipments(seen(tables.shipments)),
        tables.products, tables.dates, DEFAULT_PARAMS,
    )
    rows = [tuple(df.first() or [None] * len(df.columns))[1:] for df in reports.values()]
    return (run.ingestion_date, run.run_id, *(value for row in rows for value in row))


def test_history_equals_the_reports_of_each_run(spark, data_dir, tmp_path):
    tables = Tables(spark, f"{data_dir}/odd")
    log = tables.report_runs
    last = {}
    for run in sorted(log.where("published").collect(), key=lambda r: r.run_id):
        last[run.ingestion_date] = run
    history = run_report_history(spark, tables.root)
    found = {r.ingestion_date: tuple(r) for r in history.collect()}
    assert found.keys() == last.keys() and history.count() == len(last)
    days = sorted(last)
    for day in (days[0], days[len(days) // 2], days[-1]):
        assert found[day] == _reported(spark, tables, last[day])

    # Updated in steps, the history ends up the same; the first step knows no run, the second not the later runs of a date.
    base = str(tmp_path / "history")
    assert update_report_history(spark, log.limit(0), tables, base).count() == 0
    middle = sorted(r.run_id for r in log.collect())[log.count() // 2]
    update_report_history(spark, log.where(F.col("run_id") <= middle), tables, base)
    for _ in range(2):
        assert_same_rows(update_report_history(spark, log, tables, base), history.collect())


def test_history_of_corrected_orders_and_runs(spark, tmp_path):
    at = lambda day, hour=0: dt.datetime(2022, 11, day, hour)
    day = dt.date(2022, 7, 4)  # made a holiday here
    root = write_tables(spark, str(tmp_path / "tables"), {
        "report_runs": (RUNS, [
            (1, dt.date(2022, 11, 1), at(1), True), (2, dt.date(2022, 11, 2), at(2), True), (3, dt.date(2022, 11, 2), at(2, 5), False),
            (4, dt.date(2022, 11, 3), at(3), True), (5, dt.date(2022, 11, 3), at(3, 5), True),
        ]),
        "customer_orders": ("order_id bigint, order_date date, product_id bigint, quantity int, ingested_at timestamp", [
            (1, day, 7, 1, at(2)), (1, day, 7, 1, at(2)), (1, dt.date(2022, 7, 5), 7, 9, at(3, 1)), (2, day, 8, 1, at(3, 5)), (3, day, 7, 1, None),
        ]),
        "shipment_deliveries": (
            "shipment_id bigint, order_id bigint, shipment_date date, delivery_date date, ingested_at timestamp",
            [(1, 1, None, None, at(1)), (1, 1, dt.date(2022, 7, 20), None, at(3)), (2, 1, None, None, at(2, 1))],
        ),
        "product_reviews": ("review int, product_id bigint, ingested_at timestamp", [
            (5, 7, at(2)), (3, 8, at(3)), (3, 8, at(3)), (None, 8, at(1)), (5, 9, at(1)),
        ]),
        "dim_products": ("product_id bigint, product_name string", [(7, "seven"), (8, "eight")]),
        "dim_dates": ("calendar_dt date, month_of_the_year_num int, day_of_the_week_num int, working_day boolean", [(day, 7, 1, False)]),
    })
    columns = ["run_id", "tt_order_hol_jul", "tt_late_shipments", "tt_undelivered_items", "product_name", "most_ordered_day",
               "is_public_holiday", "tt_review_points", "pct_late_shipments"]
    found = run_report_history(spark, root).orderBy("run_id").select(*columns).collect()
    assert [tuple(r) for r in found] == [
        (1, 0, 0, 0, None, None, None, None, None),
        (2, 1, 0, 1, "seven", day, True, 1, None),
        (5, 1, 1, 1, "eight", day, True, 2, None),
    ]
