"""Forecasts, demand changes, shipment risk, feed drift and overdue alerts. All rows of small tables are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations
from statistics import median

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.operators import demand, drift, shipment_risk
from orderlens.operators.current import current_orders, current_shipments
from orderlens.params import ReportParams
from orderlens.plans import demand_jobs
from orderlens.plans.drift import CHECKED, run_feed_drift_report, update_drift_report
from orderlens.sources.tables import Tables
from orderlens.streaming import overdue
from orderlens.streaming.overdue_reference_sql import OVERDUE_ORDER_ALERTS_SQL
from orderlens.streaming.update_log import feed_stream
from tests.conftest import assert_same_rows, duck_for

D = dt.date


def cheapest_by_trying_all(counts, least, strictness):
    """Every allowed cutting, in order of cost, number of cuts and place of the cuts."""
    weeks, change = len(counts), sum(abs(a - b) for a, b in zip(counts, counts[1:]))
    options = []
    for cuts in (c for n in range(weeks // least) for c in combinations(range(least, weeks - least + 1), n)):
        ends = [*cuts, weeks]
        if all(b - a >= least for a, b in zip([0, *cuts], ends)):
            spread = sum(abs(x - median(counts[a:b])) for a, b in zip([0, *cuts], ends) for x in counts[a:b])
            options.append((spread * (weeks - 1) + strictness * change * len(cuts), len(cuts), cuts))
    return [0, *min(options)[2]]


@pytest.mark.parametrize("least,strictness", [(1, 1), (2, 1), (3, 0), (4, 2), (9, 1)])
def test_cuts_equal_trying_all(least, strictness):
    rng = random.Random(least)
    series = [[rng.choice((0, 1, 1, 2, 9)) + (6 if w > 5 else 0) * (i % 2) for w in range(12)] for i in range(30)] + [[3] * 12]
    if least == 9:  # no room for two segments
        assert demand.cheapest_cuts(np.array(series), least, strictness) == [[0]] * 31
    else:
        assert demand.cheapest_cuts(np.array(series), least, strictness) == [cheapest_by_trying_all(s, least, strictness) for s in series]


def test_planted_shift_is_found_and_flat_series_stay_whole(spark):
    start = D(2021, 1, 4)
    rows = [(1, start + dt.timedelta(7 * w + n % 7)) for w in range(30) for n in range(3 + w % 2 + 20 * (w >= 18))]
    rows += [(2, start + dt.timedelta(7 * w)) for w in range(30)] + [(3, D(2019, 12, 30)), (3, None), (None, start)]
    found = demand.volume_changes(spark.createDataFrame(rows, "product_id long, order_date date"), start, 30).orderBy("product_id", "first_week")
    week = lambda w: start + dt.timedelta(7 * w)
    assert [tuple(r) for r in found.collect()] == [(1, week(0), week(17), 3.5), (1, week(18), week(29), 23.5), (2, week(0), week(29), 1.0)]


def test_forecast_beats_last_week(spark, data_dir):
    """On four held-back weeks, daily forecasts per product are nearer than the same weekday of the last known week."""
    t, first = Tables(spark, f"{data_dir}/sf0.01"), D(2022, 12, 4)
    actual = {(r.product_id, r.order_date): r.n for r in current_orders(t.orders).groupBy("product_id", "order_date").agg(F.count("*").alias("n")).collect()}
    found = demand_jobs.run_daily_order_volume_forecast(spark, t.root, first_day=first).collect()
    assert len({(r.product_id, r.order_date) for r in found}) == len(found)
    assert {r.order_date for r in found} == {first + dt.timedelta(n) for n in range(28)}

    def known(product, day):
        while day >= first:
            day -= dt.timedelta(7)
        return actual.get((product, day), 0)

    truth = [actual.get((r.product_id, r.order_date), 0) for r in found]
    error = sum((r.expected_orders - n) ** 2 for r, n in zip(found, truth))
    naive = sum((known(r.product_id, r.order_date) - n) ** 2 for r, n in zip(found, truth))
    assert error < 0.7 * naive
    assert sum(r.expected_orders for r in found) == pytest.approx(sum(truth), rel=0.15)


def test_forecast_knows_weekdays_holidays_and_new_products(spark, data_dir):
    dates, first = Tables(spark, f"{data_dir}/sf0.001").dates, D(2022, 3, 7)
    assert demand.order_forecast(spark.createDataFrame([], "product_id long, order_date date, quantity int"), dates, first).count() == 0
    # Product 1 sells ten a day on Mondays only, product 2 is new.
    rows = [(1, first - dt.timedelta(7 * w), 2) for w in range(1, 40) for _ in range(10)] + [(2, first - dt.timedelta(1), 5)]
    found = demand.order_forecast(spark.createDataFrame(rows, "product_id long, order_date date, quantity int"), dates, first, 7)
    found = {(r.product_id, r.order_date): r for r in found.collect()}
    monday, tuesday = found[1, first], found[1, first + dt.timedelta(1)]
    assert monday.expected_orders == pytest.approx(10, rel=0.25) and tuesday.expected_orders < 0.5
    assert monday.expected_quantity == pytest.approx(2 * monday.expected_orders)
    # One order moves a new product to at most twice the level of the average one, which here sells ten a week.
    assert sum(r.expected_orders for (product, _), r in found.items() if product == 2) < 20


def test_risk_beats_the_base_rate_on_later_shipments(spark, data_dir):
    found = demand_jobs.run_late_shipment_risk_model(spark, f"{data_dir}/sf0.01")
    late = F.col("late").cast("double")
    known = found.where("late is not null")
    base = known.where("not held_out").agg(F.avg(late)).first()[0]
    error, base_error = known.where("held_out").agg(F.avg(F.pow(late - F.col("risk"), 2)), F.avg(F.pow(late - base, 2))).first()
    assert error < 0.7 * base_error
    assert found.where("risk is null or risk not between 0 and 1").count() == 0


def test_risk_ignores_what_is_known_only_later(spark, data_dir):
    t = Tables(spark, f"{data_dir}/odd")
    split, as_of = D(2022, 6, 1), D(2022, 9, 1)
    judge = lambda ships: shipment_risk.late_shipment_risk(
        shipment_risk.shipments_to_judge(ships, current_orders(t.orders), t.products, t.customers, t.dates, 10), split, as_of)
    ships = current_shipments(t.shipments)
    changed = ships.withColumn("delivery_date", F.when(F.col("shipment_date") < F.lit(split), F.col("delivery_date")))
    risks = [{r.shipment_id: r.risk for r in judge(df).where("held_out").collect()} for df in (ships, changed)]
    assert risks[0] and risks[0] == pytest.approx(risks[1], abs=1e-6)
    none = judge(ships.where(F.col("shipment_date") >= F.lit(split)))  # nothing to learn from
    assert none.where("risk is not null").count() == 0


def exact_drift(root, table, column):
    """Per landing day: rows, nulls, values of the 28 days before, all values in order, and the exact drift."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    days: dict = {}
    for day, value in con.execute(f"SELECT CAST(ingested_at AS DATE), {column} FROM read_parquet('{root}/{table}.parquet')").fetchall():
        days.setdefault(day, []).append(value)
    for day, rows in days.items():
        values = np.sort([v for v in rows if v is not None])
        before = np.sort([v for n in range(1, 29) for v in days.get(day - dt.timedelta(n), []) if v is not None])
        gap = None
        if len(values) and len(before):
            at = np.union1d(values, before)
            gap = np.abs(np.searchsorted(values, at, "right") / len(values) - np.searchsorted(before, at, "right") / len(before)).max()
        yield day, len(rows), len(rows) - len(values), len(before), values, gap


@pytest.mark.parametrize("table_set", ["odd", "sf0.01"])
def test_drift_is_within_its_error(spark, data_dir, table_set):
    root = f"{data_dir}/{table_set}"
    found = {(r.table_name, r.column_name, r.landing_day): r for r in run_feed_drift_report(spark, root).collect()}
    expected = 0
    for table, columns in CHECKED.items():
        for column in columns:
            for day, rows, nulls, before, values, gap in exact_drift(root, table, column):
                r, expected = found[table, column, day], expected + 1
                assert (r.rows, r.null_rows, r.baseline_rows) == (rows, nulls, before)
                assert (r.drift is None) == (gap is None) and (gap is None or abs(r.drift - gap) <= 0.02)
                assert (r.median is None) == (len(values) == 0)
                if len(values):
                    low, high = np.searchsorted(values, r.median) + 1, np.searchsorted(values, r.median, "right")
                    assert low <= high and low - 0.01 * len(values) - 1 <= len(values) / 2 <= high + 0.01 * len(values) + 1
    assert len(found) == expected


def test_large_days_stay_within_the_sketch_error(spark):
    """Days far larger than a sketch: one like the days before, one shifted by a tenth of its range."""
    day = lambda n, shift: spark.range(200_000).select(
        (F.pmod(F.xxhash64("id", F.lit(n)), F.lit(10_000)) + shift).alias("v"), F.timestamp_seconds(F.lit(86_400 * n + 7)).alias("ingested_at"))
    rows = day(1, 0).unionByName(day(2, 0)).unionByName(day(3, 1000))
    found = [r.drift for r in drift.compare_days(drift.summarize_days(rows, "t", ("v",))).orderBy("landing_day").collect()]
    assert found[0] is None and found[1] <= 0.02 and found[2] == pytest.approx(0.1, abs=0.02)


def test_daily_updates_equal_one_pass_and_read_new_days_only(spark, data_dir, tmp_path):
    t = Tables(spark, f"{data_dir}/sf0.001")
    feeds = {name: getattr(t, name) for name in CHECKED}
    for last in (D(2021, 6, 1), D(2021, 6, 2), None):
        report = update_drift_report(spark, str(tmp_path), feeds, last)
        if last:  # rows of summarised days are gone from the feed and not missed
            feeds = {name: rows.where(F.col("ingested_at") >= F.lit(last + dt.timedelta(1))) for name, rows in feeds.items()}
    assert_same_rows(report, run_feed_drift_report(spark, t.root).collect())


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_overdue_alerts_match_reference_sql(spark, data_dir, table_set):
    root = f"{data_dir}/{table_set}"
    assert_same_rows(overdue.run_overdue_order_alerts(spark, root), duck_for(root).execute(OVERDUE_ORDER_ALERTS_SQL).fetchall())


def test_each_overdue_order_alerts_once_across_restarts(spark, data_dir, tmp_path):
    """Feeds that land in several runs, with every row sent twice and one decision stopped, alert like one pass."""
    t = Tables(spark, f"{data_dir}/sf0.001")
    sink, cuts = overdue.OverdueAlerts(f"{tmp_path}/out", ReportParams().overdue_days), ["2021-01-01", "2021-09-15", "2022-06-01", "2024-01-01"]
    raised = []
    for before, until in zip(cuts, cuts[1:]):
        for name in ("orders", "shipments"):
            landed = getattr(t, name).where(f"ingested_at >= '{before}' and ingested_at < '{until}'")
            landed.unionByName(landed).repartition(3).write.mode("append").parquet(f"{tmp_path}/{name}")
        streams = [feed_stream(spark, f"{tmp_path}/{name}", getattr(t, name).schema, 2) for name in ("orders", "shipments")]
        (tmp_path / "out" / f"overdue-9999-{until}").mkdir(parents=True)  # a decision that never committed
        raised.append({tuple(r) for r in overdue.watch_overdue_orders(*streams, sink, f"{tmp_path}/checkpoint").collect()})
    assert raised[0] and raised[0] < raised[1] < raised[2]
    assert_same_rows(sink.alerts(spark), overdue.run_overdue_order_alerts(spark, t.root).collect())
    waiting = spark.read.parquet(f"{next(overdue.marked_runs(spark, sink.path, overdue.DECIDED, overdue.COMMITTED))}/waiting")
    assert waiting.where("ordered_at is not null").count() == 0
