"""Order jobs on small tables with worked-out answers. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from orderlens.operators import order_analysis, quality
from orderlens.plans import order_jobs
from orderlens.sinks.commit import committed_rows
from orderlens.sources.files import read_csv_objects

D = dt.date
ORDERS = "order_id bigint, customer_id bigint, order_date date, product_id bigint, unit_price int, quantity int, amount int"


def _orders(spark, *rows):
    return spark.createDataFrame([(i, c, d, p, 1, q, q) for i, c, d, p, q in rows], ORDERS)


def test_fulfilment_counts_and_days(spark):
    orders = _orders(spark, (1, 7, D(2022, 1, 10), 5, 1), (2, 7, None, 5, 1), (3, 7, D(2022, 1, 1), 5, 1))
    ships = spark.createDataFrame(
        [(1, D(2022, 1, 12), None), (1, D(2022, 1, 9), D(2022, 1, 20)), (1, None, D(2022, 1, 21)), (2, D(2022, 1, 2), None),
         (9, D(2022, 1, 2), None)],
        "order_id bigint, shipment_date date, delivery_date date",
    )
    rows = {r[0]: tuple(r)[4:] for r in order_analysis.order_fulfilment(orders, ships).collect()}
    assert rows == {
        1: (3, 2, 2, D(2022, 1, 9), D(2022, 1, 21), -1, 11),
        2: (1, 1, 0, D(2022, 1, 2), None, None, None),
        3: (0, 0, 0, None, None, None, None),
    }


def test_sales_by_state_ignore_repeats_and_ambiguous_states(spark):
    orders = _orders(
        spark, (1, 1, D(2022, 1, 1), 5, 2), (2, 1, D(2022, 1, 2), 6, -1), (3, 2, D(2022, 1, 3), 5, 1), (4, None, D(2022, 2, 1), 9, 1),
        (5, 1, None, 5, 50), (6, 3, D(2022, 3, 1), 6, 4),
    )
    customers = spark.createDataFrame([(1, " 10 "), (1, "10"), (2, "10"), (2, "20"), (3, "1 0")], "customer_id bigint, postal_code string")
    addresses = spark.createDataFrame([("10", "A"), ("10 ", "A"), ("20", "B")], "postal_code string, state string")
    products = spark.createDataFrame([(5, "toys"), (5, "toys"), (6, None)], "product_id bigint, category string")
    found = order_analysis.sales_by_state_and_category(orders, customers, addresses, products).collect()
    assert {tuple(r) for r in found} == {
        (2022, 1, "A", "toys", 1, 2, 2), (2022, 1, "A", None, 1, -1, -1), (2022, 1, None, "toys", 1, 1, 1),
        (2022, 2, None, None, 1, 1, 1), (2022, 3, None, None, 1, 4, 4),
    }


def test_holiday_uplift_counts_days_without_orders(spark):
    days = [D(2022, 1, 3) + dt.timedelta(days=i) for i in range(42)]
    holiday = D(2022, 1, 17)
    dates = spark.createDataFrame(
        [(d, d.month, d.isoweekday(), d != holiday and d.isoweekday() < 6) for d in days],
        "calendar_dt date, month_of_the_year_num int, day_of_the_week_num int, working_day boolean",
    )
    orders = _orders(spark, (1, 1, holiday, 1, 1), (2, 1, D(2022, 1, 10), 1, 1), (3, 1, D(2022, 1, 10), 1, 1), (4, 1, D(2022, 1, 11), 1, 1))
    (row,) = order_analysis.holiday_order_uplift(orders, dates, "2022-01-01", "2022-12-31", 14).collect()
    # Mondays within 14 days: 3, 10, 24 and 31 January hold 0, 2, 0 and 0 orders.
    assert tuple(row) == (holiday, 1, 4, 0.5, 100.0)


HEADER = "order_id,customer_id,order_date,product_id,unit_price,quantity,amount"


def test_dropped_orders_in_any_order_and_again(spark, tmp_path):
    feed = _orders(spark, (1, 1, D(2022, 1, 1), 1, 1), (2, None, None, 1, 1)).selectExpr("*", "timestamp'2022-01-01' ingested_at")
    lines = [
        ("o/orders-1.csv", 1, HEADER), ("o/orders-1.csv", 2, "1,1,2022-01-01,1,1,5,5"), ("o/orders-1.csv", 10, "1,1,2022-01-01,1,1,6,6"),
        ("o/orders-2.csv", 2, "3,1,2022-01-05,1,1,7,7"), ("o/orders-2.csv", 3, "1,x,2022-01-01,1,1,9,9"),
    ]
    drops = spark.createDataFrame(lines, "object_key string, line_number bigint, line string")
    expected = {(1, 6, "o/orders-1.csv", 10), (2, 1, None, None), (3, 7, "o/orders-2.csv", 2)}
    get = lambda df: {(r.order_id, r.quantity, r.object_key, r.line_number) for r in df.collect()}
    base = str(tmp_path / "together")
    assert get(order_jobs.upsert_dropped_lines(spark, base, "orders", feed, drops)) == expected
    assert get(order_jobs.upsert_dropped_lines(spark, base, "orders", feed, drops)) == expected
    apart = str(tmp_path / "apart")
    for key in ("o/orders-2.csv", "o/orders-1.csv"):
        order_jobs.upsert_dropped_lines(spark, apart, "orders", feed, drops.where(f"object_key = '{key}'"))
    assert get(committed_rows(spark, apart, "orders")) == expected


def test_dropped_shipments_replace_their_row(spark, tmp_path):
    day = dt.date(2022, 1, 3)
    rows = [(1, 1, day, None, dt.datetime(2022, 1, 3)), (1, 1, None, None, dt.datetime(2022, 1, 2)), (2, 1, None, None, dt.datetime(2022, 1, 2))]
    feed = spark.createDataFrame(rows, "shipment_id bigint, order_id bigint, shipment_date date, delivery_date date, ingested_at timestamp")
    lines = [("s/shipment_deliveries-1.csv", 1, "head"), ("s/shipment_deliveries-1.csv", 2, "2,1,2022-01-03,2022-01-04")]
    drops = spark.createDataFrame(lines, "object_key string, line_number bigint, line string")
    for _ in range(2):
        found = order_jobs.upsert_dropped_lines(spark, str(tmp_path), "shipments", feed, drops).collect()
        assert {(r.shipment_id, r.shipment_date, r.delivery_date) for r in found} == {(1, day, None), (2, day, dt.date(2022, 1, 4))}


def test_object_keys_keep_their_whole_names(spark, tmp_path):
    landing = tmp_path / "data"
    names = ["orders_data/orders-1.csv", "old_data/orders-1.csv", "a b/100%+x.csv"]
    for name in names:
        (landing / name).parent.mkdir(parents=True)
        (landing / name).write_text("head\nsame\n")
    for uri in (str(landing), f"file:{landing}", f"file://{landing}/"):
        assert {r.object_key for r in read_csv_objects(spark, uri).collect()} == set(names)


def test_gate_joins_no_order_rows_on_hot_keys(spark):
    orders = _orders(spark, (1, 1, D(2022, 1, 1), 1, 1), (2, 1, None, 8, 1), (3, 9, D(2022, 1, 1), 1, 1), (4, None, D(2022, 1, 1), 8, 1))
    products = spark.createDataFrame([(1,)], "product_id bigint")
    customers = spark.createDataFrame([(1,), (1,), (None,)], "customer_id bigint")
    counts = quality.order_rule_counts(orders, products, customers)
    assert [r.violations for r in counts.collect()][1:] == [2, 1]
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    joins = [i for i, line in enumerate(plan.split("\n")) if "Join" in line]
    assert joins and all("Aggregate" in "\n".join(plan.split("\n")[i + 1 : i + 4]) for i in joins)
