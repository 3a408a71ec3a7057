"""Line-level CSV rules: what loads, what is quarantined, and the object manifest.

All lines and keys below are made up for the test, including the deliberately broken ones.
"""

from __future__ import annotations

import datetime as dt

from orderlens.sources import csv_lines

O = "landing/dt=2022-11-05/orders-000-0004.csv"
R = "landing/dt=2022-11-05/reviews-000-0004.csv"
S = "landing/dt=2022-11-05/shipment_deliveries-000-0004.csv"
U = "landing/dt=2022-11-05/returns-000-0004.csv"

LINES = [
    (O, 1, "OrderId,CustomerId,OrderDate,ProductId,UnitPrice,Quantity,Amount"),
    (O, 2, "1,10,2022-11-01,100,5,2,10"),
    (O, 3, " 2 ,10,2022-11-01,100,5,2,10"),
    (O, 4, '3,10,2022-11-01,100,5,2,"10"'),
    (O, 5, "4,10,2022-11-01,100,5,2,10\r"),
    (O, 6, "5,10,2022-02-30,100,5,2,10"),
    (O, 7, "6,10,2022/07/01,100,5,2,10"),
    (O, 8, "7,10,2022-11-01,100,5,3000000000,10"),
    (O, 9, "8,10,2022-11-01,100,5,2"),
    (O, 10, "9,10,2022-11-01,100,5,2,10,11"),
    (O, 11, ""),
    (O, 12, '10,10,2022-11-01,100,5,"",10'),
    (O, 13, "11,10,2022-11-01,100,5,x,10"),
    (O, 14, "12,10,2022-11-01,100,5,1e3,10"),
    (O, 15, "9223372036854775807,-1,2022-11-01,100,-5,-2,-10"),
    (O, 15, "9223372036854775807,-1,2022-11-01,100,-5,-2,-10"),
    (R, 1, "review,product_id"),
    (R, 2, "5,100"),
    (R, 3, "5,100"),
    (R, 4, "6,100"),
    (R, 5, "3,N/A"),
    (R, 6, ' 4 ,"101"'),
    (S, 1, "shipment_id,order_id,shipment_date,delivery_date"),
    (S, 2, "50,1,2022-11-02,"),
    (S, 3, "51,1,,"),
    (S, 4, '52,1,2022-11-02,""'),
    (S, 5, '53,1,2022-11-02,"2022-11-04"'),
    (S, 6, "54,1,2022-11-02,2022-11-04\r"),
    (U, 1, "a,b"),
    (U, 2, "1,2"),
]


def _drops(spark):
    return spark.createDataFrame(LINES, "object_key string, line_number bigint, line string")


def test_orders_load_only_conforming_lines(spark):
    rows = {r.line_number: r for r in csv_lines.load_orders(_drops(spark)).collect()}
    assert sorted(rows) == [2, 3, 4, 5, 15]
    assert rows[3].order_id == 2 and rows[4].amount == 10 and rows[5].amount == 10
    assert rows[15].order_id == 9223372036854775807 and rows[15].quantity == -2
    assert rows[2].order_date == dt.date(2022, 11, 1)


def test_reviews_keep_repeats_and_out_of_range(spark):
    rows = sorted((r.line_number, r.review, r.product_id) for r in csv_lines.load_reviews(_drops(spark)).collect())
    assert rows == [(2, 5, 100), (3, 5, 100), (4, 6, 100), (6, 4, 101)]


def test_shipment_dates_empty_only_when_unquoted(spark):
    rows = {r.line_number: r for r in csv_lines.load_shipments(_drops(spark)).collect()}
    assert sorted(rows) == [2, 3, 5, 6]
    assert rows[2].delivery_date is None and rows[3].shipment_date is None
    assert rows[5].delivery_date == dt.date(2022, 11, 4)


def test_quarantine_is_the_complement(spark):
    drops = _drops(spark)
    bad = {(r.object_key, r.line_number): r.feed for r in csv_lines.quarantine_malformed_lines(drops).collect()}
    assert bad == {
        (O, 6): "orders", (O, 7): "orders", (O, 8): "orders", (O, 9): "orders", (O, 10): "orders",
        (O, 11): "orders", (O, 12): "orders", (O, 13): "orders", (O, 14): "orders",
        (R, 5): "reviews", (S, 4): "shipment_deliveries", (U, 2): None,
    }
    loaded = sum(csv_lines.load_feed(drops, f).count() for f in csv_lines.FEED_TYPES)
    data_lines = drops.where("line_number > 1").dropDuplicates(["object_key", "line_number"]).count()
    assert loaded + len(bad) == data_lines


def test_manifest(spark):
    rows = {r.object_key: r for r in csv_lines.object_manifest(_drops(spark)).collect()}
    assert rows[O].feed == "orders" and rows[U].feed is None
    assert rows[O].drop_date == dt.date(2022, 11, 5)
    assert rows[O].lines == 16 and rows[O].data_lines == 15
    assert rows[R].header == "review,product_id"
    assert rows[O].bytes == sum(len(line.encode()) + 1 for key, _, line in LINES if key == O)
    assert sum(r.lines for r in rows.values()) == len(LINES)
