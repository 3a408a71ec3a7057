"""Reading dropped CSV objects from a folder gives the same lines as the drops table.

The files are made up for the test.
"""

from __future__ import annotations

from orderlens.sources import csv_lines
from orderlens.sources.files import list_objects, read_csv_objects

FILES = {
    "orders_data/dt=2022-11-01/orders-000-0000.csv": (
        "order_id,customer_id,order_date,product_id,unit_price,quantity,amount\n"
        "1,10,2022-10-30,100,5,2,10\r\n"
        "\n"
        ' 2 ,10,2022-10-31,100,5,2,"10"\n'
    ),
    "orders_data/dt=2022-11-01/reviews-000-0000.csv": "review,product_id\n5,100\n5,100\n6,x",
}


def _land(tmp_path) -> str:
    for key, text in FILES.items():
        path = tmp_path / "landing" / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(tmp_path / "landing")


def test_listing_and_lines(spark, tmp_path):
    uri = _land(tmp_path)
    listed = {r.path.rsplit("/", 1)[-1]: r.length for r in list_objects(spark, uri).collect()}
    assert listed == {k.rsplit("/", 1)[-1]: len(v.encode()) for k, v in FILES.items()}
    lines = sorted((r.object_key, r.line_number, r.line) for r in read_csv_objects(spark, uri).collect())
    expected = sorted(
        (key, i + 1, line)
        for key, text in FILES.items()
        for i, line in enumerate(text.split("\n"))
        if not (i == len(text.split("\n")) - 1 and line == "")
    )
    assert lines == expected


def test_files_feed_the_line_parser(spark, tmp_path):
    drops = read_csv_objects(spark, _land(tmp_path))
    orders = sorted(r.order_id for r in csv_lines.load_orders(drops).collect())
    assert orders == [1, 2]
    reviews = csv_lines.load_reviews(drops).count()
    assert reviews == 2
    bad = sorted((r.line_number, r.line) for r in csv_lines.quarantine_malformed_lines(drops).collect())
    assert bad == [(3, ""), (4, "6,x")]


def test_line_numbers_survive_files_split_into_many_blocks(spark, tmp_path):
    folder = tmp_path / "big" / "dt=2022-11-05"
    folder.mkdir(parents=True)
    # Made-up lines of varied length, some ending in a carriage return, one blank.
    lines = ["order_id,customer_id,order_date,product_id,unit_price,quantity,amount"] + [
        f"{i},{i % 97},2022-10-{1 + i % 28:02d},{i % 13},{i % 50},{1 + i % 5},{(i % 50) * (1 + i % 5)}"
        + ("\r" if i % 7 == 0 else "")
        + ("" if i != 500 else ",extra")
        for i in range(1, 3000)
    ] + [""]
    (folder / "orders-000-0001.csv").write_text("\n".join(lines) + "\n")
    (folder / "reviews-000-0001.csv").write_text("review,product_id\n5,1\n4,2")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        got = read_csv_objects(spark, str(tmp_path / "big"))
        assert got.rdd.getNumPartitions() > 10
        rows = sorted((r.object_key, r.line_number, r.line) for r in got.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    key = "dt=2022-11-05/orders-000-0001.csv"
    expected = sorted(
        [(key, i + 1, line) for i, line in enumerate(lines)]
        + [("dt=2022-11-05/reviews-000-0001.csv", n, t) for n, t in [(1, "review,product_id"), (2, "5,1"), (3, "4,2")]]
    )
    assert rows == expected
