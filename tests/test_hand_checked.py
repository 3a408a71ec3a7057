"""A small hand-checkable data set pinning thresholds, ties, nulls and current-state rules.

The rows are made up for the test. Besides the plain cases they hold a superseded order
version and an older shipment state (both must be ignored), an exact re-send, a rating
tie between two products and a tie between two order days.
"""

from __future__ import annotations

import datetime as dt

import pytest

from orderlens.params import ReportParams
from orderlens.plans import reports, runs
from tests.conftest import write_tables

D = dt.date.fromisoformat


def ts(day: str, hour: int = 0) -> dt.datetime:
    return dt.datetime.fromisoformat(day).replace(hour=hour, tzinfo=dt.timezone.utc)


ORDERS_SCHEMA = (
    "order_id bigint, customer_id bigint, order_date date, product_id bigint, "
    "unit_price int, quantity int, amount int, ingested_at timestamp"
)
SHIPMENTS_SCHEMA = "shipment_id bigint, order_id bigint, shipment_date date, delivery_date date, ingested_at timestamp"
REVIEWS_SCHEMA = "review int, product_id bigint, ingested_at timestamp"
DATES_SCHEMA = (
    "calendar_dt date, year_num int, quarter_of_the_year_num int, month_of_the_year_num int, "
    "day_of_the_month_num int, day_of_the_week_num int, day_name string, working_day boolean"
)


def _day(d: str, dow: int, working: bool):
    x = D(d)
    return (x, x.year, (x.month - 1) // 3 + 1, x.month, x.day, dow, x.strftime("%A"), working)


def _order(oid, cust, day, prod, qty, landed="2022-12-01", hour=0):
    return (oid, cust, D(day), prod, 10, qty, 10 * qty, ts(landed, hour))


def hand_tables() -> dict:
    """The hand-checkable tables as {name: (schema, rows)}."""
    orders = [
        _order(1, 1, "2021-09-30", 2, 1),
        _order(2, 1, "2021-10-01", 2, 1),
        _order(3, 2, "2022-10-03", 3, 1),
        _order(4, 2, "2022-11-11", 3, 1),
        _order(5, 1, "2022-01-03", 1, 9),
        # An older version of order 6 on a holiday with a huge quantity: superseded.
        _order(6, 1, "2022-01-03", 1, 99, hour=0),
        _order(6, 1, "2022-07-20", 1, 5, hour=5),
        _order(7, 2, "2022-07-20", 1, 5),
        _order(7, 2, "2022-07-20", 1, 5),
        _order(8, 2, "2022-07-23", 1, 9),
        _order(9, 1, "2022-08-21", 2, 1),
        _order(10, 1, "2022-08-22", 2, 1),
    ]
    ships = [
        # Shipment 1 first landed as delivered; its latest state is not delivered.
        (1, 5, D("2022-01-08"), D("2022-01-09"), ts("2022-12-01", 0)),
        (1, 5, D("2022-01-08"), None, ts("2022-12-01", 3)),
        (2, 6, D("2022-07-26"), None, ts("2022-12-01")),
        (3, 7, D("2022-07-26"), None, ts("2022-12-01")),
        (4, 8, D("2022-08-10"), D("2022-08-12"), ts("2022-12-01")),
        (5, 9, None, None, ts("2022-12-01")),
        (6, 9, None, None, ts("2022-12-01")),
        (7, 10, None, None, ts("2022-12-01")),
        (8, 3, None, None, ts("2022-12-01")),
        (9, 1, None, D("2021-10-05"), ts("2022-12-01")),
        (10, 5, None, None, ts("2022-12-01")),
        (11, 8, D("2022-07-24"), D("2022-07-25"), ts("2022-12-01")),
    ]
    ratings = [(5, 1), (5, 1), (1, 1), (4, 2), (4, 2), (3, 2), (2, 3), (2, 3), (2, 3), (2, 3), (5, 4)]
    reviews = [(r, p, ts("2022-12-01")) for r, p in ratings]
    dates = [
        _day("2021-09-30", 4, False),
        _day("2021-10-01", 5, False),
        _day("2022-01-03", 1, False),
        _day("2022-07-20", 3, True),
        _day("2022-07-23", 6, False),
        _day("2022-08-21", 7, False),
        _day("2022-08-22", 1, True),
        _day("2022-10-03", 1, False),
        _day("2022-11-11", 5, False),
    ]
    products = [(1, "anvil"), (2, "bolt"), (3, "bolt"), (4, "gear")]
    return {
        "customer_orders": (ORDERS_SCHEMA, orders),
        "shipment_deliveries": (SHIPMENTS_SCHEMA, ships),
        "product_reviews": (REVIEWS_SCHEMA, reviews),
        "dim_dates": (DATES_SCHEMA, dates),
        "dim_products": (
            "product_id bigint, product_name string, category string, list_price int, launch_date date",
            [(i, n, "tools", 10, D("2020-01-01")) for i, n in products],
        ),
        "dim_customers": (
            "customer_id bigint, first_name string, last_name string, email string, postal_code string, signup_date date",
            [(1, "Ann", "Lee", "a@example.test", "10001", D("2020-01-01")), (2, "Bo", "Ng", None, "10002", D("2020-01-01"))],
        ),
        "dim_addresses": (
            "postal_code string, address_line string, city string, state string, country string",
            [("10001", "1 Main St", "Town", "ST", "XX"), ("10002", "2 Main St", "Town", "ST", "XX")],
        ),
        "csv_drops": ("object_key string, line_number bigint, line string", []),
    }


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("hand-checked")), hand_tables())


PARAMS = ReportParams(ingestion_date=dt.date(2022, 11, 12))


def test_holiday_report(spark, root):
    row = reports.run_agg_public_holiday(spark, root, PARAMS).first().asDict()
    assert row.pop("ingestion_date") == dt.date(2022, 11, 12)
    expected = dict.fromkeys(row, 0) | {"tt_order_hol_jan": 1, "tt_order_hol_oct": 2, "tt_order_hol_nov": 1}
    assert row == expected


def test_holiday_months_merge_years(spark, root):
    by_month = {r["month"]: r["orders"] for r in reports.run_holiday_orders_by_month(spark, root).collect()}
    assert by_month == {1: 1, 10: 2, 11: 1}
    by_year = {(r["year"], r["month"]): r["orders"] for r in reports.run_holiday_orders_by_year_month(spark, root).collect()}
    assert by_year == {(2022, 1): 1, (2021, 10): 1, (2022, 10): 1, (2022, 11): 1}


def test_late_shipments(spark, root):
    assert reports.run_late_shipments(spark, root).count() == 8
    assert reports.run_late_shipment_count(spark, root).first()[0] == 1
    assert reports.run_late_shipment_rows(spark, root).first()[0] == 2


def test_undelivered(spark, root):
    rows = reports.run_undelivered_shipments(spark, root).collect()
    assert sorted((r.order_id, r.days_passed) for r in rows) == [(3, -28), (5, 245), (9, 15), (9, 15), (10, 14)]
    assert reports.run_undelivered_order_count(spark, root).first()[0] == 2


def test_shipment_report(spark, root):
    row = reports.run_agg_shipments(spark, root, PARAMS).first()
    assert (row.tt_late_shipments, row.tt_undelivered_items) == (1, 2)


def test_best_product_ties_go_to_lower_id(spark, root):
    row = reports.run_best_product(spark, root).first()
    assert (row.product_id, row.product_name, row.review_points_sum) == (1, "anvil", 11)


def test_most_ordered_day_variants(spark, root):
    def day_of(job):
        return {r.product_id: r.most_ordered_day for r in job(spark, root).collect()}[1]

    assert day_of(reports.run_most_ordered_day) == D("2022-01-03")
    assert day_of(reports.run_most_ordered_day_by_total_quantity) == D("2022-07-20")
    assert day_of(reports.run_most_ordered_day_by_order_count) == D("2022-07-20")


def test_best_performing_product_report(spark, root):
    row = reports.run_best_performing_product(spark, root, PARAMS).first().asDict()
    assert row == {
        "ingestion_date": dt.date(2022, 11, 12),
        "product_name": "anvil",
        "most_ordered_day": D("2022-01-03"),
        "is_public_holiday": True,
        "tt_review_points": 3,
        "pct_one_star_review": 33.33,
        "pct_two_star_review": 0.0,
        "pct_three_star_review": 0.0,
        "pct_four_star_review": 0.0,
        "pct_five_star_review": 66.67,
        "pct_early_shipments": 60.0,
        "pct_late_shipments": 40.0,
    }


def test_scorecard_row_of_winner_equals_report(spark, root):
    card = {r.product_id: r for r in reports.run_product_scorecard(spark, root).collect()}
    report = reports.run_best_performing_product(spark, root, PARAMS).first()
    winner = card[1]
    for column in report.asDict():
        if column != "ingestion_date":
            assert winner[column] == report[column], column


def test_orders_never_shipped(spark, root):
    rows = reports.run_orders_never_shipped(spark, root).collect()
    # Orders 2 and 4 have no shipment row at all; order 4 is after the as-of date.
    assert [(r.order_id, r.days_passed) for r in rows] == [(2, 339)]


def test_clean_inputs_publish(spark, root, tmp_path):
    summary = runs.daily_report(spark, root, str(tmp_path / "runs"), PARAMS).collect()
    assert {r.report_name: (r.report_rows, r.published) for r in summary} == {
        "agg_public_holiday": (1, True),
        "agg_shipments": (1, True),
        "best_performing_product": (1, True),
    }
    published = runs.latest_published_reports(spark, str(tmp_path / "runs"))
    assert published["best_performing_product"].first().product_name == "anvil"
    assert published["agg_shipments"].first().tt_undelivered_items == 2


# Failure and edge cases: each changes one thing in the hand-checkable tables.


def _variant(spark, tmp_path, **changes):
    tables = hand_tables()
    for name, change in changes.items():
        schema, rows = tables[name]
        tables[name] = (schema, change(list(rows)))
    return write_tables(spark, str(tmp_path / "tables"), tables)


def _gate(spark, root) -> dict:
    from orderlens.plans import checks

    return {(r.rule, r.table_name, r.column_name): r.violations for r in checks.run_validation_gate(spark, root).collect()}


def _published(spark, root, tmp_path) -> bool:
    return all(r.published for r in runs.daily_report(spark, root, str(tmp_path / "runs"), PARAMS).collect())


def test_repeated_dimension_key_blocks_publishing(spark, tmp_path):
    root = _variant(spark, tmp_path, dim_products=lambda rows: rows + [rows[0][:1] + ("anvil v2",) + rows[0][2:]])
    assert _gate(spark, root)[("primary_key", "dim_products", None)] == 1
    assert not _published(spark, root, tmp_path)


def test_review_for_unknown_product_blocks_publishing(spark, tmp_path):
    root = _variant(spark, tmp_path, product_reviews=lambda rows: rows + [(4, 99, ts("2022-12-01"))])
    assert _gate(spark, root)[("foreign_key", "product_reviews", "product_id")] == 1
    assert not _published(spark, root, tmp_path)


def test_malformed_line_is_quarantined_and_blocks_publishing(spark, tmp_path):
    key = "landing/dt=2022-12-01/orders-000-0000.csv"
    # Made-up dropped lines: a header, one good line and one with 32-bit overflow.
    lines = [(key, 1, "a,b,c,d,e,f,g"), (key, 2, "1,1,2022-12-01,1,10,1,10"), (key, 3, "2,1,2022-12-01,1,10,3000000000,10")]
    root = _variant(spark, tmp_path, csv_drops=lambda rows: rows + lines)
    assert _gate(spark, root)[("malformed", "orders", None)] == 1
    assert not _published(spark, root, tmp_path)


def test_out_of_range_rating_loads_and_shares_need_not_total_100(spark, tmp_path):
    root = _variant(spark, tmp_path, product_reviews=lambda rows: rows + [(6, 1, ts("2022-12-01"))])
    row = reports.run_best_performing_product(spark, root, PARAMS).first()
    shares = [row.pct_one_star_review, row.pct_two_star_review, row.pct_three_star_review,
              row.pct_four_star_review, row.pct_five_star_review]
    assert shares == [25.0, 0.0, 0.0, 0.0, 50.0]
    assert row.tt_review_points == 4


def test_no_orders_and_no_shipments_give_rows_of_zeros(spark, tmp_path):
    root = _variant(spark, tmp_path, customer_orders=lambda rows: [], shipment_deliveries=lambda rows: [])
    holiday = reports.run_agg_public_holiday(spark, root, PARAMS).collect()
    assert len(holiday) == 1 and all(v == 0 for k, v in holiday[0].asDict().items() if k != "ingestion_date")
    ship = reports.run_agg_shipments(spark, root, PARAMS).collect()
    assert [(r.tt_late_shipments, r.tt_undelivered_items) for r in ship] == [(0, 0)]


def test_no_reviews_means_no_report_row_and_no_publishing(spark, tmp_path):
    root = _variant(spark, tmp_path, product_reviews=lambda rows: [])
    assert reports.run_best_performing_product(spark, root, PARAMS).count() == 0
    assert not _published(spark, root, tmp_path)


def test_winner_without_shipped_rows_has_null_shares_and_is_not_published(spark, tmp_path):
    root = _variant(spark, tmp_path, shipment_deliveries=lambda rows: [r for r in rows if r[1] not in (5, 6, 7, 8)])
    row = reports.run_best_performing_product(spark, root, PARAMS).first()
    assert row.pct_late_shipments is None and row.pct_early_shipments is None
    assert not _published(spark, root, tmp_path)


def test_day_missing_from_calendar_is_not_a_holiday(spark, tmp_path):
    root = _variant(spark, tmp_path, dim_dates=lambda rows: [r for r in rows if r[0] != D("2022-01-03")])
    assert reports.run_best_performing_product(spark, root, PARAMS).first().is_public_holiday is False
    assert reports.run_agg_public_holiday(spark, root, PARAMS).first().tt_order_hol_jan == 0


def test_shares_round_half_up_exactly(spark):
    from orderlens.functions.exprs import pct_half_up

    df = spark.createDataFrame([(201, 20000), (1, 8), (2, 3), (1, 200000), (0, 5), (3, 0)], "n bigint, d bigint")
    assert [r[0] for r in df.select(pct_half_up("n", "d")).collect()] == [1.01, 12.5, 66.67, 0.0, 0.0, None]


def test_winner_without_orders_has_null_order_measures(spark, tmp_path):
    root = _variant(
        spark, tmp_path,
        customer_orders=lambda rows: [r for r in rows if r[3] != 1],
        shipment_deliveries=lambda rows: [r for r in rows if r[1] not in (5, 6, 7, 8)],
    )
    row = reports.run_best_performing_product(spark, root, PARAMS).first()
    assert row.product_name == "anvil" and row.tt_review_points == 3
    assert row.most_ordered_day is None and row.is_public_holiday is None
    assert row.pct_late_shipments is None and row.pct_early_shipments is None
    assert not _published(spark, root, tmp_path)


def test_dropped_lines_update_the_facts_before_the_reports(spark, tmp_path):
    # Bolt gets 58 reviews, order 8 moves to a holiday, a shipment of order 5 arrives; two lines are broken.
    lines = [("reviews_data/reviews-1.csv", n, "5,2" if n > 1 else "stars,product") for n in range(1, 60)]
    lines += [
        ("reviews_data/reviews-1.csv", 60, "x,1"),
        ("orders_data/orders-1.csv", 1, "order"),
        ("orders_data/orders-1.csv", 2, "8,2,2022-01-03,1,10,9,90"),
        ("orders_data/orders-1.csv", 3, "5,2,2022-02-30,1,10,9,90"),
        ("shipments_data/shipment_deliveries-1.csv", 1, "shipment"),
        ("shipments_data/shipment_deliveries-1.csv", 2, "10,5,2022-08-23,2022-08-24"),
    ]
    root = _variant(spark, tmp_path, csv_drops=lambda rows: rows + lines + lines[:2])
    base = str(tmp_path / "runs")
    (row,) = runs.report_from_drops(spark, root, base, PARAMS).collect()
    assert (row.product_name, row.tt_review_points, row.pct_five_star_review) == ("bolt", 61, 95.08)
    assert (row.tt_order_hol_jan, row.tt_undelivered_items) == (2, 1)
    assert runs.latest_published_reports(spark, base) is None  # broken lines block publishing
    assert runs.report_from_drops(spark, root, base, PARAMS).collect() == [row]


def test_report_from_drops_without_a_rated_product(spark, tmp_path):
    root = _variant(spark, tmp_path, product_reviews=lambda rows: [])
    (row,) = runs.report_from_drops(spark, root, str(tmp_path / "runs"), PARAMS).collect()
    assert row.product_name is None and row.tt_review_points is None and row.tt_undelivered_items == 2
