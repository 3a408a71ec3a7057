"""Laws that relate queries to each other, and checks on the physical plans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from orderlens.operators.current import current_orders, current_shipments
from orderlens.operators.holidays import MONTH_COLUMNS
from orderlens.params import ReportParams
from orderlens.plans import reports, runs
from orderlens.sinks.csv_export import read_report_csv, write_report_csv
from orderlens.sources.tables import read_table
from tests.conftest import assert_same_rows


def _plan(df) -> str:
    """The executed physical plan; for an adaptive plan, only its final form."""
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_holiday_report_months_sum_to_monthly_counts(spark, data_dir):
    root = f"{data_dir}/odd"
    report = reports.run_agg_public_holiday(spark, root).first()
    by_month = reports.run_holiday_orders_by_month(spark, root).agg(F.sum("orders")).first()[0]
    assert sum(report[c] for c in MONTH_COLUMNS) == by_month
    by_year = reports.run_holiday_orders_by_year_month(spark, root).agg(F.sum("orders")).first()[0]
    assert by_year == by_month


def test_late_dates_never_exceed_late_rows(spark, data_dir):
    root = f"{data_dir}/odd"
    dates = reports.run_late_shipment_count(spark, root).first()[0]
    rows = reports.run_late_shipment_rows(spark, root).first()[0]
    assert dates <= rows


def test_top_ranked_product_is_the_best_product(spark, data_dir):
    root = f"{data_dir}/odd"
    top = reports.run_top_products_by_review_sum(spark, root).where("rank = 1").first()
    best = reports.run_best_product(spark, root).first()
    assert (top.product_id, top.review_points_sum) == (best.product_id, best.review_points_sum)


def test_current_state_is_idempotent_and_order_free(spark, data_dir):
    orders = read_table(spark, f"{data_dir}/odd", "customer_orders")
    once = current_orders(orders)
    assert_same_rows(current_orders(once), once.collect())
    assert_same_rows(current_orders(orders.unionByName(orders.sample(0.3, seed=3))), once.collect())
    assert_same_rows(current_orders(orders.repartition(13, F.rand(1))), once.collect())
    assert once.count() == orders.select("order_id").distinct().count()
    ships = read_table(spark, f"{data_dir}/odd", "shipment_deliveries")
    assert_same_rows(current_shipments(current_shipments(ships)), current_shipments(ships).collect())


def test_reports_do_not_depend_on_partitioning(spark, data_dir):
    root = f"{data_dir}/odd"
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        narrow = reports.run_best_performing_product(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_same_rows(reports.run_best_performing_product(spark, root), narrow)


def test_report_csv_round_trip(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    params = ReportParams(ingestion_date=dt.date(2022, 11, 12))
    report = reports.run_best_performing_product(spark, root, params)
    write_report_csv(report, str(tmp_path / "bpp"))
    assert_same_rows(read_report_csv(spark, str(tmp_path / "bpp"), report), report.collect())
    odd_names = spark.createDataFrame([('a"b,c', " padded ", "two\nlines")], "a string, b string, c string")
    write_report_csv(odd_names, str(tmp_path / "names"))
    text = next((tmp_path / "names").glob("*.csv")).read_text()
    assert text.splitlines()[1].startswith('"a""b,c", padded ,"two')
    assert_same_rows(read_report_csv(spark, str(tmp_path / "names"), odd_names), odd_names.collect())


def test_plans_stay_on_the_jvm_and_scan_orders_once(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    df = reports.run_agg_public_holiday(spark, root)
    df.collect()
    plan = _plan(df)
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("customer_orders.parquet") == 1
    assert "BroadcastHashJoin" in plan


def test_current_state_drops_superseded_rows_before_the_shuffle(spark, data_dir):
    df = current_orders(read_table(spark, f"{data_dir}/sf0.001", "customer_orders"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_shipment_report_joins_once(spark, data_dir):
    df = reports.run_agg_shipments(spark, f"{data_dir}/sf0.001")
    df.collect()
    plan = _plan(df)
    assert plan.count("SortMergeJoin") + plan.count("BroadcastHashJoin") + plan.count("ShuffledHashJoin") == 1


def test_dirty_inputs_do_not_commit_or_publish(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    load = runs.extract_load(spark, root, str(tmp_path / "staging")).collect()
    assert not any(r.committed for r in load)
    assert not any(p.name.startswith("_COMMITTED") for run in (tmp_path / "staging").iterdir() for p in run.iterdir())
    daily = runs.daily_report(spark, root, str(tmp_path / "runs")).collect()
    assert not any(r.published for r in daily)
    assert not (tmp_path / "runs" / "published").exists()
    assert runs.latest_published_reports(spark, str(tmp_path / "runs")) is None


def test_bucketed_staging_removes_join_shuffles(spark, data_dir, tmp_path):
    from orderlens.operators.shipments import agg_shipments, late_shipments

    root = f"{data_dir}/odd"
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        tag = tmp_path.name.replace("-", "_")
        orders = runs._write_bucketed(
            current_orders(read_table(spark, root, "customer_orders")),
            str(tmp_path / "orders"), f"t_{tag}_orders", "order_id", 8,
        )
        ships = runs._write_bucketed(
            current_shipments(read_table(spark, root, "shipment_deliveries")),
            str(tmp_path / "ships"), f"t_{tag}_ships", "order_id", 8,
        )
        late = late_shipments(ships, orders)
        late.collect()
        assert "SortMergeJoin" in _plan(late) and "Exchange" not in _plan(late)
        report = agg_shipments(ships, orders, 6, dt.date(2022, 9, 5), 15)
        report.collect()
        assert _plan(report).count("Exchange hashpartitioning") == 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_rerun_gives_the_same_output(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    first = runs.extract_load(spark, root, str(tmp_path / "a")).collect()
    again = runs.extract_load(spark, root, str(tmp_path / "a")).collect()
    assert sorted(first) == sorted(again)
    params = ReportParams(ingestion_date=dt.date(2022, 11, 12))
    one = runs.run_export_report_csv(spark, root, params, target=str(tmp_path / "x")).collect()
    two = runs.run_export_report_csv(spark, root, params, target=str(tmp_path / "y")).collect()
    assert sorted(one) == sorted(two)
    for name in ("agg_public_holiday", "agg_shipments", "best_performing_product"):
        assert (tmp_path / "x" / name).is_dir()
        text_x = next((tmp_path / "x" / name).glob("*.csv")).read_text()
        text_y = next((tmp_path / "y" / name).glob("*.csv")).read_text()
        assert text_x == text_y


def test_gate_counts_equal_the_listing_checks(spark, data_dir):
    from orderlens.plans import checks, landing

    root = f"{data_dir}/odd"
    gate = {(r.rule, r.table_name, r.column_name): r.violations for r in checks.run_validation_gate(spark, root).collect()}
    nulls = {}
    for r in checks.run_required_column_nulls(spark, root).collect():
        nulls[r.table_name] = nulls.get(r.table_name, 0) + r.null_rows
    for table, n in nulls.items():
        assert gate[("not_null", table, None)] == n
    keys = {}
    for r in checks.run_dimension_key_violations(spark, root).collect():
        keys[r.table_name] = keys.get(r.table_name, 0) + 1
    for table in ("dim_customers", "dim_addresses", "dim_products", "dim_dates"):
        assert gate[("primary_key", table, None)] == keys.get(table, 0)
    assert gate[("foreign_key", "customer_orders", "product_id")] == checks.run_orphan_order_products(spark, root).count()
    assert gate[("foreign_key", "customer_orders", "customer_id")] == checks.run_orphan_order_customers(spark, root).count()
    review_rows = checks.run_orphan_review_products(spark, root).agg(F.sum("review_rows")).first()[0] or 0
    assert gate[("foreign_key", "product_reviews", "product_id")] == review_rows
    assert gate[("foreign_key", "shipment_deliveries", "order_id")] == checks.run_orphan_shipment_orders(spark, root).count()
    quarantined = landing.run_quarantine_malformed_lines(spark, root)
    for feed in ("orders", "reviews", "shipment_deliveries"):
        assert gate[("malformed", feed, None)] == quarantined.where(F.col("feed") == feed).count()
