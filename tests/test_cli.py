"""The command line runs queries, the load and the daily run against a table folder."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlens.__main__ import available_queries, main
from orderlens.contracts import DIMENSION_KEYS
from orderlens.plans.runs import published_base
from orderlens.sinks.commit import marked_runs
from tests.conftest import SOURCE_TABLES
from tests.test_files import _land


def test_every_job_is_reachable_by_name():
    names = available_queries()
    for name in ("agg_public_holiday", "agg_shipments", "best_performing_product", "daily_report_run",
                 "stream_order_upserts", "stream_daily_orders_with_watermark", "load_orders_csv"):
        assert name in names
    assert "until_caught_up" not in names and "daily_orders_with_watermark" not in names


def test_query_writes_its_result(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    out = str(tmp_path / "best")
    main(["query", "best_product", "--root", root, "--out", out], spark)
    assert spark.read.parquet(out).count() == 1


def test_query_takes_report_parameters(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    row = main(["query", "agg_shipments", "--root", root, "--ingestion-date", "2022-11-12",
                "--overdue-days", "100000"], spark).first()
    assert str(row.ingestion_date) == "2022-11-12" and row.tt_undelivered_items == 0


def test_load_from_a_landing_folder(spark, data_dir, tmp_path):
    summary = main(["load", "--root", f"{data_dir}/sf0.001", "--base", str(tmp_path / "staging"),
                    "--landing", _land(tmp_path)], spark).collect()
    by_table = {r.table_name: r for r in summary}
    assert by_table["orders"].staged_rows == 2 and by_table["reviews"].rejected_rows == 1


def test_daily_run_command(spark, data_dir, tmp_path):
    summary = main(["daily-run", "--root", f"{data_dir}/sf0.001", "--base", str(tmp_path / "runs"),
                    "--ingestion-date", "2022-11-12"], spark).collect()
    assert sorted(r.report_name for r in summary) == ["agg_public_holiday", "agg_shipments", "best_performing_product"]
    assert all(str(r.ingestion_date) == "2022-11-12" for r in summary)
    assert any(p.name.startswith("daily-") for p in (tmp_path / "runs").iterdir())


def test_update_keeps_the_last_good_dimensions_and_merges_once(spark, data_dir, tmp_path):
    root, base = str(tmp_path / "tables"), str(tmp_path / "kept")
    for name in SOURCE_TABLES:  # a load is only committed if no dimension key repeats
        rows = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        if key := DIMENSION_KEYS.get(name):
            rows = rows.withColumn(key, F.trim(key).cast(rows.schema[key].dataType)).dropDuplicates([key])
        rows.write.parquet(f"{root}/{name}.parquet")
    good, bad = _clean(tmp_path / "good"), _land(tmp_path)
    log = [main(["update", "--root", root, "--base", base, "--landing", landing], spark).collect() for landing in (bad, good, bad)]
    assert [len(rows) for rows in log] == [3, 6, 9]
    later = [r for r in log[2] if r.started > min(x.started for x in log[2])]
    assert all(r.landed_rows == r.added_rows == r.changed_rows == 0 and r.kept_rows > 0 for r in later)
    assert len(list(marked_runs(spark, published_base(base), "daily"))) == 2  # none before the first good load


def _clean(folder) -> str:
    (folder / "reviews").mkdir(parents=True)
    (folder / "reviews" / "reviews-1.csv").write_text("review,product_id\n5,1\n")
    return str(folder)
