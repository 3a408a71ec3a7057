"""Streams end in the batch result whatever the arrival order, split, stops and replays."""

from __future__ import annotations

import uuid

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from orderlens.operators.current import current_orders, current_shipments
from orderlens.operators.holidays import holiday_orders_by_month
from orderlens.operators.products import review_star_counts
from orderlens.params import DEFAULT_PARAMS
from orderlens.sources.tables import read_table
from orderlens.streaming import feeds
from orderlens.streaming.update_log import UpdateLog, feed_stream, run_until_caught_up, start_update_stream
from tests.conftest import assert_same_rows


def _land_in_pieces(df, folder: str, pieces: int) -> list[str]:
    """Write ``df`` as ``pieces`` files in shuffled order, each in its own drop folder."""
    shuffled = df.withColumn("_piece", (F.rand(7) * pieces).cast("int"))
    paths = []
    for i in range(pieces):
        path = f"{folder}/drop-{i:03d}"
        shuffled.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stream_pieces(spark, paths, schema, landing, build, log, checkpoint):
    """Move pieces into the landing folder one run at a time, restarting the query each time."""
    for path in paths:
        spark.read.parquet(path).coalesce(1).write.mode("append").parquet(landing)
        run_until_caught_up(build(feed_stream(spark, landing, schema)), log, checkpoint)


def test_order_upserts_survive_restarts_and_disorder(spark, data_dir, tmp_path):
    orders = read_table(spark, f"{data_dir}/odd", "customer_orders")
    pieces = _land_in_pieces(orders, str(tmp_path / "pieces"), 4)
    log = UpdateLog(str(tmp_path / "log"), current_orders)
    _stream_pieces(
        spark, pieces, orders.schema, str(tmp_path / "landing"),
        lambda s: s, log, str(tmp_path / "cp"),
    )
    assert_same_rows(log.current(spark), current_orders(orders).collect())


def test_replayed_batch_is_not_applied_twice(spark, data_dir, tmp_path):
    ships = read_table(spark, f"{data_dir}/odd", "shipment_deliveries")
    landing = str(tmp_path / "landing")
    ships.repartition(3).write.parquet(landing)
    log = UpdateLog(str(tmp_path / "log"), current_shipments)
    checkpoint = str(tmp_path / "cp")
    failed = {"done": False}

    def failing_sink(batch, epoch_id):
        # Write the batch, then fail before the epoch commits, as a lost driver would.
        log.write_batch(batch, epoch_id)
        if not failed["done"]:
            failed["done"] = True
            raise RuntimeError("stopped after writing, before commit")

    stream = feed_stream(spark, landing, ships.schema, 1)
    query = (
        stream.writeStream.foreachBatch(failing_sink)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    with pytest.raises(StreamingQueryException):
        query.awaitTermination()
    assert failed["done"]
    run_until_caught_up(stream, log, checkpoint)
    assert_same_rows(log.current(spark), current_shipments(ships).collect())


def test_holiday_counts_follow_corrections(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    orders = read_table(spark, root, "customer_orders")
    dates = read_table(spark, root, "dim_dates")
    pieces = _land_in_pieces(orders, str(tmp_path / "pieces"), 3)
    log = UpdateLog(str(tmp_path / "log"), current_orders)
    p = DEFAULT_PARAMS
    _stream_pieces(
        spark, pieces, orders.schema, str(tmp_path / "landing"),
        lambda s: s.select("order_id", "order_date", "ingested_at"), log, str(tmp_path / "cp"),
    )
    expected = holiday_orders_by_month(current_orders(orders), dates, p.window_start, p.window_end)
    found = holiday_orders_by_month(log.current(spark), dates, p.window_start, p.window_end)
    assert_same_rows(found, expected.collect())


def test_star_counts_count_identical_rows_across_batches(spark, data_dir, tmp_path):
    reviews = read_table(spark, f"{data_dir}/odd", "product_reviews")
    doubled = reviews.unionByName(reviews)
    pieces = _land_in_pieces(doubled, str(tmp_path / "pieces"), 3)
    log = UpdateLog(str(tmp_path / "log"), feeds.merge_star_counts)
    _stream_pieces(
        spark, pieces, reviews.schema, str(tmp_path / "landing"), feeds.star_counts, log, str(tmp_path / "cp")
    )
    assert_same_rows(log.current(spark), review_star_counts(doubled).collect())


def test_job_resumes_from_its_work_folder(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    work = str(tmp_path / f"work-{uuid.uuid4().hex[:6]}")
    first = feeds.run_stream_order_arrivals_by_hour(spark, root, work_dir=work).collect()
    again = feeds.run_stream_order_arrivals_by_hour(spark, root, work_dir=work).collect()
    assert sorted(first) == sorted(again)
    assert sum(r.rows for r in first) == read_table(spark, root, "customer_orders").count()


def test_watermarked_daily_counts_do_not_depend_on_batches(spark, data_dir, tmp_path):
    import datetime as dt

    from orderlens.streaming.watermark import DailyOrdersWithWatermark, process_daily_orders_with_watermark

    orders = read_table(spark, f"{data_dir}/odd", "customer_orders")
    rows = [(r.order_id, r.order_date, r.ingested_at.date()) for r in orders.collect()]
    late = lambda r: r[1] is None or (r[2] - r[1]).days > 7
    expected = {}
    for r in rows:
        on_time, too_late = expected.setdefault(r[1], (set(), []))
        (too_late.append if late(r) else on_time.add)(r[0])
    mark = max(r[2] for r in rows) - dt.timedelta(days=7)
    expected = {(d, len(a), len(b), d is not None and d < mark) for d, (a, b) in expected.items()}
    assert sum(x[2] for x in expected) > 0

    # One order dated far in the future, made up for the test, adds its own day and changes no other.
    future = orders.limit(1).withColumn("order_date", F.lit(dt.date(2202, 1, 1)))
    for name, pieces, feed in (("one", 1, orders), ("many", 5, orders), ("future", 3, future.unionByName(orders))):
        feed.repartition(pieces).write.parquet(str(tmp_path / name / "landing"))
        sink = DailyOrdersWithWatermark(str(tmp_path / name / "out"), 7)
        stream = feed_stream(spark, str(tmp_path / name / "landing"), orders.schema, max_files_per_trigger=1)
        process_daily_orders_with_watermark(stream, sink, str(tmp_path / name / "cp"))
        found = {tuple(r) for r in sink.daily_counts(spark).collect()}
        assert {r for r in found if r[0] != dt.date(2202, 1, 1)} == expected
        assert sink.rows(spark).count() == feed.count()


def test_compacted_log_reads_the_same_current_state(spark, data_dir, tmp_path):
    orders = read_table(spark, f"{data_dir}/odd", "customer_orders")
    pieces = _land_in_pieces(orders, str(tmp_path / "pieces"), 4)
    log = UpdateLog(str(tmp_path / "log"), current_orders)
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "cp")
    _stream_pieces(spark, pieces[:2], orders.schema, landing, lambda s: s, log, checkpoint)
    first = log.compact(spark)
    assert log.latest_compaction(spark) == first
    _stream_pieces(spark, pieces[2:], orders.schema, landing, lambda s: s, log, checkpoint)
    assert_same_rows(log.current(spark), current_orders(orders).collect())
    log.compact(spark)
    assert log.latest_compaction(spark) > first
    assert_same_rows(log.current(spark), current_orders(orders).collect())


def test_stream_compacts_its_log_and_keeps_no_state(spark, data_dir, tmp_path):
    orders = read_table(spark, f"{data_dir}/odd", "customer_orders")
    orders.repartition(6).write.parquet(str(tmp_path / "landing"))
    log = UpdateLog(str(tmp_path / "log"), feeds.merge_order_landings, compact_every=2)
    stream = feeds.order_landings(feed_stream(spark, str(tmp_path / "landing"), orders.schema, 1))
    query = start_update_stream(stream, log, str(tmp_path / "cp"))
    query.awaitTermination()
    assert all(not batch["stateOperators"] for batch in query.recentProgress)
    assert log.latest_compaction(spark) == 3
    # A reader sees each row once, whether compacted or not.
    assert_same_rows(log.current(spark), feeds.merge_order_landings(feeds.order_landings(orders)).collect())
