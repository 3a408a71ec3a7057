"""One alert for each order that becomes overdue with nothing shipped, from the orders and shipments feeds as streams.

One streaming query reads both feeds. Every micro-batch ``N`` writes one row per order to an ``epoch=N`` folder with
overwrite, so a replayed batch changes nothing. When the query has caught up, ``raise_alerts`` merges the new rows into the
orders still waiting and decides those whose time has come. The result of a catch-up is the same however its rows were
cut into batches. Each decision is committed with a marker: a stopped one leaves no trace and is made again by the next run.

A decided order leaves the waiting rows. Only its id is kept, so that rows landing later can't raise a second alert.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.params import DEFAULT_PARAMS, ReportParams
from orderlens.session import new_work_dir
from orderlens.sinks.commit import COMMITTED, marked_runs, new_version
from orderlens.streaming.update_log import EPOCH, table_stream

DECIDED = "overdue"
ORDER_COLUMNS = ("customer_id", "product_id", "order_date")
SECONDS_PER_DAY = 86_400
EVENTS = "order_id long, ordered_at timestamp, customer_id long, product_id long, order_date date, shipped_at timestamp, seen_at timestamp"


def order_events(orders: DataFrame) -> DataFrame:
    """Order rows as events: ``ordered_at`` is when the row landed."""
    seen = F.col("ingested_at")
    return orders.select("order_id", seen.alias("ordered_at"), *ORDER_COLUMNS, F.lit(None).cast("timestamp").alias("shipped_at"), seen.alias("seen_at"))


def shipment_events(shipments: DataFrame) -> DataFrame:
    """Shipment rows as events: ``shipped_at`` is when a row with a shipment or delivery date landed."""
    seen = F.col("ingested_at")
    moved = F.col("shipment_date").isNotNull() | F.col("delivery_date").isNotNull()
    return shipments.select(
        "order_id", F.lit(None).cast("timestamp").alias("ordered_at"),
        *[F.lit(None).cast(kind).alias(c) for c, kind in zip(ORDER_COLUMNS, ("long", "long", "date"), strict=True)],
        F.when(moved, seen).alias("shipped_at"), seen.alias("seen_at"),
    )


def merge_events(events: DataFrame) -> DataFrame:
    """One row per order: its first version, when it first shipped and when it was last heard of; the same for any order of rows."""
    return events.groupBy("order_id").agg(
        F.min("ordered_at").alias("ordered_at"), *[F.min_by(c, "ordered_at").alias(c) for c in ORDER_COLUMNS],
        F.min("shipped_at").alias("shipped_at"), F.max("seen_at").alias("seen_at"),
    )


def alert_time(overdue_days: int) -> Column:
    """The start of the UTC day ``overdue_days`` after the order date, or when the order landed if that is later."""
    due = F.timestamp_seconds(F.unix_date(F.date_add("order_date", overdue_days)).cast("long") * SECONDS_PER_DAY)
    return F.when(F.col("order_date").isNotNull(), F.greatest(due, F.col("ordered_at")))


class OverdueAlerts:
    """The ``foreachBatch`` sink, the decisions and the alerts of one pair of feeds, all under ``path``."""

    def __init__(self, path: str, overdue_days: int):
        self.path = path.rstrip("/")
        self.overdue_days = overdue_days

    def write_batch(self, batch: DataFrame, epoch_id: int) -> None:
        """``foreachBatch`` sink: one row per order of this batch."""
        merge_events(batch).write.mode("overwrite").parquet(f"{self.path}/events/{EPOCH}={epoch_id}")

    def _decisions(self, spark: SparkSession, name: str) -> DataFrame | None:
        """Table ``name`` of all committed decisions."""
        versions = list(marked_runs(spark, self.path, DECIDED, COMMITTED))
        return spark.read.parquet(*[f"{v}/{name}" for v in versions]) if versions else None

    def raise_alerts(self, spark: SparkSession) -> None:
        """Decide every order that shipped in time or whose alert is due by the newest landing time of either feed."""
        events = spark.read.schema(f"{EVENTS}, {EPOCH} int").parquet(f"{self.path}/events")
        newest = next(marked_runs(spark, self.path, DECIDED, COMMITTED), None)
        read_to, clock = spark.read.parquet(f"{newest}/progress").first() if newest else (-1, None)
        new = events.where(F.col(EPOCH) > read_to)
        last_epoch, seen = new.agg(F.max(EPOCH), F.unix_micros(F.max("seen_at"))).first()
        if last_epoch is None:
            return
        clock = max(c for c in (clock, seen) if c is not None)

        waiting = new.where("order_id is not null").drop(EPOCH)
        if newest:
            waiting = waiting.join(self._decisions(spark, "rows").select("order_id"), "order_id", "left_anti")
            waiting = waiting.unionByName(spark.read.parquet(f"{newest}/waiting"))
        orders = merge_events(waiting).withColumn("alerted_at", alert_time(self.overdue_days))
        shipped = F.coalesce(F.col("shipped_at") <= F.col("alerted_at"), F.lit(False))
        due = F.col("alerted_at") <= F.timestamp_micros(F.lit(clock).cast("long"))
        undated = F.col("ordered_at").isNotNull() & F.col("order_date").isNull()
        version = new_version(spark, self.path, DECIDED)
        orders = version.write(orders.withColumn("decided", F.coalesce(undated | shipped | due, F.lit(False))).withColumn("overdue", ~shipped & ~undated), "merged")
        version.write(orders.where("not decided").drop("alerted_at", "decided", "overdue"), "waiting")
        version.write(spark.range(1).select(F.lit(last_epoch).alias("epoch"), F.lit(clock).cast("long").alias("clock")), "progress")
        version.commit(orders.where("decided").select("order_id", *ORDER_COLUMNS, "alerted_at", "overdue"))

    def alerts(self, spark: SparkSession) -> DataFrame:
        """Every alert raised so far."""
        decided = self._decisions(spark, "rows")
        if decided is None:
            decided = merge_events(spark.createDataFrame([], EVENTS)).withColumns({"alerted_at": F.col("seen_at"), "overdue": F.lit(True)})
        return decided.where("overdue").select("order_id", *ORDER_COLUMNS, "alerted_at")


def watch_overdue_orders(orders: DataFrame, shipments: DataFrame, sink: OverdueAlerts, checkpoint: str) -> DataFrame:
    """Read what is available on both streams, raise the alerts that are due and return all; resumes from ``checkpoint``."""
    spark = orders.sparkSession
    events = reduce(DataFrame.unionByName, [order_events(orders), shipment_events(shipments)])
    query = events.writeStream.foreachBatch(sink.write_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    sink.raise_alerts(spark)
    return sink.alerts(spark)


def run_overdue_order_alerts(
    spark: SparkSession, root: str, params: ReportParams | None = None, work_dir: str | None = None
) -> DataFrame:
    """Stream both feeds to their end and return one alert per order that became overdue with nothing shipped."""
    work = work_dir or new_work_dir(spark, "overdue-orders")
    sink = OverdueAlerts(f"{work}/out", (params or DEFAULT_PARAMS).overdue_days)
    return watch_overdue_orders(table_stream(spark, root, "customer_orders"), table_stream(spark, root, "shipment_deliveries"), sink, f"{work}/checkpoint")
