"""Daily order counts from a stream, with a lateness allowance and late rows set aside.

Each row is judged by its own landing day: it is too late when it landed more than
``allowance_days`` after its order date. How the feed is cut into micro-batches therefore
changes nothing, and a backfill finds the same late rows as a stream that ran all along. Rows without
an order date are set aside, too. A day is final once the greatest landing day seen is more
than the allowance after it, so an order dated far in the future finalises nothing.

Every micro-batch ``N`` writes its rows to an ``epoch=N`` folder with overwrite, so a batch
replayed after a failure leaves the same output. No state is kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.exprs import utc_date
from orderlens.params import DEFAULT_PARAMS, ReportParams
from orderlens.session import new_work_dir
from orderlens.streaming.update_log import EPOCH, table_stream


class DailyOrdersWithWatermark:
    """The ``foreachBatch`` sink and the readers of one watermarked daily-count stream."""

    def __init__(self, path: str, allowance_days: int):
        self.path = path.rstrip("/")
        self.allowance_days = allowance_days

    def write_batch(self, batch: DataFrame, epoch_id: int) -> None:
        """``foreachBatch`` sink: keep every row with its landing day and whether it is too late."""
        landed = utc_date("ingested_at")
        late = F.date_diff(landed, "order_date") > self.allowance_days
        batch.select(
            "order_id", "order_date", landed.alias("landed"), F.coalesce(late, F.lit(True)).alias("too_late")
        ).write.mode("overwrite").parquet(f"{self.path}/rows/{EPOCH}={epoch_id}")

    def rows(self, spark: SparkSession) -> DataFrame:
        """Every row received: order, order date, landing day and ``too_late``."""
        return spark.read.parquet(f"{self.path}/rows").drop(EPOCH)

    def watermark(self, spark: SparkSession) -> dt.date | None:
        """Days before this one are final: the greatest landing day minus the allowance."""
        latest = self.rows(spark).agg(F.max("landed")).first()[0]
        return None if latest is None else latest - dt.timedelta(days=self.allowance_days)

    def daily_counts(self, spark: SparkSession) -> DataFrame:
        """Per order date: distinct on-time orders, too-late rows and whether the day is final.

        Rows without an order date are counted under a null date, which is never final.
        """
        mark = self.watermark(spark)
        final = F.coalesce(F.col("order_date") < F.lit(mark), F.lit(False))
        return (
            self.rows(spark)
            .groupBy("order_date")
            .agg(
                F.count_distinct(F.when(~F.col("too_late"), F.col("order_id"))).alias("orders"),
                F.count_if("too_late").alias("too_late_rows"),
            )
            .withColumn("finalized", final)
        )


def process_daily_orders_with_watermark(stream: DataFrame, sink: DailyOrdersWithWatermark, checkpoint: str) -> None:
    """Process everything available on ``stream`` into ``sink``; resumes from ``checkpoint``."""
    query = (
        stream.writeStream.foreachBatch(sink.write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_stream_daily_orders_with_watermark(
    spark: SparkSession, root: str, params: ReportParams | None = None, work_dir: str | None = None
) -> DataFrame:
    """Stream the orders feed into daily counts with a ``lateness_days`` allowance."""
    p = params or DEFAULT_PARAMS
    work = work_dir or new_work_dir(spark, "stream-daily-orders")
    sink = DailyOrdersWithWatermark(f"{work}/out", p.lateness_days)
    process_daily_orders_with_watermark(table_stream(spark, root, "customer_orders"), sink, f"{work}/checkpoint")
    return sink.daily_counts(spark)
