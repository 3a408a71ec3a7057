"""Exactly-once output for streams that keep one row per key up to date.

A stream needs no state store here. ``UpdateLog`` is its ``foreachBatch`` sink: each micro-batch is merged to one row per key
by itself and written to its own ``epoch=<id>`` folder with overwrite, so a micro-batch replayed after a failure rewrites the
same folder instead of adding to it. Reading the log merges the rows of all epochs in the same way. The merge must give the
same result for any order and split of its rows, such as the latest row or a sum.

Restarting a query from its checkpoint resumes from the last committed offsets; together with the idempotent sink this
neither loses nor double-applies a row.

Every ``compact_every`` micro-batches, the merged rows of all earlier epochs are written beside the log
(``<log>__compacted/upto=E``); readers start from the newest committed compaction and apply only the epochs after it.
Nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from orderlens.sources.tables import table_path

EPOCH = "epoch"


class UpdateLog:
    """A folder of per-epoch rows written by one streaming query.

    ``merge`` turns rows of the stream into one row per key with the same columns.
    """

    def __init__(self, path: str, merge: Callable[[DataFrame], DataFrame], compact_every: int = 100):
        self.path = path.rstrip("/")
        self.merge = merge
        self.compact_every = compact_every

    def write_batch(self, batch: DataFrame, epoch_id: int) -> None:
        """``foreachBatch`` sink: replace the folder of this epoch with the batch's merged rows."""
        if epoch_id and epoch_id % self.compact_every == 0:
            self.compact(batch.sparkSession, epoch_id - 1)  # these epochs are committed and won't be replayed
        self.merge(batch).write.mode("overwrite").parquet(f"{self.path}/{EPOCH}={epoch_id}")

    def changes(self, spark: SparkSession, schema: T.StructType | None = None) -> DataFrame:
        """Every written row with its ``epoch``; empty (with ``schema``) before any batch."""
        try:
            return spark.read.parquet(self.path)
        except AnalysisException:
            if schema is None:
                raise
            empty = T.StructType(list(schema.fields) + [T.StructField(EPOCH, T.IntegerType())])
            return spark.createDataFrame([], empty)

    @property
    def compacted_path(self) -> str:
        return f"{self.path}__compacted"

    def latest_compaction(self, spark: SparkSession) -> int | None:
        """The epoch of the newest committed compaction, if any."""
        fs, folder = _fs(spark, self.compacted_path)
        if not fs.exists(folder):
            return None
        done = [
            int(st.getPath().getName().split("=", 1)[1])
            for st in fs.listStatus(folder)
            if st.isDirectory()
            and st.getPath().getName().startswith("upto=")
            and fs.exists(jvm_path(spark, f"{st.getPath().toString()}/_SUCCESS"))
        ]
        return max(done) if done else None

    def current(self, spark: SparkSession, schema: T.StructType | None = None, upto: int | None = None) -> DataFrame:
        """The merged row of every key, as of epoch ``upto`` if given."""
        changes = self.changes(spark, schema)
        if upto is not None:
            changes = changes.where(changes[EPOCH] <= upto)
        compacted = self.latest_compaction(spark)
        if compacted is None:
            return self.merge(changes.drop(EPOCH))
        base = spark.read.parquet(f"{self.compacted_path}/upto={compacted}")
        return self.merge(base.unionByName(changes.where(changes[EPOCH] > compacted).drop(EPOCH)))

    def compact(self, spark: SparkSession, upto: int | None = None) -> int | None:
        """Write the merged rows as of epoch ``upto``, the newest by default; returns the newest compacted epoch."""
        if upto is None:
            upto = self.changes(spark).agg(F.max(EPOCH)).first()[0]
        compacted = self.latest_compaction(spark)
        if upto is None or (compacted is not None and compacted >= upto):
            return compacted
        self.current(spark, upto=upto).write.mode("overwrite").parquet(f"{self.compacted_path}/upto={upto}")
        return upto


def feed_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a Parquet feed as a stream.

    ``path`` is a folder that new files land in, or one Parquet file: a file is read
    through its folder with a file-name filter, since stream sources list folders.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, _, name = path.rstrip("/").rpartition("/")
    if name.endswith(".parquet") and not _is_dir(spark, path):
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one of the tables under ``root``, with the schema of its batch form."""
    path = table_path(root, name)
    return feed_stream(spark, path, spark.read.parquet(path).schema, max_files_per_trigger)


def start_update_stream(
    stream: DataFrame, log: UpdateLog, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start writing ``stream`` to ``log``."""
    writer = stream.writeStream.foreachBatch(log.write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_until_caught_up(stream: DataFrame, log: UpdateLog, checkpoint: str) -> None:
    """Process everything available now, then stop; a later run resumes from ``checkpoint``."""
    query = start_update_stream(stream, log, checkpoint, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def jvm_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    hadoop_path = jvm_path(spark, path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _fs(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()
