"""All-or-nothing runs over a shared folder.

No transaction spans several Parquet tables, so each run writes every table into its own
new folder and writes a marker file last. A run without its marker is incomplete and is
ignored by readers, who take the newest marked run; a stopped run therefore leaves no
partial output visible, and the previous run stays current.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

COMPLETED = "_COMPLETED"
COMMITTED = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def new_run_dir(base: str, label: str) -> str:
    """A new run folder under ``base``; names sort by start time."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{base.rstrip('/')}/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def write_marker(spark: SparkSession, run_dir: str, marker: str = COMPLETED) -> None:
    """Write the empty marker file that makes a run folder visible to readers."""
    fs, path = _fs(spark, f"{run_dir.rstrip('/')}/{marker}")
    fs.create(path, True).close()


def has_marker(spark: SparkSession, run_dir: str, marker: str = COMPLETED) -> bool:
    """Whether a run folder carries the marker."""
    fs, path = _fs(spark, f"{run_dir.rstrip('/')}/{marker}")
    return bool(fs.exists(path))


def marked_runs(spark: SparkSession, base: str, label: str, marker: str = COMPLETED) -> Iterator[str]:
    """The run folders under ``base`` whose marker exists, newest first."""
    fs, path = _fs(spark, base)
    if not fs.exists(path):
        return
    runs = sorted(
        (s.getPath().toString() for s in fs.listStatus(path) if s.isDirectory()),
        reverse=True,
    )
    for run in runs:
        if run.rsplit("/", 1)[-1].startswith(f"{label}-") and has_marker(spark, run, marker):
            yield run


def latest_marked_run(spark: SparkSession, base: str, label: str, marker: str = COMPLETED) -> str | None:
    """The newest run folder under ``base`` whose marker exists, or None."""
    return next(marked_runs(spark, base, label, marker), None)


class Version:
    """A new version of a kept table: working tables can be written beside it, and readers see it once it is committed."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` into the version's folder and read it back, which cuts its lineage."""
        df.write.mode("errorifexists").parquet(f"{self.path}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def commit(self, rows: DataFrame) -> DataFrame:
        """Make ``rows`` the table's newest version."""
        written = self.write(rows, "rows")
        write_marker(self.spark, self.path, COMMITTED)
        return written


def new_version(spark: SparkSession, base: str, table: str) -> Version:
    return Version(spark, new_run_dir(base, table))


def committed_rows(spark: SparkSession, base: str, table: str) -> DataFrame | None:
    """The newest committed version of ``table`` under ``base``; None before the first."""
    version = latest_marked_run(spark, base, table, COMMITTED)
    return None if version is None else spark.read.parquet(f"{version}/rows")
