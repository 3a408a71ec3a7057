"""Dimension snapshots: copy the four source dimensions into staging and record key health."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from orderlens.contracts import DIMENSION_KEYS
from orderlens.operators.quality import key_health
from orderlens.params import ReportParams
from orderlens.session import new_work_dir
from orderlens.sources.tables import read_table

HEALTH_TABLE = "_key_health"
HEALTH_COLUMNS = ("table_name", "rows", "distinct_keys", "duplicate_keys", "null_keys", "key_ok")


def snapshot_dimensions(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Write a full copy of each dimension under ``target`` and return its key health.

    Health is measured on the written copies, so it describes exactly what staging holds.
    A dimension whose ``key_ok`` is false is unusable; the health table (which also counts
    the rows with a null or shared key) is written next to the copies for the load step.
    """
    health = []
    for name, key in DIMENSION_KEYS.items():
        read_table(spark, root, name).write.mode("errorifexists").parquet(f"{target}/{name}")
        health.append(key_health(spark.read.parquet(f"{target}/{name}"), name, key))
    reduce(DataFrame.unionByName, health).write.mode("errorifexists").parquet(f"{target}/{HEALTH_TABLE}")
    return spark.read.parquet(f"{target}/{HEALTH_TABLE}")


def run_snapshot_dimensions(spark: SparkSession, root: str, params: ReportParams | None = None) -> DataFrame:
    """Snapshot the dimensions into a fresh staging folder and report their key health."""
    return snapshot_dimensions(spark, root, new_work_dir(spark, "dimension-snapshot")).select(*HEALTH_COLUMNS)
