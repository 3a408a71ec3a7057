"""Spark session and shared storage locations.

Jobs that cut lineage or stream write under the folder the cluster names in
``spark.checkpoint.dir``. Without that setting such jobs stop with an error that names it; all
others run on any installation.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    app_name: str = "orderlens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session configured for these jobs.

    Adaptive execution re-plans joins and coalesces partitions at run time; the session
    time zone is UTC because feed timestamps are UTC instants.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``, if it names one."""
    return spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the shared checkpoint folder for one run's outputs."""
    root = checkpoint_dir(spark)
    if not root:
        raise ValueError(f"this job writes intermediate tables: set {CHECKPOINT_CONF} to a folder that all executors share")
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
