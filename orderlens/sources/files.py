"""Dropped CSV objects read straight from a landing folder or bucket prefix.

``list_objects`` lists the objects under a prefix with their sizes, without reading them.
``read_csv_objects`` turns the objects into the same ``(object_key, line_number, line)``
rows as the ``csv_drops`` table, so the line parser, quarantine and manifest apply to files
unchanged. Keys are made relative to the given prefix.

Objects are read with Spark's splittable line reader, so a large object is spread over
many tasks. Line numbers come from the file block each line was read from: lines are
counted per block, a running sum over a file's blocks (in block order) gives each block's
first line number, and a line's position inside its block completes it. Lines are split on
'\n' only; a carriage return stays part of its line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def list_objects(spark: SparkSession, uri: str, pattern: str = "*.csv") -> DataFrame:
    """Every object under ``uri`` matching ``pattern``: (path, length, modificationTime)."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .load(uri)
        .select("path", "length", "modificationTime")
    )


def _relative_key(spark: SparkSession, path: F.Column, uri: str) -> F.Column:
    """The decoded path below the fully resolved ``uri``; ``path`` is URL-encoded, with plain plus signs."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(uri)
    root = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root).toUri().getPath()
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    inside = F.regexp_replace(decoded, r"^[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?", "")
    return F.substr(inside, F.lit(len(root.rstrip("/")) + 2))


def read_csv_objects(spark: SparkSession, uri: str, pattern: str = "*.csv") -> DataFrame:
    """Lines of every CSV object under ``uri`` as (object_key, line_number, line).

    A final newline ends the last line rather than starting an empty one.
    """
    lines = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .option("lineSep", "\n")
        .text(uri)
        .select(
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            # Rows of one block are read in order and contiguously within their task, so
            # their ids are consecutive; the smallest id marks the block's first line.
            F.monotonically_increasing_id().alias("_id"),
            F.col("value").alias("line"),
        )
    )
    per_file = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        lines.groupBy("_path", "_block")
        .agg(F.min("_id").alias("_first_id"), F.count(F.lit(1)).alias("_lines"))
        .select("_path", "_block", "_first_id", F.coalesce(F.sum("_lines").over(per_file), F.lit(0)).alias("_before"))
    )
    return lines.join(blocks, ["_path", "_block"]).select(
        _relative_key(spark, F.col("_path"), uri).alias("object_key"),
        (F.col("_before") + F.col("_id") - F.col("_first_id") + 1).cast("bigint").alias("line_number"),
        "line",
    )
