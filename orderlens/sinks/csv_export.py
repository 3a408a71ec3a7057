"""CSV export of the published reports.

Each report is written as one CSV object with a header line: dates as yyyy-MM-dd, a field
holding a comma, double quote or line break wrapped in double quotes with inner quotes
doubled, and text neither trimmed nor padded. Reports hold at most one row, so writing
each through a single partition is bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "lineSep": "\n",
}


def write_report_csv(report: DataFrame, path: str) -> None:
    """Write one report as a single CSV object (one part file) under ``path``, which must
    not exist yet."""
    report.coalesce(1).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_report_csv(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read an exported report back with the report's own schema."""
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .schema(like.schema)
        .csv(path)
    )


def export_summary(spark: SparkSession, name: str, path: str) -> DataFrame:
    """(report_name, header, data_rows) of an exported report, read from the written file.

    The header comes from the file's text and the row count from parsing it as CSV; the
    two one-row results are combined by a union and an aggregate.
    """
    header = spark.read.text(f"{path}/*.csv", wholetext=True).select(
        F.substring_index("value", "\n", 1).alias("header"), F.lit(None).cast("bigint").alias("data_rows")
    )
    rows = (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .csv(path)
        .agg(F.count(F.lit(1)).alias("data_rows"))
        .select(F.lit(None).cast("string").alias("header"), "data_rows")
    )
    return header.unionByName(rows).agg(
        F.max("header").alias("header"), F.coalesce(F.max("data_rows"), F.lit(0)).alias("data_rows")
    ).select(F.lit(name).alias("report_name"), "header", "data_rows")
