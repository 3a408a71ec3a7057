"""Reading the source tables.

Each table is one Parquet dataset named ``<root>/<name>.parquet``. Reads are lazy: the
columns and filters a query uses are pruned and pushed into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FACT_TABLES = ("customer_orders", "product_reviews", "shipment_deliveries", "csv_drops")
DIMENSION_TABLES = ("dim_customers", "dim_addresses", "dim_products", "dim_dates")
LOG_TABLES = ("report_runs",)


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily read one table from ``root``."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy accessors for the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in FACT_TABLES + DIMENSION_TABLES + LOG_TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    # Short names used throughout the jobs.
    @property
    def orders(self) -> DataFrame:
        return read_table(self.spark, self.root, "customer_orders")

    @property
    def reviews(self) -> DataFrame:
        return read_table(self.spark, self.root, "product_reviews")

    @property
    def shipments(self) -> DataFrame:
        return read_table(self.spark, self.root, "shipment_deliveries")

    @property
    def products(self) -> DataFrame:
        return read_table(self.spark, self.root, "dim_products")

    @property
    def customers(self) -> DataFrame:
        return read_table(self.spark, self.root, "dim_customers")

    @property
    def dates(self) -> DataFrame:
        return read_table(self.spark, self.root, "dim_dates")

    @property
    def addresses(self) -> DataFrame:
        return read_table(self.spark, self.root, "dim_addresses")
