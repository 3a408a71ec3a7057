"""Shared fixtures: one local Spark session, the test-table folder and small helpers."""

from __future__ import annotations

import datetime as dt
import math
import os
import time

import duckdb
import pytest

from orderlens.session import build_session

# Spark hands timestamps to Python in the process time zone; pin it so collected values
# compare equal to the UTC instants DuckDB returns.
os.environ["TZ"] = "UTC"
time.tzset()

SOURCE_TABLES = (
    "customer_orders",
    "product_reviews",
    "shipment_deliveries",
    "csv_drops",
    "dim_customers",
    "dim_addresses",
    "dim_products",
    "dim_dates",
    "report_runs",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "orderlens-tests", master="local[4]", shuffle_partitions=8, extra_conf={
            "spark.driver.memory": "4g", "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))}
    )
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float) and math.isnan(value):
        return "nan"
    return value


def _sort_key(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=_sort_key)


def assert_same_rows(df, expected_records) -> None:
    got = rows_of(df.collect())
    exp = rows_of(expected_records)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    assert got == exp


def write_tables(spark, root: str, tables: dict) -> str:
    """Write small test tables as ``<root>/<name>.parquet`` from (schema, rows) pairs."""
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root
