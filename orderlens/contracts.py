"""Table contracts: schemas, required columns, keys and references.

Spark's Parquet tables enforce no primary key, foreign key or NOT NULL, so each rule is
declared here and checked by the queries in ``orderlens.operators.quality``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

ORDERS_FEED_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("unit_price", T.IntegerType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("amount", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

REVIEWS_FEED_SCHEMA = T.StructType(
    [
        T.StructField("review", T.IntegerType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

SHIPMENTS_FEED_SCHEMA = T.StructType(
    [
        T.StructField("shipment_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("shipment_date", T.DateType()),
        T.StructField("delivery_date", T.DateType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

CSV_DROPS_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Reference:
    column: str
    parent_table: str
    parent_column: str


@dataclass(frozen=True)
class TableContract:
    name: str
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    references: tuple[Reference, ...] = field(default_factory=tuple)


# Fact tables: the feed's key (if any), the columns that must be filled at current
# state, and the references each row must resolve.
ORDERS = TableContract(
    "customer_orders",
    key=("order_id",),
    required=("order_id", "customer_id", "order_date", "product_id", "unit_price", "quantity", "amount"),
    references=(
        Reference("product_id", "dim_products", "product_id"),
        Reference("customer_id", "dim_customers", "customer_id"),
    ),
)
REVIEWS = TableContract(
    "product_reviews",
    required=("review", "product_id"),
    references=(Reference("product_id", "dim_products", "product_id"),),
)
SHIPMENTS = TableContract(
    "shipment_deliveries",
    key=("shipment_id",),
    required=("shipment_id", "order_id"),
    references=(Reference("order_id", "customer_orders", "order_id"),),
)

# Dimensions and their keys, in snapshot order.
DIMENSION_KEYS: dict[str, str] = {
    "dim_customers": "customer_id",
    "dim_addresses": "postal_code",
    "dim_products": "product_id",
    "dim_dates": "calendar_dt",
}

FACTS = (ORDERS, REVIEWS, SHIPMENTS)

# Feeds dropped as CSV objects: feed name -> staging table and positional columns.
FEED_COLUMNS: dict[str, tuple[str, ...]] = {
    "orders": ("order_id", "customer_id", "order_date", "product_id", "unit_price", "quantity", "amount"),
    "reviews": ("review", "product_id"),
    "shipment_deliveries": ("shipment_id", "order_id", "shipment_date", "delivery_date"),
}
