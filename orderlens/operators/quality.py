"""Data-quality checks that stand in for database constraints.

Parquet tables enforce no NOT NULL, primary key or foreign key, so each rule is a query
that returns its violations, and ``validation_gate`` counts the violations of every rule
(reading each fact table once) into the verdict that decides whether reports may be
published. Each check is an aggregation or a join against distinct keys, so only
violation rows or counts leave the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.contracts import DIMENSION_KEYS, ORDERS, REVIEWS, SHIPMENTS


def null_counts(df: DataFrame, table_name: str, columns: tuple[str, ...]) -> DataFrame:
    """(table_name, column_name, null_rows) for each column, zeros included, in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "null_rows").select(
        F.lit(table_name).alias("table_name"), "column_name", "null_rows"
    )


def required_column_nulls(orders: DataFrame, reviews: DataFrame, shipments: DataFrame) -> DataFrame:
    """Missing values in every required fact column; orders and shipments at current state."""
    return (
        null_counts(orders, ORDERS.name, ORDERS.required)
        .unionByName(null_counts(reviews, REVIEWS.name, REVIEWS.required))
        .unionByName(null_counts(shipments, SHIPMENTS.name, SHIPMENTS.required))
    )


def key_text(column: str, data_type: T.DataType) -> Column:
    """A key as text: integers in decimal, dates yyyy-MM-dd, strings exactly as stored."""
    if isinstance(data_type, T.DateType):
        return F.date_format(F.col(column), "yyyy-MM-dd")
    return F.col(column).cast("string")


def key_violations(dim: DataFrame, table_name: str, key: str) -> DataFrame:
    """Key values held by more than one row, plus the null key if present.

    ``rows`` counts rows with the key (exact repeats included); ``distinct_rows`` counts
    distinct whole rows among them.
    """
    whole_row = F.struct(*[F.col(c) for c in dim.columns])
    return (
        dim.groupBy(key_text(key, dim.schema[key].dataType).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(whole_row).alias("distinct_rows"))
        .where(F.col("key_value").isNull() | (F.col("rows") > 1))
        .select(F.lit(table_name).alias("table_name"), "key_value", "rows", "distinct_rows")
    )


def dimension_key_violations(dims: dict[str, DataFrame]) -> DataFrame:
    """Key violations of every dimension, keyed by table name and key text."""
    parts = [key_violations(dims[name], name, key) for name, key in DIMENSION_KEYS.items()]
    return reduce(DataFrame.unionByName, parts)


def key_health(dim: DataFrame, table_name: str, key: str) -> DataFrame:
    """One row of key health: rows, distinct keys, duplicated keys and null keys.

    ``rejected_rows`` counts the rows whose key is null or shared with another row.
    """
    per_key = dim.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count("_key").alias("distinct_keys"),
        F.count_if(F.col("_key").isNotNull() & (F.col("_n") > 1)).alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(F.col("_key").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.coalesce(F.sum(F.when(F.col("_key").isNull() | (F.col("_n") > 1), F.col("_n"))), F.lit(0))
        .cast("bigint")
        .alias("rejected_rows"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "rows",
        "distinct_keys",
        "duplicate_keys",
        "null_keys",
        ((F.col("duplicate_keys") == 0) & (F.col("null_keys") == 0)).alias("key_ok"),
        "rejected_rows",
    )


def orphan_order_products(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Current orders whose product is not in the product dimension."""
    return (
        orders.where(F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .join(products.select("product_id"), "product_id", "left_anti")
        .select("order_id", "product_id")
    )


def orphan_order_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Current orders whose non-null customer is not in the customer dimension."""
    return (
        orders.where(F.col("customer_id").isNotNull())
        .select("order_id", "customer_id")
        .join(customers.select("customer_id"), "customer_id", "left_anti")
        .select("order_id", "customer_id")
    )


def orphan_review_products(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Review rows per product missing from the product dimension.

    Reviews are counted per product before the anti-join, so a hot product is one row
    by the time it meets the dimension.
    """
    per_product = reviews.groupBy("product_id").agg(F.count(F.lit(1)).alias("review_rows"))
    return per_product.join(products.select("product_id"), "product_id", "left_anti")


def orphan_shipment_orders(shipments: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Current shipments whose order occurs in no row of the orders feed."""
    return shipments.select("shipment_id", "order_id").join(
        order_feed.select("order_id"), "order_id", "left_anti"
    ).select("shipment_id", "order_id")


def review_rating_range_check(reviews: DataFrame) -> DataFrame:
    """Review rows per product and rating where the rating is missing or outside 1..5."""
    r = F.col("review")
    return (
        reviews.where(r.isNull() | ~r.between(1, 5))
        .groupBy("product_id", "review")
        .agg(F.count(F.lit(1)).alias("review_rows"))
    )


def shipment_state_anomalies(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Current shipments whose dates contradict each other or the order date."""
    joined = shipments.select("shipment_id", "order_id", "shipment_date", "delivery_date").join(
        orders.select("order_id", "order_date"), "order_id", "left"
    )
    ship, deliver, ordered = F.col("shipment_date"), F.col("delivery_date"), F.col("order_date")
    flags = F.array(
        F.when(deliver.isNotNull() & ship.isNull(), F.lit("delivered_not_shipped")),
        F.when(deliver < ship, F.lit("delivered_before_shipped")),
        F.when(ship < ordered, F.lit("shipped_before_ordered")),
    )
    return (
        joined.select("*", F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("anomaly"))
        .select("shipment_id", "order_id", "anomaly", "shipment_date", "delivery_date", "order_date")
    )


def _stack(counts: DataFrame, rules: list[tuple[str, str, str | None, str]]) -> DataFrame:
    """Rows (rule, table_name, column_name, violations) from one row of named counts."""
    items = ", ".join(
        f"'{rule}', '{table}', " + (f"'{column}'" if column else "CAST(NULL AS STRING)") + f", CAST(`{count}` AS BIGINT)"
        for rule, table, column, count in rules
    )
    return counts.selectExpr(f"stack({len(rules)}, {items}) AS (rule, table_name, column_name, violations)")


def _known(keys: DataFrame, key: str, flag: str) -> DataFrame:
    return keys.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))


def order_rule_counts(orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Null and reference violations of current orders, from one pass over them.

    Orders are first counted per product and per customer, so a hot one is a single row when
    the keys are looked up.
    """
    nulls = reduce(lambda a, b: a + b, [F.count_if(F.col(c).isNull()) for c in ORDERS.required])
    keys = [F.col("product_id"), F.col("customer_id")]
    per_key = (
        orders.select(*ORDERS.required)
        .groupingSets([[k] for k in keys], *keys)
        .agg(F.grouping("customer_id").alias("_per_product"), F.count("*").alias("_orders"), nulls.alias("_nulls"))
    )
    flagged = per_key.join(_known(products, "product_id", "_known_product"), "product_id", "left").join(
        _known(customers, "customer_id", "_known_customer"), "customer_id", "left"
    )
    total = lambda column, rows: F.coalesce(F.sum(F.when(rows, F.col(column))), F.lit(0))
    counts = flagged.agg(
        total("_nulls", F.col("_per_product") == 1).alias("nulls"),
        total("_orders", F.col("product_id").isNotNull() & F.col("_known_product").isNull()).alias("products"),
        total("_orders", F.col("customer_id").isNotNull() & F.col("_known_customer").isNull()).alias("customers"),
    )
    return _stack(
        counts,
        [
            ("not_null", ORDERS.name, None, "nulls"),
            ("foreign_key", ORDERS.name, "product_id", "products"),
            ("foreign_key", ORDERS.name, "customer_id", "customers"),
        ],
    )


def review_rule_counts(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Null and reference violations of review rows; reviews are counted per product
    first, so a hot product is one row before any join."""
    per_product = reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("review").isNull()).alias("_null_reviews")
    )
    flagged = per_product.join(_known(products, "product_id", "_known_product"), "product_id", "left")
    counts = flagged.agg(
        (
            F.coalesce(F.sum("_null_reviews"), F.lit(0))
            + F.coalesce(F.sum(F.when(F.col("product_id").isNull(), F.col("_rows"))), F.lit(0))
        ).alias("nulls"),
        F.coalesce(F.sum(F.when(F.col("_known_product").isNull(), F.col("_rows"))), F.lit(0)).alias("products"),
    )
    return _stack(
        counts,
        [("not_null", REVIEWS.name, None, "nulls"), ("foreign_key", REVIEWS.name, "product_id", "products")],
    )


def shipment_rule_counts(shipments: DataFrame, order_feed: DataFrame) -> DataFrame:
    """Null and reference violations of current shipments, from one pass over them; a
    shipment's order must occur in some row of the orders feed."""
    flagged = shipments.select(*SHIPMENTS.required).join(
        _known(order_feed, "order_id", "_known_order"), "order_id", "left"
    )
    nulls = reduce(lambda a, b: a + b, [F.count_if(F.col(c).isNull()) for c in SHIPMENTS.required])
    counts = flagged.agg(nulls.alias("nulls"), F.count_if(F.col("_known_order").isNull()).alias("orders"))
    return _stack(
        counts,
        [("not_null", SHIPMENTS.name, None, "nulls"), ("foreign_key", SHIPMENTS.name, "order_id", "orders")],
    )


def dimension_rule_counts(dims: dict[str, DataFrame]) -> DataFrame:
    """Per dimension, the number of key values that are null or held by several rows."""
    parts = []
    for name, key in DIMENSION_KEYS.items():
        bad = dims[name].groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(
            F.col(key).isNull() | (F.col("_n") > 1)
        )
        parts.append(_stack(bad.agg(F.count(F.lit(1)).alias("keys")), [("primary_key", name, None, "keys")]))
    return reduce(DataFrame.unionByName, parts)


def malformed_rule_counts(quarantined: DataFrame) -> DataFrame:
    """Quarantined lines per feed, zeros included."""
    feeds = ("orders", "reviews", "shipment_deliveries")
    counts = quarantined.agg(*[F.count_if(F.col("feed") == f).alias(f) for f in feeds])
    return _stack(counts, [("malformed", f, None, f) for f in feeds])


def validation_gate(
    orders: DataFrame,
    reviews: DataFrame,
    shipments: DataFrame,
    order_feed: DataFrame,
    dims: dict[str, DataFrame],
    quarantined: DataFrame,
) -> DataFrame:
    """One row per rule with its violation count; ``passed`` when the count is zero.

    Rules: ``not_null`` per fact table (missing required values), ``primary_key`` per
    dimension (null or shared key values), ``foreign_key`` per fact reference (rows whose
    reference is unknown; for reviews, review rows) and ``malformed`` per CSV feed
    (quarantined lines). ``orders`` and ``shipments`` are current states; ``order_feed``
    is every landed order row. Each fact table is read in one pass for all of its rules.
    """
    rules = [
        order_rule_counts(orders, dims["dim_products"], dims["dim_customers"]),
        review_rule_counts(reviews, dims["dim_products"]),
        shipment_rule_counts(shipments, order_feed),
        dimension_rule_counts(dims),
        malformed_rule_counts(quarantined),
    ]
    return reduce(DataFrame.unionByName, rules).withColumn("passed", F.col("violations") == 0)
