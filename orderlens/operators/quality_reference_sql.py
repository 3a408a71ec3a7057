"""Reference SQL for the data-quality and monitoring queries, for DuckDB over the source
tables as views. Written independently of the DataFrame code; tests compare the two."""

from orderlens.operators.reference_sql import _CURRENT
from orderlens.sources.csv_reference_sql import QUARANTINE_MALFORMED_LINES_SQL

_ORDER_COLS = ["order_id", "customer_id", "order_date", "product_id", "unit_price", "quantity", "amount"]

REQUIRED_COLUMN_NULLS_SQL = (
    f"WITH {_CURRENT}\n"
    + "\nUNION ALL\n".join(
        [
            f"SELECT 'customer_orders' AS table_name, '{c}' AS column_name, "
            f"COUNT(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM cur_orders"
            for c in _ORDER_COLS
        ]
        + [
            f"SELECT 'product_reviews', '{c}', COUNT(*) FILTER (WHERE {c} IS NULL) FROM product_reviews"
            for c in ["review", "product_id"]
        ]
        + [
            f"SELECT 'shipment_deliveries', '{c}', COUNT(*) FILTER (WHERE {c} IS NULL) FROM cur_ships"
            for c in ["shipment_id", "order_id"]
        ]
    )
    + "\n"
)

_DIMS = [
    ("dim_customers", "customer_id", "CAST(customer_id AS VARCHAR)"),
    ("dim_addresses", "postal_code", "postal_code"),
    ("dim_products", "product_id", "CAST(product_id AS VARCHAR)"),
    ("dim_dates", "calendar_dt", "strftime(calendar_dt, '%Y-%m-%d')"),
]

DIMENSION_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, a.k AS key_value, a.n AS rows, b.n AS distinct_rows
FROM (SELECT {text} AS k, COUNT(*) AS n FROM {table} GROUP BY 1) a
JOIN (SELECT {text} AS k, COUNT(*) AS n FROM (SELECT DISTINCT * FROM {table}) GROUP BY 1) b
  ON a.k IS NOT DISTINCT FROM b.k
WHERE a.k IS NULL OR a.n > 1"""
    for table, _, text in _DIMS
)

SNAPSHOT_DIMENSIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, COUNT(*) AS rows, COUNT(DISTINCT {key}) AS distinct_keys,
       (SELECT COUNT(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) AS duplicate_keys,
       COUNT(*) FILTER (WHERE {key} IS NULL) AS null_keys,
       (SELECT COUNT(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)) = 0
         AND COUNT(*) FILTER (WHERE {key} IS NULL) = 0 AS key_ok
FROM {table}"""
    for table, key, _ in _DIMS
)

ORPHAN_ORDER_PRODUCTS_SQL = f"""
WITH {_CURRENT}
SELECT order_id, product_id FROM cur_orders o
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_id = o.product_id)
"""

ORPHAN_ORDER_CUSTOMERS_SQL = f"""
WITH {_CURRENT}
SELECT order_id, customer_id FROM cur_orders o
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_id = o.customer_id)
"""

ORPHAN_REVIEW_PRODUCTS_SQL = """
SELECT product_id, COUNT(*) AS review_rows FROM product_reviews r
WHERE NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_id = r.product_id)
GROUP BY product_id
"""

ORPHAN_SHIPMENT_ORDERS_SQL = f"""
WITH {_CURRENT}
SELECT shipment_id, order_id FROM cur_ships s
WHERE NOT EXISTS (SELECT 1 FROM customer_orders o WHERE o.order_id = s.order_id)
"""

REVIEW_RATING_RANGE_CHECK_SQL = """
SELECT product_id, review, COUNT(*) AS review_rows FROM product_reviews
WHERE review IS NULL OR review < 1 OR review > 5
GROUP BY product_id, review
"""

SHIPMENT_STATE_ANOMALIES_SQL = f"""
WITH {_CURRENT},
j AS (SELECT s.shipment_id, s.order_id, s.shipment_date, s.delivery_date, o.order_date
      FROM cur_ships s LEFT JOIN cur_orders o ON o.order_id = s.order_id)
SELECT shipment_id, order_id, 'delivered_not_shipped' AS anomaly, shipment_date, delivery_date, order_date
FROM j WHERE delivery_date IS NOT NULL AND shipment_date IS NULL
UNION ALL
SELECT shipment_id, order_id, 'delivered_before_shipped', shipment_date, delivery_date, order_date
FROM j WHERE delivery_date < shipment_date
UNION ALL
SELECT shipment_id, order_id, 'shipped_before_ordered', shipment_date, delivery_date, order_date
FROM j WHERE shipment_date < order_date
"""

ORDER_CORRECTION_LOG_SQL = """
WITH v AS (SELECT DISTINCT * FROM customer_orders)
SELECT order_id, COUNT(*) AS versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       arg_min(quantity, ingested_at) AS first_quantity, arg_max(quantity, ingested_at) AS last_quantity,
       arg_min(amount, ingested_at) AS first_amount, arg_max(amount, ingested_at) AS last_amount
FROM v GROUP BY order_id HAVING COUNT(*) >= 2
"""

VALIDATION_GATE_SQL = f"""
WITH nulls AS ({REQUIRED_COLUMN_NULLS_SQL}),
keys AS ({DIMENSION_KEY_VIOLATIONS_SQL}),
quarantine AS ({QUARANTINE_MALFORMED_LINES_SQL}),
rules AS (
    SELECT 'not_null' AS rule, t AS table_name, CAST(NULL AS VARCHAR) AS column_name,
           (SELECT COALESCE(SUM(null_rows), 0) FROM nulls WHERE table_name = t) AS violations
    FROM (VALUES ('customer_orders'), ('product_reviews'), ('shipment_deliveries')) v(t)
    UNION ALL
    SELECT 'primary_key', t, NULL, (SELECT COUNT(*) FROM keys WHERE table_name = t)
    FROM (VALUES ('dim_customers'), ('dim_addresses'), ('dim_products'), ('dim_dates')) v(t)
    UNION ALL SELECT 'foreign_key', 'customer_orders', 'product_id', (SELECT COUNT(*) FROM ({ORPHAN_ORDER_PRODUCTS_SQL}))
    UNION ALL SELECT 'foreign_key', 'customer_orders', 'customer_id', (SELECT COUNT(*) FROM ({ORPHAN_ORDER_CUSTOMERS_SQL}))
    UNION ALL SELECT 'foreign_key', 'product_reviews', 'product_id', (SELECT COALESCE(SUM(review_rows), 0) FROM ({ORPHAN_REVIEW_PRODUCTS_SQL}))
    UNION ALL SELECT 'foreign_key', 'shipment_deliveries', 'order_id', (SELECT COUNT(*) FROM ({ORPHAN_SHIPMENT_ORDERS_SQL}))
    UNION ALL
    SELECT 'malformed', f, NULL, (SELECT COUNT(*) FROM quarantine WHERE feed = f)
    FROM (VALUES ('orders'), ('reviews'), ('shipment_deliveries')) v(f)
)
SELECT rule, table_name, column_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM rules
"""

_UTC_DAY = "(DATE '1970-01-01' + CAST(epoch_us(ingested_at) // 86400000000 AS INTEGER))"

DAILY_INGEST_SUMMARY_SQL = f"""
SELECT 'customer_orders' AS table_name, {_UTC_DAY} AS ingest_date, COUNT(*) AS rows,
       COUNT(DISTINCT order_id) AS distinct_keys
FROM customer_orders GROUP BY 2
UNION ALL
SELECT 'product_reviews', {_UTC_DAY}, COUNT(*), CAST(NULL AS BIGINT) FROM product_reviews GROUP BY 2
UNION ALL
SELECT 'shipment_deliveries', {_UTC_DAY}, COUNT(*), COUNT(DISTINCT shipment_id) FROM shipment_deliveries GROUP BY 2
"""

LATE_ARRIVING_ORDERS_SQL = f"""
SELECT DISTINCT order_id, order_date, ingested_at, CAST({_UTC_DAY} - order_date AS INTEGER) AS days_late
FROM customer_orders
WHERE order_date IS NOT NULL AND {_UTC_DAY} - order_date > 7
"""

DAILY_ORDER_VOLUME_SQL = f"""
WITH {_CURRENT}
SELECT order_date, COUNT(DISTINCT order_id) AS orders,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity, CAST(SUM(amount) AS BIGINT) AS total_amount
FROM cur_orders WHERE order_date IS NOT NULL GROUP BY order_date
"""
