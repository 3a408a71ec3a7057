"""DuckDB SQL that states which alerts the overdue-order stream raises in all."""

OVERDUE_ORDER_ALERTS_SQL = """
WITH first_versions AS (
    SELECT order_id, min(ingested_at) AS landed, arg_min(struct_pack(c := customer_id, p := product_id, d := order_date), ingested_at) AS o
    FROM customer_orders GROUP BY order_id
), alerts AS (
    SELECT order_id, o.c AS customer_id, o.p AS product_id, o.d AS order_date,
           greatest(timezone('UTC', CAST(o.d + 15 AS TIMESTAMP)), landed) AS alerted_at
    FROM first_versions WHERE o.d IS NOT NULL
), newest AS (
    SELECT greatest((SELECT max(ingested_at) FROM customer_orders), (SELECT max(ingested_at) FROM shipment_deliveries)) AS at
)
SELECT a.* FROM alerts a, newest
WHERE a.alerted_at <= newest.at AND NOT EXISTS (
    SELECT 1 FROM shipment_deliveries s
    WHERE s.order_id = a.order_id AND (s.shipment_date IS NOT NULL OR s.delivery_date IS NOT NULL) AND s.ingested_at <= a.alerted_at
)
"""
