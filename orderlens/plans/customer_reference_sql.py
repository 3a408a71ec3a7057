"""Reference SQL for the customer, delivery and incremental jobs, for DuckDB over the source tables as views."""

_ORDERS = "SELECT * FROM customer_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1"
_SHIPMENTS = "SELECT * FROM shipment_deliveries QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY ingested_at DESC) = 1"

CUSTOMER_RETENTION_BY_COHORT_SQL = f"""
WITH o AS (SELECT customer_id, date_trunc('month', order_date) AS m FROM ({_ORDERS}) WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id, min(m) AS c FROM o GROUP BY 1)
SELECT CAST(c AS DATE), CAST(date_diff('month', c, m) AS INT) AS later,
       (SELECT count(*) FROM c x WHERE x.c = c.c), count(DISTINCT customer_id),
       100.0 * count(DISTINCT customer_id) / (SELECT count(*) FROM c x WHERE x.c = c.c)
FROM o JOIN c USING (customer_id) GROUP BY c, m
"""

#: Shares are rounded, since products of fractions depend on their order.
DELIVERY_TIME_CURVES_SQL = f"""
WITH f AS (
  SELECT product_id, coalesce(delivery_date <= DATE '2022-09-05', false) AS d,
         CASE WHEN d THEN delivery_date ELSE DATE '2022-09-05' END - order_date AS days
  FROM ({_SHIPMENTS}) JOIN ({_ORDERS}) USING (order_id) WHERE order_date <= DATE '2022-09-05'),
r AS (
  SELECT product_id, days, count(*) FILTER (d) AS delivered,
         (SELECT count(*) FROM f x WHERE x.product_id = f.product_id AND x.days >= f.days) AS at_risk
  FROM f WHERE days >= 0 GROUP BY 1, 2)
SELECT product_id, CAST(days AS INT), at_risk, delivered,
       round((SELECT product(1 - x.delivered / x.at_risk) FROM r x WHERE x.product_id = r.product_id AND x.days <= r.days), 9)
FROM r WHERE delivered > 0
"""


def _changes(table: str, key: str, columns: str) -> str:
    return f"""
SELECT run_id, '{table}' AS table_name, count(before IS NULL OR NULL) AS added, count(before <> v OR NULL) AS changed FROM (
  SELECT run_id, v, lag(v) OVER (PARTITION BY {key} ORDER BY started_at, run_id) AS before FROM (
    SELECT {key}, run_id, started_at, CAST(({columns}) AS VARCHAR) AS v
    FROM {table} JOIN runs ON ingested_at <= started_at AND (prev IS NULL OR ingested_at > prev)
    QUALIFY row_number() OVER (PARTITION BY {key}, run_id ORDER BY ingested_at DESC) = 1))
GROUP BY 1
"""


INCREMENTAL_REPORT_RUN_SQL = f"""
WITH runs AS (SELECT *, lag(started_at) OVER (ORDER BY started_at, run_id) AS prev FROM report_runs WHERE published),
rows AS (SELECT 'customer_orders' AS table_name, ingested_at FROM customer_orders
  UNION ALL SELECT 'product_reviews', ingested_at FROM product_reviews
  UNION ALL SELECT 'shipment_deliveries', ingested_at FROM shipment_deliveries),
landed AS (SELECT run_id, table_name, count(*) AS landed FROM rows
  JOIN runs ON ingested_at <= started_at AND (prev IS NULL OR ingested_at > prev) GROUP BY ALL),
changes AS (
  {_changes('customer_orders', 'order_id', 'customer_id, order_date, product_id, unit_price, quantity, amount')}
  UNION ALL {_changes('shipment_deliveries', 'shipment_id', 'order_id, shipment_date, delivery_date')}
  UNION ALL SELECT run_id, table_name, landed, 0 FROM landed WHERE table_name = 'product_reviews'),
tables AS (SELECT DISTINCT table_name FROM rows)
SELECT run_id, table_name, coalesce(landed, 0), coalesce(added, 0), coalesce(changed, 0),
       CAST(coalesce(sum(added) OVER (PARTITION BY table_name ORDER BY started_at, run_id), 0) AS BIGINT)
FROM runs CROSS JOIN tables LEFT JOIN landed USING (run_id, table_name) LEFT JOIN changes USING (run_id, table_name)
"""
