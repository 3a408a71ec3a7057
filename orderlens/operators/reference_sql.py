"""Reference SQL for the report queries, for DuckDB over the source tables as views.

Each constant states, with the default parameters, what the Spark query of the same name
returns. They are written independently of the DataFrame code (current state by joining
back to the latest ``ingested_at``, day rankings by max-then-min, the weekly backlog by
brute force) so the two do not share mistakes; tests compare the two on the test tables.
"""

# Current state of the two versioned feeds: rows at the latest ingested_at per key;
# copies at that instant are identical, so DISTINCT leaves one.
_CURRENT = """
cur_orders AS (
    SELECT DISTINCT o.*
    FROM customer_orders o
    JOIN (SELECT order_id, max(ingested_at) AS last_at FROM customer_orders GROUP BY order_id) l
      ON o.order_id = l.order_id AND o.ingested_at = l.last_at
),
cur_ships AS (
    SELECT DISTINCT s.*
    FROM shipment_deliveries s
    JOIN (SELECT shipment_id, max(ingested_at) AS last_at FROM shipment_deliveries GROUP BY shipment_id) l
      ON s.shipment_id = l.shipment_id AND s.ingested_at = l.last_at
)"""

_HOLIDAYS_IN_WINDOW = """
hol AS (
    SELECT calendar_dt, year_num, month_of_the_year_num
    FROM dim_dates
    WHERE day_of_the_week_num BETWEEN 1 AND 5 AND working_day = FALSE
      AND calendar_dt BETWEEN DATE '2021-10-01' AND DATE '2022-11-11'
)"""


def _pct(n: str, d: str) -> str:
    return f"CASE WHEN {d} > 0 THEN CAST((20000 * ({n}) + ({d})) // (2 * ({d})) AS DOUBLE) / 100 END"


PUBLIC_HOLIDAYS_SQL = """
SELECT calendar_dt, month_of_the_year_num, day_of_the_week_num
FROM dim_dates
WHERE day_of_the_week_num BETWEEN 1 AND 5 AND working_day = FALSE
  AND calendar_dt BETWEEN DATE '2021-10-01' AND DATE '2022-11-11'
"""

HOLIDAY_ORDERS_BY_MONTH_SQL = f"""
WITH {_CURRENT}, {_HOLIDAYS_IN_WINDOW}
SELECT CAST(h.month_of_the_year_num AS INTEGER) AS month, COUNT(DISTINCT c.order_id) AS orders
FROM cur_orders c JOIN hol h ON c.order_date = h.calendar_dt
GROUP BY h.month_of_the_year_num
"""

HOLIDAY_ORDERS_BY_YEAR_MONTH_SQL = f"""
WITH {_CURRENT}, {_HOLIDAYS_IN_WINDOW}
SELECT CAST(year(h.calendar_dt) AS INTEGER) AS year,
       CAST(h.month_of_the_year_num AS INTEGER) AS month,
       COUNT(DISTINCT c.order_id) AS orders
FROM cur_orders c JOIN hol h ON c.order_date = h.calendar_dt
GROUP BY 1, 2
"""

_MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

AGG_PUBLIC_HOLIDAY_SQL = (
    f"WITH {_CURRENT}, {_HOLIDAYS_IN_WINDOW},\n"
    "by_month AS (SELECT h.month_of_the_year_num AS m, COUNT(DISTINCT c.order_id) AS n\n"
    "             FROM cur_orders c JOIN hol h ON c.order_date = h.calendar_dt GROUP BY 1)\n"
    "SELECT current_date AS ingestion_date,\n"
    + ",\n".join(
        f"  CAST(COALESCE((SELECT n FROM by_month WHERE m = {i}), 0) AS INTEGER) AS tt_order_hol_{name}"
        for i, name in enumerate(_MONTHS, start=1)
    )
    + "\n"
)

ORDER_DAY_HOLIDAY_FLAGS_SQL = f"""
WITH {_CURRENT}
SELECT c.order_date,
       EXISTS (SELECT 1 FROM dim_dates d
               WHERE d.calendar_dt = c.order_date AND d.day_of_the_week_num BETWEEN 1 AND 5
                 AND d.working_day = FALSE) AS is_public_holiday,
       COUNT(DISTINCT c.order_id) AS orders
FROM cur_orders c
WHERE c.order_date IS NOT NULL
GROUP BY c.order_date
"""

LATE_SHIPMENTS_SQL = f"""
WITH {_CURRENT}
SELECT s.shipment_date, o.order_date, CAST(s.shipment_date - o.order_date AS INTEGER) AS days_passed
FROM cur_ships s JOIN cur_orders o ON o.order_id = s.order_id
WHERE s.delivery_date IS NULL
"""

LATE_SHIPMENT_COUNT_SQL = f"""
WITH {_CURRENT}
SELECT COUNT(DISTINCT s.shipment_date) AS late_shipments
FROM cur_ships s JOIN cur_orders o ON o.order_id = s.order_id
WHERE s.delivery_date IS NULL AND s.shipment_date - o.order_date >= 6
"""

LATE_SHIPMENT_ROWS_SQL = f"""
WITH {_CURRENT}
SELECT COUNT(*) AS late_shipment_rows
FROM cur_ships s JOIN cur_orders o ON o.order_id = s.order_id
WHERE s.delivery_date IS NULL AND s.shipment_date - o.order_date >= 6
"""

UNDELIVERED_SHIPMENTS_SQL = f"""
WITH {_CURRENT}
SELECT s.order_id, o.order_date, CAST(DATE '2022-09-05' - o.order_date AS INTEGER) AS days_passed
FROM cur_ships s JOIN cur_orders o ON o.order_id = s.order_id
WHERE s.delivery_date IS NULL AND s.shipment_date IS NULL
"""

UNDELIVERED_ORDER_COUNT_SQL = f"""
WITH {_CURRENT}
SELECT COUNT(DISTINCT s.order_id) AS undelivered_orders
FROM cur_ships s JOIN cur_orders o ON o.order_id = s.order_id
WHERE s.delivery_date IS NULL AND s.shipment_date IS NULL AND DATE '2022-09-05' - o.order_date >= 15
"""

AGG_SHIPMENTS_SQL = f"""
WITH {_CURRENT}
SELECT current_date AS ingestion_date,
  CAST((SELECT COUNT(DISTINCT s.shipment_date) FROM cur_ships s JOIN cur_orders o USING (order_id)
        WHERE s.delivery_date IS NULL AND s.shipment_date - o.order_date >= 6) AS INTEGER) AS tt_late_shipments,
  CAST((SELECT COUNT(DISTINCT s.order_id) FROM cur_ships s JOIN cur_orders o USING (order_id)
        WHERE s.delivery_date IS NULL AND s.shipment_date IS NULL
          AND DATE '2022-09-05' - o.order_date >= 15) AS INTEGER) AS tt_undelivered_items
"""

ORDERS_NEVER_SHIPPED_SQL = f"""
WITH {_CURRENT}
SELECT o.order_id, o.order_date, CAST(DATE '2022-09-05' - o.order_date AS INTEGER) AS days_passed
FROM cur_orders o
WHERE o.order_date IS NOT NULL AND DATE '2022-09-05' - o.order_date >= 15
  AND NOT EXISTS (SELECT 1 FROM shipment_deliveries s WHERE s.order_id = o.order_id)
"""

_LATE_BY_PRODUCT = f"""
WITH {_CURRENT},
per_product AS (
    SELECT o.product_id,
           COUNT(s.shipment_date) AS shipped_rows,
           COUNT(*) FILTER (WHERE s.delivery_date IS NULL AND s.shipment_date - o.order_date >= 6) AS late_rows
    FROM cur_ships s JOIN cur_orders o ON o.order_id = s.order_id
    GROUP BY o.product_id
)"""

LATE_SHARE_BY_PRODUCT_SQL = f"""{_LATE_BY_PRODUCT}
SELECT product_id, shipped_rows, late_rows, {_pct('late_rows', 'shipped_rows')} AS pct_late_shipments
FROM per_product
"""

EARLY_SHARE_BY_PRODUCT_SQL = f"""{_LATE_BY_PRODUCT}
SELECT product_id, 100.0 - ({_pct('late_rows', 'shipped_rows')}) AS pct_early_shipments
FROM per_product
"""

SHIPMENT_PUNCTUALITY_BY_ORDER_MONTH_SQL = f"""
WITH {_CURRENT},
per_month AS (
    SELECT CAST(year(o.order_date) AS INTEGER) AS year, CAST(month(o.order_date) AS INTEGER) AS month,
           COUNT(s.shipment_date) AS shipped_rows,
           COUNT(*) FILTER (WHERE s.delivery_date IS NULL AND s.shipment_date - o.order_date >= 6) AS late_rows
    FROM cur_ships s JOIN cur_orders o ON o.order_id = s.order_id
    WHERE o.order_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT year, month, shipped_rows, late_rows, {_pct('late_rows', 'shipped_rows')} AS pct_late_shipments
FROM per_month
"""

UNDELIVERED_ORDERS_BY_AS_OF_SQL = f"""
WITH {_CURRENT},
mondays AS (
    SELECT CAST(d AS DATE) AS as_of
    FROM generate_series(TIMESTAMP '2021-01-04', TIMESTAMP '2022-12-26', INTERVAL 7 DAY) t(d)
),
unshipped AS (
    SELECT DISTINCT s.order_id, o.order_date
    FROM cur_ships s JOIN cur_orders o ON o.order_id = s.order_id
    WHERE s.shipment_date IS NULL AND s.delivery_date IS NULL
)
SELECT m.as_of,
       (SELECT COUNT(DISTINCT u.order_id) FROM unshipped u WHERE m.as_of - u.order_date >= 15) AS undelivered_orders
FROM mondays m
"""

BEST_PRODUCT_SQL = """
SELECT r.product_id, p.product_name, CAST(SUM(r.review) AS BIGINT) AS review_points_sum
FROM product_reviews r JOIN dim_products p ON p.product_id = r.product_id
GROUP BY r.product_id, p.product_name
HAVING COUNT(r.review) > 0
ORDER BY review_points_sum DESC, r.product_id
LIMIT 1
"""

TOP_PRODUCTS_BY_REVIEW_SUM_SQL = """
WITH sums AS (
    SELECT r.product_id, p.product_name, CAST(SUM(r.review) AS BIGINT) AS review_points_sum
    FROM product_reviews r JOIN dim_products p ON p.product_id = r.product_id
    GROUP BY r.product_id, p.product_name
    HAVING COUNT(r.review) > 0
)
SELECT CAST(row_number() OVER (ORDER BY review_points_sum DESC, product_id) AS INTEGER) AS rank,
       product_id, product_name, review_points_sum
FROM sums
ORDER BY rank
LIMIT 10
"""


def _most_ordered_day_sql(measure: str, out_name: str, out_type: str) -> str:
    return f"""
WITH {_CURRENT},
per_day AS (
    SELECT product_id, order_date, {measure} AS v
    FROM cur_orders
    WHERE order_date IS NOT NULL AND product_id IN (SELECT product_id FROM dim_products)
    GROUP BY product_id, order_date
),
best AS (SELECT product_id, max(v) AS top FROM per_day GROUP BY product_id)
SELECT d.product_id, min(d.order_date) AS most_ordered_day, CAST(b.top AS {out_type}) AS {out_name}
FROM per_day d JOIN best b ON b.product_id = d.product_id AND d.v = b.top
GROUP BY d.product_id, b.top
"""


MOST_ORDERED_DAY_SQL = _most_ordered_day_sql("max(quantity)", "max_quantity", "INTEGER")
MOST_ORDERED_DAY_BY_TOTAL_QUANTITY_SQL = _most_ordered_day_sql("sum(quantity)", "total_quantity", "BIGINT")
MOST_ORDERED_DAY_BY_ORDER_COUNT_SQL = _most_ordered_day_sql("count(DISTINCT order_id)", "orders", "BIGINT")

REVIEW_POINTS_SQL = """
SELECT product_id, COUNT(review) AS tt_review_points, CAST(SUM(review) AS BIGINT) AS review_points_sum
FROM product_reviews
GROUP BY product_id
"""

_STAR_NAMES = ["one", "two", "three", "four", "five"]

STAR_DISTRIBUTION_SQL = (
    "WITH c AS (SELECT product_id, COUNT(review) AS total,\n"
    + ",\n".join(f"  COUNT(*) FILTER (WHERE review = {k}) AS s{k}" for k in range(1, 6))
    + "\n  FROM product_reviews GROUP BY product_id)\n"
    + "SELECT product_id, total,\n"
    + ",\n".join(f"  {_pct(f's{k}', 'total')} AS pct_{name}_star_review" for k, name in enumerate(_STAR_NAMES, 1))
    + "\nFROM c\n"
)

REVIEW_STAR_COUNTS_SQL = (
    "SELECT product_id,\n"
    + ",\n".join(f"  COUNT(*) FILTER (WHERE review = {k}) AS stars_{k}" for k in range(1, 6))
    + ",\n  COUNT(*) FILTER (WHERE review IS NOT NULL AND review NOT BETWEEN 1 AND 5) AS other_ratings,\n"
    + "  COUNT(*) FILTER (WHERE review IS NULL) AS null_ratings\n"
    + "FROM product_reviews GROUP BY product_id\n"
)

_SCORECARD_BODY = (
    f"WITH {_CURRENT},\n"
    "rev AS (SELECT product_id, CAST(SUM(review) AS BIGINT) AS review_points_sum, COUNT(review) AS tt_review_points,\n"
    + ",\n".join(f"  COUNT(*) FILTER (WHERE review = {k}) AS s{k}" for k in range(1, 6))
    + "\n  FROM product_reviews GROUP BY product_id),\n"
    "per_day AS (SELECT product_id, order_date, max(quantity) AS v FROM cur_orders\n"
    "            WHERE order_date IS NOT NULL GROUP BY product_id, order_date),\n"
    "top_day AS (SELECT d.product_id, min(d.order_date) AS most_ordered_day FROM per_day d\n"
    "            JOIN (SELECT product_id, max(v) AS top FROM per_day GROUP BY product_id) b\n"
    "              ON b.product_id = d.product_id AND d.v = b.top GROUP BY d.product_id),\n"
    "ship AS (SELECT o.product_id, COUNT(s.shipment_date) AS shipped_rows,\n"
    "                COUNT(*) FILTER (WHERE s.delivery_date IS NULL AND s.shipment_date - o.order_date >= 6) AS late_rows\n"
    "         FROM cur_ships s JOIN cur_orders o ON o.order_id = s.order_id GROUP BY o.product_id),\n"
    "card AS (\n"
    "SELECT p.product_id, p.product_name, rev.review_points_sum, rev.tt_review_points,\n"
    + ",\n".join(
        f"  {_pct(f'rev.s{k}', 'rev.tt_review_points')} AS pct_{name}_star_review"
        for k, name in enumerate(_STAR_NAMES, 1)
    )
    + ",\n  t.most_ordered_day,\n"
    "  CASE WHEN t.most_ordered_day IS NULL THEN NULL ELSE EXISTS (\n"
    "       SELECT 1 FROM dim_dates d WHERE d.calendar_dt = t.most_ordered_day\n"
    "       AND d.day_of_the_week_num BETWEEN 1 AND 5 AND d.working_day = FALSE) END AS is_public_holiday,\n"
    f"  {_pct('ship.late_rows', 'ship.shipped_rows')} AS pct_late_shipments,\n"
    f"  100.0 - ({_pct('ship.late_rows', 'ship.shipped_rows')}) AS pct_early_shipments\n"
    "FROM dim_products p\n"
    "LEFT JOIN rev ON rev.product_id = p.product_id\n"
    "LEFT JOIN top_day t ON t.product_id = p.product_id\n"
    "LEFT JOIN ship ON ship.product_id = p.product_id\n"
    "WHERE rev.product_id IS NOT NULL OR p.product_id IN (SELECT product_id FROM cur_orders))\n"
)

PRODUCT_SCORECARD_SQL = _SCORECARD_BODY + "SELECT * FROM card\n"

BEST_PERFORMING_PRODUCT_SQL = (
    _SCORECARD_BODY
    + ", winner AS (\n"
    + BEST_PRODUCT_SQL
    + ")\n"
    "SELECT current_date AS ingestion_date, c.product_name, c.most_ordered_day, c.is_public_holiday,\n"
    "       CAST(c.tt_review_points AS INTEGER) AS tt_review_points,\n"
    + ",\n".join(f"       c.pct_{name}_star_review" for name in _STAR_NAMES)
    + ",\n       c.pct_early_shipments, c.pct_late_shipments\n"
    "FROM card c JOIN winner w ON w.product_id = c.product_id\n"
)

STAGE_CURRENT_ORDERS_SQL = f"""
WITH {_CURRENT}
SELECT order_id, customer_id, order_date, product_id, unit_price, quantity, amount, ingested_at
FROM cur_orders
"""

STAGE_CURRENT_SHIPMENTS_SQL = f"""
WITH {_CURRENT}
SELECT shipment_id, order_id, shipment_date, delivery_date, ingested_at
FROM cur_ships
"""

# The streaming queries end in the same state as these batch queries over the whole feed.
STREAM_ORDER_UPSERTS_SQL = STAGE_CURRENT_ORDERS_SQL
STREAM_SHIPMENT_UPSERTS_SQL = STAGE_CURRENT_SHIPMENTS_SQL
STREAM_HOLIDAY_ORDERS_BY_MONTH_SQL = HOLIDAY_ORDERS_BY_MONTH_SQL
STREAM_REVIEW_STAR_COUNTS_SQL = REVIEW_STAR_COUNTS_SQL

STREAM_ORDER_ARRIVALS_BY_HOUR_SQL = """
SELECT to_timestamp((epoch_us(ingested_at) // 3600000000) * 3600) AS window_start,
       COUNT(*) AS rows, COUNT(DISTINCT order_id) AS distinct_orders
FROM customer_orders
GROUP BY 1
"""
