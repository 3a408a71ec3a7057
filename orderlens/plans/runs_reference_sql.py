"""Reference SQL for the run-level jobs, for DuckDB over the source tables as views.

They state what each run reports about itself: exported headers and row counts, staged
and rejected row counts of the load, and whether the daily run may publish.
"""

from orderlens.operators.products import REPORT_COLUMNS
from orderlens.operators.holidays import MONTH_COLUMNS
from orderlens.operators.quality_reference_sql import VALIDATION_GATE_SQL
from orderlens.operators.reference_sql import BEST_PERFORMING_PRODUCT_SQL, BEST_PRODUCT_SQL
from orderlens.sources.csv_reference_sql import _ORDERS_OK, _REVIEWS_OK, _SHIPMENTS_OK, _SPLIT

_HEADERS = {
    "agg_public_holiday": ",".join(("ingestion_date", *MONTH_COLUMNS)),
    "agg_shipments": "ingestion_date,tt_late_shipments,tt_undelivered_items",
    "best_performing_product": ",".join(REPORT_COLUMNS),
}

EXPORT_REPORT_CSV_SQL = f"""
SELECT 'agg_public_holiday' AS report_name, '{_HEADERS['agg_public_holiday']}' AS header, CAST(1 AS BIGINT) AS data_rows
UNION ALL
SELECT 'agg_shipments', '{_HEADERS['agg_shipments']}', 1
UNION ALL
SELECT 'best_performing_product', '{_HEADERS['best_performing_product']}', (SELECT COUNT(*) FROM ({BEST_PRODUCT_SQL}))
"""

_DIM_KEYS = [
    ("dim_customers", "customer_id"),
    ("dim_addresses", "postal_code"),
    ("dim_products", "product_id"),
    ("dim_dates", "calendar_dt"),
]

EXTRACT_LOAD_RUN_SQL = (
    f"WITH {_SPLIT},\n"
    "fate AS (SELECT feed, COALESCE(CASE feed\n"
    f"    WHEN 'orders' THEN {_ORDERS_OK}\n"
    f"    WHEN 'reviews' THEN {_REVIEWS_OK}\n"
    f"    WHEN 'shipment_deliveries' THEN {_SHIPMENTS_OK} END, FALSE) AS ok FROM f),\n"
    "counts AS (\n"
    "  SELECT v.t AS table_name,\n"
    "         (SELECT COUNT(*) FROM fate WHERE feed = v.t) AS source_rows,\n"
    "         (SELECT COUNT(*) FROM fate WHERE feed = v.t AND ok) AS staged_rows,\n"
    "         (SELECT COUNT(*) FROM fate WHERE feed = v.t AND NOT ok) AS rejected_rows\n"
    "  FROM (VALUES ('orders'), ('reviews'), ('shipment_deliveries')) v(t)\n"
    + "".join(
        f"  UNION ALL SELECT '{t}', (SELECT COUNT(*) FROM {t}), (SELECT COUNT(*) FROM {t}),\n"
        f"    (SELECT COALESCE(SUM(n), 0) FROM (SELECT {k}, COUNT(*) AS n FROM {t} GROUP BY {k}) x\n"
        f"     WHERE {k} IS NULL OR n > 1)\n"
        for t, k in _DIM_KEYS
    )
    + ")\n"
    "SELECT table_name, CAST(source_rows AS BIGINT) AS source_rows, CAST(staged_rows AS BIGINT) AS staged_rows,\n"
    "       CAST(rejected_rows AS BIGINT) AS rejected_rows,\n"
    "       (SELECT max(rejected_rows) FROM counts) = 0 AS committed\n"
    "FROM counts\n"
)

_FILLED = " AND ".join(f"{c} IS NOT NULL" for c in REPORT_COLUMNS)

DAILY_REPORT_RUN_SQL = f"""
WITH gate AS ({VALIDATION_GATE_SQL}),
bpp AS ({BEST_PERFORMING_PRODUCT_SQL}),
ok AS (
    SELECT (SELECT bool_and(passed) FROM gate)
       AND (SELECT COUNT(*) FROM bpp) = 1
       AND (SELECT COUNT(*) FROM bpp WHERE {_FILLED}) = 1 AS publish
)
SELECT 'agg_public_holiday' AS report_name, current_date AS ingestion_date, CAST(1 AS BIGINT) AS report_rows,
       (SELECT publish FROM ok) AS published
UNION ALL
SELECT 'agg_shipments', current_date, 1, (SELECT publish FROM ok)
UNION ALL
SELECT 'best_performing_product', current_date, (SELECT COUNT(*) FROM bpp), (SELECT publish FROM ok)
"""
