"""Reference SQL for the CSV landing queries, for DuckDB over ``csv_drops`` as a view.

Written independently of the Spark expressions (RE2 full matches, ``TRY_CAST``,
``split_part``) so tests can check one against the other.
"""

_FEED = (
    "CASE WHEN split_part(regexp_replace(object_key, '^.*/', ''), '-', 1) "
    "IN ('orders', 'reviews', 'shipment_deliveries') "
    "THEN split_part(regexp_replace(object_key, '^.*/', ''), '-', 1) END"
)

CSV_OBJECT_MANIFEST_SQL = f"""
SELECT object_key,
       {_FEED} AS feed,
       TRY_CAST(regexp_extract(object_key, 'dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1) AS DATE) AS drop_date,
       COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE line_number > 1) AS data_lines,
       CAST(SUM(strlen(line) + 1) AS BIGINT) AS bytes,
       max(CASE WHEN line_number = 1 THEN line END) AS header
FROM csv_drops
GROUP BY object_key
"""

_SPLIT = f"""
d AS (SELECT DISTINCT object_key, line_number, line FROM csv_drops WHERE line_number > 1),
f AS (SELECT object_key, line_number, line, {_FEED} AS feed,
             string_split(regexp_replace(line, '\\r$', ''), ',') AS raw
      FROM d)"""


def _u(i: int) -> str:
    """Field i (1-based) without its wrapping quotes."""
    r = f"raw[{i}]"
    return (
        f"(CASE WHEN regexp_full_match({r}, '\".*\"') "
        f"THEN replace(substr({r}, 2, length({r}) - 2), '\"\"', '\"') ELSE {r} END)"
    )


def _int_ok(i: int, t: str) -> str:
    return f"(regexp_full_match({_u(i)}, ' *-?[0-9]+ *') AND TRY_CAST(trim({_u(i)}) AS {t}) IS NOT NULL)"


def _date_ok(i: int) -> str:
    return f"(regexp_full_match({_u(i)}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST({_u(i)} AS DATE) IS NOT NULL)"


def _opt_date_ok(i: int) -> str:
    return f"(raw[{i}] = '' OR {_date_ok(i)})"


_ORDERS_OK = (
    "len(raw) = 7 AND "
    + " AND ".join(
        [_int_ok(1, "BIGINT"), _int_ok(2, "BIGINT"), _date_ok(3), _int_ok(4, "BIGINT"),
         _int_ok(5, "INTEGER"), _int_ok(6, "INTEGER"), _int_ok(7, "INTEGER")]
    )
)
_REVIEWS_OK = f"len(raw) = 2 AND {_int_ok(1, 'INTEGER')} AND {_int_ok(2, 'BIGINT')}"
_SHIPMENTS_OK = (
    f"len(raw) = 4 AND {_int_ok(1, 'BIGINT')} AND {_int_ok(2, 'BIGINT')} "
    f"AND {_opt_date_ok(3)} AND {_opt_date_ok(4)}"
)

LOAD_ORDERS_CSV_SQL = f"""
WITH {_SPLIT}
SELECT object_key, line_number,
       TRY_CAST(trim({_u(1)}) AS BIGINT) AS order_id,
       TRY_CAST(trim({_u(2)}) AS BIGINT) AS customer_id,
       TRY_CAST({_u(3)} AS DATE) AS order_date,
       TRY_CAST(trim({_u(4)}) AS BIGINT) AS product_id,
       TRY_CAST(trim({_u(5)}) AS INTEGER) AS unit_price,
       TRY_CAST(trim({_u(6)}) AS INTEGER) AS quantity,
       TRY_CAST(trim({_u(7)}) AS INTEGER) AS amount
FROM f
WHERE feed = 'orders' AND {_ORDERS_OK}
"""

LOAD_REVIEWS_CSV_SQL = f"""
WITH {_SPLIT}
SELECT object_key, line_number,
       TRY_CAST(trim({_u(1)}) AS INTEGER) AS review,
       TRY_CAST(trim({_u(2)}) AS BIGINT) AS product_id
FROM f
WHERE feed = 'reviews' AND {_REVIEWS_OK}
"""

LOAD_SHIPMENTS_CSV_SQL = f"""
WITH {_SPLIT}
SELECT object_key, line_number,
       TRY_CAST(trim({_u(1)}) AS BIGINT) AS shipment_id,
       TRY_CAST(trim({_u(2)}) AS BIGINT) AS order_id,
       CASE WHEN raw[3] = '' THEN NULL ELSE TRY_CAST({_u(3)} AS DATE) END AS shipment_date,
       CASE WHEN raw[4] = '' THEN NULL ELSE TRY_CAST({_u(4)} AS DATE) END AS delivery_date
FROM f
WHERE feed = 'shipment_deliveries' AND {_SHIPMENTS_OK}
"""

QUARANTINE_MALFORMED_LINES_SQL = f"""
WITH {_SPLIT}
SELECT object_key, line_number, feed, line
FROM f
WHERE NOT COALESCE(CASE feed
        WHEN 'orders' THEN {_ORDERS_OK}
        WHEN 'reviews' THEN {_REVIEWS_OK}
        WHEN 'shipment_deliveries' THEN {_SHIPMENTS_OK}
        ELSE FALSE END, FALSE)
"""
