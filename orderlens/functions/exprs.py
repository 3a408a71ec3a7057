"""Column expressions shared by several queries.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
INT_MAX = 2_147_483_647


def pct_half_up(part: str, whole: str) -> Column:
    """100 * part / whole rounded to two decimals, halves away from zero, as a double.

    Computed in integer arithmetic, so it is exact for any non-negative 64-bit counts: the
    number of hundredths of a percent is floor((20000 * part + whole) / (2 * whole)),
    evaluated in 38-digit decimals so the product cannot overflow. Null when ``whole`` is
    0 or null.
    """
    n = f"CAST({part} AS DECIMAL(38, 0))"
    d = f"CAST({whole} AS DECIMAL(38, 0))"
    return F.expr(f"CASE WHEN {whole} > 0 THEN CAST((({n} * 20000 + {d}) div ({d} * 2)) AS DOUBLE) / 100 END")


def complement_pct(pct: str) -> Column:
    """100 minus an already rounded percentage, as a plain double subtraction."""
    return F.lit(100.0) - F.col(pct)


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole days from ``earlier`` to ``later``; negative allowed, null if either is null."""
    return F.datediff(_c(later), _c(earlier))


def is_late_undelivered(late_days: int) -> Column:
    """A shipment with no delivery date that left ``late_days`` or more after its order.

    Never null: an unshipped row or one without an order date is not late.
    """
    return F.coalesce(
        F.col("delivery_date").isNull()
        & (F.datediff(F.col("shipment_date"), F.col("order_date")) >= F.lit(late_days)),
        F.lit(False),
    )


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: str | Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    micros = F.unix_micros(_c(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def date_lit(value: dt.date | str) -> Column:
    """A date literal from a date or an ISO ``yyyy-MM-dd`` string."""
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def checked_int(column: str | Column, name: str) -> Column:
    """Narrow a count to int, raising instead of wrapping when it does not fit."""
    c = _c(column)
    return F.when(
        c > F.lit(INT_MAX),
        F.raise_error(F.lit(f"{name} exceeds the int range")),
    ).otherwise(c).cast("int")


def _c(value: str | Column) -> Column:
    return F.col(value) if isinstance(value, str) else value
