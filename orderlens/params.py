"""Run parameters shared by the reports.

Every date and threshold the reports use is a parameter here rather than a literal in a
query, so the same code serves any reporting window or as-of date.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


def _date(value: str | dt.date | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


@dataclass(frozen=True)
class ReportParams:
    """Parameters of one report run.

    window_start, window_end: inclusive reporting window for holiday orders.
    as_of: the day on which undelivered orders are aged (not the run date).
    late_days: a shipment that leaves this many days or more after its order is late.
    overdue_days: an unshipped order this many days old or more at ``as_of`` is overdue.
    ingestion_date: the run date stamped on each report; ``None`` means today.
    lateness_days: an order row landing more than this many days after its order date
        is reported as late-arriving.
    top_k: length of ranked product lists.
    """

    window_start: dt.date = dt.date(2021, 10, 1)
    window_end: dt.date = dt.date(2022, 11, 11)
    as_of: dt.date = dt.date(2022, 9, 5)
    late_days: int = 6
    overdue_days: int = 15
    ingestion_date: dt.date | None = None
    lateness_days: int = 7
    top_k: int = 10

    def __post_init__(self) -> None:
        for name in ("window_start", "window_end", "as_of", "ingestion_date"):
            object.__setattr__(self, name, _date(getattr(self, name)))
        if self.window_start > self.window_end:
            raise ValueError(f"window_start {self.window_start} is after window_end {self.window_end}")
        for name in ("late_days", "overdue_days", "lateness_days"):
            if getattr(self, name) < 0:
                raise ValueError(f"{name} must not be negative")
        if self.top_k < 1:
            raise ValueError("top_k must be at least 1")

    def with_(self, **changes) -> "ReportParams":
        return replace(self, **changes)


DEFAULT_PARAMS = ReportParams()
