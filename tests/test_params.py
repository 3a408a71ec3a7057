"""Report parameters accept ISO dates and refuse impossible settings."""

from __future__ import annotations

import datetime as dt

import pytest

from orderlens.params import DEFAULT_PARAMS, ReportParams


def test_defaults_and_iso_dates():
    assert DEFAULT_PARAMS.window_start == dt.date(2021, 10, 1)
    assert DEFAULT_PARAMS.window_end == dt.date(2022, 11, 11)
    assert DEFAULT_PARAMS.as_of == dt.date(2022, 9, 5)
    assert (DEFAULT_PARAMS.late_days, DEFAULT_PARAMS.overdue_days) == (6, 15)
    p = ReportParams(window_start="2022-01-01", ingestion_date="2022-11-12")
    assert p.window_start == dt.date(2022, 1, 1) and p.ingestion_date == dt.date(2022, 11, 12)
    assert p.with_(late_days=3).late_days == 3


@pytest.mark.parametrize(
    "changes",
    [
        {"window_start": "2023-01-01"},
        {"late_days": -1},
        {"overdue_days": -5},
        {"lateness_days": -1},
        {"top_k": 0},
    ],
)
def test_impossible_settings_are_refused(changes):
    with pytest.raises(ValueError):
        ReportParams(**changes)
