"""Generated lines: Spark's line rules agree with a direct Python reading of the same rules.

Every line here is generated for the test, most of them deliberately malformed.
"""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderlens.sources import csv_lines

KEYS = {
    "orders": "landing/dt=2022-11-05/orders-000-0001.csv",
    "reviews": "landing/dt=2022-11-05/reviews-000-0001.csv",
    "shipment_deliveries": "landing/dt=2022-11-05/shipment_deliveries-000-0001.csv",
}
KINDS = {
    "orders": ["bigint", "bigint", "date", "bigint", "int", "int", "int"],
    "reviews": ["int", "bigint"],
    "shipment_deliveries": ["bigint", "bigint", "nullable_date", "nullable_date"],
}
LIMITS = {"int": 2**31, "bigint": 2**63}


def _unquote(field: str) -> str:
    if len(field) >= 2 and field.startswith('"') and field.endswith('"'):
        return field[1:-1].replace('""', '"')
    return field


def _valid(field: str, kind: str) -> bool:
    text = _unquote(field)
    if kind in LIMITS:
        if not re.fullmatch(r" *-?[0-9]+ *", text):
            return False
        return -LIMITS[kind] <= int(text.strip()) < LIMITS[kind]
    if kind == "nullable_date" and field == "":
        return True
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return False
    try:
        dt.date.fromisoformat(text)
    except ValueError:
        return False
    return True


def accepted(feed: str, line: str) -> bool:
    """The line rules read directly: one trailing CR off, split, count, check each field."""
    body = line[:-1] if line.endswith("\r") else line
    fields = body.split(",")
    kinds = KINDS[feed]
    return len(fields) == len(kinds) and all(_valid(f, k) for f, k in zip(fields, kinds))


integer_text = st.one_of(
    st.integers(-(2**63), 2**63 - 1).map(str),
    st.integers(-(2**31), 2**31 - 1).map(str),
    st.integers(2**31, 2**33).map(str),
    st.sampled_from(["", "x", "1e3", "+5", "N/A", "0", "-0", "007", "9223372036854775808"]),
)
date_text = st.one_of(
    st.dates(dt.date(1990, 1, 1), dt.date(2030, 12, 31)).map(str),
    st.sampled_from(["", "2022-02-30", "2022/07/01", "2022-7-1", "20220701", " 2022-07-01"]),
)


@st.composite
def field(draw):
    text = draw(st.one_of(integer_text, date_text))
    style = draw(st.sampled_from(["plain", "padded", "quoted", "quoted_padded"]))
    if style == "padded":
        text = f" {text} "
    elif style == "quoted":
        text = f'"{text}"'
    elif style == "quoted_padded":
        text = f'" {text} "'
    return text


@st.composite
def line(draw):
    feed = draw(st.sampled_from(list(KINDS)))
    n = len(KINDS[feed]) + draw(st.sampled_from([0, 0, 0, -1, 1]))
    text = ",".join(draw(field()) for _ in range(max(n, 1)))
    if draw(st.booleans()):
        text += draw(st.sampled_from(["\r", "\r\r", " "]))
    return feed, text


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line(), min_size=40, max_size=80))
def test_line_rules_match_direct_reading(spark, generated):
    rows = [(KEYS[feed], i + 2, text) for i, (feed, text) in enumerate(generated)]
    drops = spark.createDataFrame(rows, "object_key string, line_number bigint, line string")
    got = {(r.object_key, r.line_number): r.accepted for r in csv_lines.classify_lines(drops).collect()}
    expected = {(KEYS[feed], i + 2): accepted(feed, text) for i, (feed, text) in enumerate(generated)}
    assert got == expected
    quarantined = {(r.object_key, r.line_number) for r in csv_lines.quarantine_malformed_lines(drops).collect()}
    assert quarantined == {k for k, ok in expected.items() if not ok}
