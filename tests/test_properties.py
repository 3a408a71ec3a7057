"""Generated inputs: the current-state merge and exact rounding against direct computations."""

from __future__ import annotations

import datetime as dt
import math
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderlens.functions.exprs import pct_half_up
from orderlens.operators.current import latest_per_key

BASE = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)


@st.composite
def versions(draw):
    """Version histories of a few keys: re-sends repeat a row exactly, corrections differ."""
    rows = []
    for key in range(draw(st.integers(1, 12))):
        for offset in draw(st.sets(st.integers(0, 500), min_size=1, max_size=4)):
            row = (key, draw(st.integers(-5, 500) | st.none()), BASE + dt.timedelta(hours=offset))
            rows += [row] * draw(st.integers(1, 3))
    return draw(st.permutations(rows))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(versions())
def test_latest_per_key_picks_the_newest_version(spark, rows):
    df = spark.createDataFrame(rows, "k bigint, v int, ingested_at timestamp").repartition(3)
    got = sorted((r.k, r.v, r.ingested_at.replace(tzinfo=dt.timezone.utc)) for r in latest_per_key(df, "k").collect())
    newest = {}
    for k, v, at in rows:
        if k not in newest or at > newest[k][1]:
            newest[k] = (v, at)
    assert got == sorted((k, v, at) for k, (v, at) in newest.items())


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 2**63 - 1), st.integers(1, 2**63 - 1)), min_size=20, max_size=60))
def test_percentages_round_half_up_exactly(spark, pairs):
    edges = [(1, 8), (201, 20000), (5, 1000), (1, 3), (0, 7), (10**15, 10**15), (2**63 - 2, 2**63 - 1), (2**62, 2**63 - 1)]
    pairs = [(min(n, d), d) for n, d in pairs] + edges
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    got = [r[0] for r in df.select(pct_half_up("n", "d")).collect()]
    # Exact: hundredths of a percent, halves rounded up, from rational arithmetic.
    expected = [math.floor(Fraction(10000 * n, d) + Fraction(1, 2)) / 100 for n, d in pairs]
    assert got == expected
