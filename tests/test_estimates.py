"""Estimates stay inside their stated error bounds against exact DuckDB answers."""

from __future__ import annotations

import math

import pytest

from orderlens.operators.reference_sql import _CURRENT
from orderlens.plans import monitoring
from tests.conftest import duck_for


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_distinct_customers_within_five_percent(spark, data_dir, table_set):
    root = f"{data_dir}/{table_set}"
    exact = dict(
        ((y, m), n)
        for y, m, n in duck_for(root).execute(
            f"WITH {_CURRENT} SELECT year(order_date), month(order_date), COUNT(DISTINCT customer_id) "
            "FROM cur_orders WHERE order_date IS NOT NULL GROUP BY 1, 2"
        ).fetchall()
    )
    got = {(r.year, r.month): r.customers_estimate for r in monitoring.run_approx_distinct_customers_by_month(spark, root).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, key


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_lag_quantiles_are_within_rank_tolerance(spark, data_dir, table_set):
    root = f"{data_dir}/{table_set}"
    lags = {}
    for y, m, lag in duck_for(root).execute(
        f"WITH {_CURRENT} SELECT year(o.order_date), month(o.order_date), s.shipment_date - o.order_date "
        "FROM cur_ships s JOIN cur_orders o ON o.order_id = s.order_id "
        "WHERE s.shipment_date IS NOT NULL AND o.order_date IS NOT NULL"
    ).fetchall():
        lags.setdefault((y, m), []).append(lag)
    rows = monitoring.run_approx_ship_lag_quantiles(spark, root).collect()
    assert {(r.year, r.month) for r in rows} == set(lags)
    for r in rows:
        values = sorted(lags[(r.year, r.month)])
        n = len(values)
        assert r.shipped_rows == n
        for q, got in ((0.5, r.lag_p50), (0.9, r.lag_p90), (0.99, r.lag_p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions, (q, got)
            assert min(abs(p - target) for p in range(positions[0], positions[-1] + 1)) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_heavy_hitters(spark, data_dir, table_set):
    root = f"{data_dir}/{table_set}"
    con = duck_for(root)
    total = con.execute("SELECT COUNT(*) FROM product_reviews").fetchall()[0][0]
    shares = {p: n / total for p, n in con.execute("SELECT product_id, COUNT(*) FROM product_reviews GROUP BY 1").fetchall()}
    got = {r.product_id: r.share_estimate for r in monitoring.run_approx_top_reviewed_products(spark, root).collect()}
    assert {p for p, s in shares.items() if s >= 0.01} <= set(got)
    assert all(shares[p] >= 0.009 for p in got)
    assert all(abs(got[p] - shares[p]) <= 0.001 for p in got)
