"""Every query with reference SQL returns exactly what the SQL returns.

The SQL is written independently of the DataFrame code and runs in DuckDB over the same
tables. Both the smallest table set and the dirty ``odd`` set (nulls, repeated rows and
keys, corrections, malformed CSV lines) are checked.
"""

from __future__ import annotations

import pytest

from orderlens.operators import quality_reference_sql, reference_sql
from orderlens.plans import checks, landing, monitoring, reports, runs, runs_reference_sql, snapshots, staging
from orderlens.sources import csv_reference_sql
from orderlens.streaming import feeds
from tests.conftest import assert_same_rows, duck_for

JOB_MODULES = (reports, checks, landing, monitoring, snapshots, staging, runs, feeds)
SQL_MODULES = (reference_sql, quality_reference_sql, csv_reference_sql, runs_reference_sql)


SQL = {
    n[: -len("_SQL")].lower(): getattr(m, n)
    for m in SQL_MODULES
    for n in dir(m)
    if n.endswith("_SQL") and not n.startswith("_")
}
JOBS = {
    n[len("run_"):]: getattr(m, n)
    for m in JOB_MODULES
    for n in dir(m)
    if n.startswith("run_") and getattr(getattr(m, n), "__module__", None) == m.__name__
}
PAIRS = sorted((name, JOBS[name], SQL[name]) for name in SQL if name in JOBS)


def test_every_reference_sql_has_a_job():
    assert set(SQL) <= set(JOBS)


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_matches_reference_sql(spark, data_dir, table_set, name, job, sql):
    root = f"{data_dir}/{table_set}"
    df = job(spark, root)
    assert_same_rows(df, duck_for(root).execute(sql).fetchall())
