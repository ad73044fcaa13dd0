"""Every report with SQL beside it returns the same rows as that SQL on DuckDB,
on the regular tables and on the copy with nulls, repeated rows and keys."""

import pytest

from storeledger.operators.sql_text import duckdb_sql, sql_names
from storeledger.plans import jobs, queries
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

# The sketch estimate must lie within 5 % of the exact count.
TOLERANCES = {"approx_monthly_baskets": {"baskets_approx": 0.05}}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sql_names())
def test_report_matches_sql(spark, folder, con, name):
    job = getattr(queries, name, None) or getattr(jobs, name)
    df = job(spark, folder)
    expected = con.execute(duckdb_sql(name)).fetchall()
    cols = [d[0] for d in con.description]
    assert cols == df.columns
    assert_same_rows(df.collect(), expected, cols, TOLERANCES.get(name))
