"""Every query with reference SQL must return the same rows as that SQL run by DuckDB on the same tables."""

import os

import duckdb
import pytest

from helpers import assert_same_rows
from storelens.operators.sql import reference_sql
from storelens.plans import dashboards, reports

TABLES = ["stores_raw", "products_raw", "customers_raw", "sales_raw_enterprise", "returns_raw",
          "inventory_raw_enterprise", "sales_events_raw", "inventory_events_raw", "return_events_raw",
          "promotion_events_raw", "customer_events_raw"]


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, 'sf0.01', t)}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_matches_reference_sql(spark, duck, data_dir, name):
    module = reports if hasattr(reports, name) else dashboards
    df = getattr(module, name)(spark, os.path.join(data_dir, "sf0.01"))
    result = duck.execute(reference_sql()[name])
    assert [d[0] for d in result.description] == df.columns
    expected = result.fetchall()
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected)
    assert_same_rows(got, expected)


@pytest.fixture(scope="module")
def duck_odd(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, 'odd', t)}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_odd_tables(spark, duck_odd, data_dir, name):
    """The small table copy with NULLs, repeated rows and repeated keys gives the same rows as the SQL."""
    module = reports if hasattr(reports, name) else dashboards
    expected = duck_odd.execute(reference_sql()[name]).fetchall()
    got = [tuple(r) for r in getattr(module, name)(spark, os.path.join(data_dir, "odd")).collect()]
    assert_same_rows(got, expected)
