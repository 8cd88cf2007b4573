"""Every query that has a DuckDB statement returns the same rows."""

import pytest

import compare
from edlake.plans import catalog, modeling
from edlake.plans.sql import oracle_queries

QUERIES = oracle_queries()


def query_function(name):
    return getattr(catalog, name, None) or getattr(modeling, name)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, folder, name):
    con = compare.duckdb_connection(folder)
    got = compare.spark_rows(query_function(name)(spark, folder))
    want = compare.duck_rows(con, QUERIES[name])
    assert not compare.diff(got, want)
