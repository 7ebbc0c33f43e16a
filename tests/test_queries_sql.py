"""Every table query with stated SQL returns exactly the rows DuckDB computes from it."""

from __future__ import annotations

import os

import pytest

from table_rows import duck_connection, duck_rows, spark_rows
from wordtally.plans import corpus_queries
from wordtally.plans.sql import sql_names, sql_text


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    c = duck_connection(path)
    yield path, c
    c.close()


# Scores of collocations are long sums; their own test compares them with a tolerance.
@pytest.mark.parametrize("name", [n for n in sql_names() if n != "job_collocations"])
def test_query_matches_sql(spark, tables, name):
    path, con = tables
    df = getattr(corpus_queries, name)(spark, path)
    got = spark_rows(df)
    want = duck_rows(con, sql_text(name), df.columns)
    assert sum(got.values()) == sum(want.values())
    assert got == want
