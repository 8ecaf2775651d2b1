"""Every query with a DuckDB statement returns exactly what it states."""

import pytest

import compare
from sample_tables import tables
from meterflow.plans import queries, expected_sql


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", expected_sql.names())
def test_query_matches_statement(spark, name, data):
    base = tables(data)
    only_spark, only_duck = compare.diff(getattr(queries, name)(spark, base), base, expected_sql.statement(name))
    assert not only_spark and not only_duck, (list(only_spark.items())[:3], list(only_duck.items())[:3])
