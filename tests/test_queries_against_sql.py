"""Check that each built-in query with reference SQL matches the DuckDB result for that SQL."""

import inspect

import pytest

from barmill.catalog import get_builtin_queries
from tests.comparison import assert_matches_sql

CASES = [
    pytest.param(query, sql, id=name)
    for name, query in get_builtin_queries().items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
]


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


def test_all_non_model_queries_have_reference_sql():
    names_with_sql = {case.id for case in CASES}
    for name, query in get_builtin_queries().items():
        assert name in names_with_sql or query.__module__.startswith("barmill.models.")
