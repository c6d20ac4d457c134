"""Test that every query expressible in SQL returns the same rows as its DuckDB reference query."""

import pytest

from footfall.analytics import queries as analytics
from footfall.analytics import sql as analytics_sql
from footfall.operators import queries as operators
from footfall.operators import sql as operators_sql
from footfall.plans import queries as plans
from footfall.plans import sql as plans_sql
from tests.support.compare import assert_matches_sql

CASES = [
    pytest.param(query, getattr(sql_module, name.upper()), id=name)
    for query_module, sql_module in (
        (operators, operators_sql),
        (plans, plans_sql),
        (analytics, analytics_sql),
    )
    for name, query in vars(query_module).items()
    if hasattr(sql_module, name.upper())
    and getattr(query, "__module__", None) == query_module.__name__
]


@pytest.mark.parametrize(("query", "statement"), CASES)
def test_query_matches_reference_sql(spark, tables, query, statement):
    assert_matches_sql(query(spark, tables), statement, tables)


def test_json_export_contains_fields_of_every_view(spark, tables):
    assert_matches_sql(
        plans.record_json_export(spark, tables).drop("line"),
        plans_sql.EXPORTED_MEMBERS,
        tables,
    )
