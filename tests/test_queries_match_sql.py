"""Check that each query with a SQL equivalent returns the same rows and avoids slow operators."""

import importlib
import pkgutil

import pytest

from shelfwise import queries
from tests.support import assert_rows_equal, run_sql


def discover_sql_queries():
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if module_info.name.endswith("_sql"):
            statements = vars(importlib.import_module(module_info.name))
            for name, query in vars(
                importlib.import_module(module_info.name[:-4])
            ).items():
                if (
                    name.islower()
                    and name.upper() in statements
                    and not name.startswith("_")
                ):
                    yield pytest.param(query, statements[name.upper()], id=name)


@pytest.mark.parametrize(("query", "sql"), list(discover_sql_queries()))
def test_query_matches_reference_sql(spark, sample_tables, query, sql):
    result_df = query(spark, sample_tables)
    expected = run_sql(sample_tables, sql)

    assert expected.num_rows > 0
    assert result_df.columns == expected.column_names
    assert_rows_equal(result_df, expected)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in plan
