"""Check that every query with a reference SQL statement matches DuckDB's result for that statement."""

import importlib
import pkgutil

import duckdb
import pytest

from tallyhouse import queries
from tallyhouse.sources.tables import SCHEMAS
from tests.support import assert_same_rows, get_physical_plan


def _discover_sql_queries():
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, sql in vars(module).items():
            if name.endswith("_SQL"):
                query = getattr(module, name.removesuffix("_SQL").lower())
                yield pytest.param(query, sql, id=query.__name__)


@pytest.fixture(scope="module")
def database(data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        yield connection


@pytest.mark.parametrize(("query", "sql"), list(_discover_sql_queries()))
def test_query_matches_reference_sql(spark, data_dir, database, query, sql):
    result = query(spark, data_dir)
    expected = database.sql(sql)
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())
    assert "CartesianProduct" not in get_physical_plan(
        result
    ) and "NestedLoopJoin" not in get_physical_plan(result)
