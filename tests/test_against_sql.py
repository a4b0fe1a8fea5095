"""Tests that each query with a DuckDB reference statement returns the same columns and rows as that statement."""

import pkgutil
from importlib import import_module

import pytest

import tracklake
from tests.comparing import assert_matches_sql


def queries_with_sql():
    """Yield each query in a module ``m`` paired with the matching uppercase SQL constant in ``m_sql``."""
    for module_info in pkgutil.walk_packages(tracklake.__path__, "tracklake."):
        if module_info.name.endswith("_sql"):
            sql_module = import_module(module_info.name)
            module = import_module(module_info.name.removesuffix("_sql"))
            for name, query in vars(module).items():
                accepts_sf_dir = "sf_dir" in getattr(query, "__annotations__", {})
                if (
                    accepts_sf_dir
                    and query.__module__ == module.__name__
                    and hasattr(sql_module, name.upper())
                ):
                    yield pytest.param(
                        query, getattr(sql_module, name.upper()), id=name
                    )


parametrize_queries = pytest.mark.parametrize(
    ("query", "sql"), list(queries_with_sql())
)


@parametrize_queries
def test_matches_sql_on_realistic_tables(spark, medium_dir, query, sql):
    assert_matches_sql(query(spark, medium_dir), sql, medium_dir)


@parametrize_queries
@pytest.mark.usefixtures("without_broadcast")
def test_matches_sql_on_edge_cases_without_broadcast_joins(spark, odd_dir, query, sql):
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir)


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, query, sql):
    assert_matches_sql(query(spark, empty_dir), sql, empty_dir)
