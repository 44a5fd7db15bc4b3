"""Tests that each query with reference SQL returns the same rows as that SQL does in DuckDB."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from cardiosift.models import bundle
from cardiosift.operators import joins, running, splitting
from cardiosift.queries.catalog import all_queries
from tests.compare import assert_matches_sql


def queries_with_sql():
    """Yield (query, SQL) parameters, looking up the uppercased query name in the sibling `_sql` module."""
    for name, query in all_queries().items():
        sql_module = f"{query.__module__}_sql"
        if find_spec(sql_module) and (
            sql := getattr(import_module(sql_module), name.upper(), None)
        ):
            yield pytest.param(query, sql, id=name)


pytestmark = pytest.mark.parametrize(("query", "sql"), list(queries_with_sql()))


def test_matches_sql_on_typical_data(spark, small_data, query, sql):
    assert_matches_sql(query(spark, small_data), sql, small_data)


def test_matches_sql_on_adversarial_data_with_large_scale_plans(
    spark, hostile_data, monkeypatch, query, sql
):
    monkeypatch.setattr(running, "ROWS_PER_RANGE", 40)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(splitting, "MAX_FINALISTS", 1)
    monkeypatch.setattr(bundle, "BUNDLES_AT_ONCE", 2)
    assert_matches_sql(query(spark, hostile_data), sql, hostile_data)


def test_matches_sql_on_empty_data(spark, empty_data, query, sql):
    assert_matches_sql(query(spark, empty_data), sql, empty_data)


def test_matches_sql_on_edge_case_data(spark, odd_data, query, sql):
    assert_matches_sql(query(spark, odd_data), sql, odd_data)
