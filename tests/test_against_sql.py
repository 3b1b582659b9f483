"""Check each predefined query against the same-named SQL constant in `sql`, where one exists."""

from importlib import import_module

import pytest

from tests.support import assert_matches_sql, get_query_plan

PACKAGES = ("delivery", "store", "analytics", "network", "text", "plans")


def collect_query_sql_pairs() -> list:
    pairs = []
    for package in PACKAGES:
        queries = import_module(f"patentloom.{package}.queries")
        for name, statement in vars(import_module(f"patentloom.{package}.sql")).items():
            if name.isupper() and (query := getattr(queries, name.lower(), None)):
                pairs.append(pytest.param(query, statement, id=query.__name__))
    return pairs


pytestmark = pytest.mark.parametrize(("query", "statement"), collect_query_sql_pairs())


def test_matches_sql_on_sample_data(spark, sample_dir, query, statement):
    assert_matches_sql(query(spark, sample_dir), sample_dir, statement)


def test_matches_sql_on_edge_cases_without_broadcast_joins(
    spark, odd_dir, no_broadcasts, query, statement
):
    result = query(spark, odd_dir)
    plan = get_query_plan(result)
    assert not [
        node for node in ("Cartesian", "NestedLoop", "BatchEvalPython") if node in plan
    ]
    assert_matches_sql(result, odd_dir, statement)


def test_matches_sql_on_empty_tables(spark, empty_dir, query, statement):
    assert_matches_sql(query(spark, empty_dir), empty_dir, statement)
