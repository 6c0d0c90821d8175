"""Every query with a SQL equivalent returns exactly the same rows as DuckDB."""

import pytest

from curbflow.plans import (
    accidents,
    accidents_sql,
    ingest,
    ingest_sql,
    places,
    places_sql,
    trips,
    trips_sql,
)
from tests.comparing import assert_same_rows, run_sql

MODULES = [
    (ingest, ingest_sql),
    (trips, trips_sql),
    (places, places_sql),
    (accidents, accidents_sql),
]

parametrize_queries = pytest.mark.parametrize(
    "query, sql",
    [
        pytest.param(query, getattr(sql_module, name.upper()), id=name)
        for query_module, sql_module in MODULES
        for name, query in vars(query_module).items()
        if name.islower() and hasattr(sql_module, name.upper())
    ],
)


@parametrize_queries
def test_matches_duckdb_on_edge_cases_with_hot_keys_and_no_broadcast(
    spark, tangled_dir, crowded, query, sql
):
    expected = run_sql(tangled_dir, sql)
    assert expected.num_rows > 0
    assert_same_rows(query(spark, tangled_dir), expected)


@parametrize_queries
def test_matches_duckdb_on_realistic_week(spark, week_dir, query, sql):
    assert_same_rows(query(spark, week_dir), run_sql(week_dir, sql))
