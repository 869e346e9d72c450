"""Compare dataset queries with their reference SQL on sample, edge-case and empty data."""

import sys

import pytest

from hitmill.queries import dataset_queries
from hitmill.queries.reports import FAILING_HOSTS_SQL
from tests.support import assert_matches_sql, get_dataset_path

QUERIES = dataset_queries()
REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
} | {"table_sql_query": FAILING_HOSTS_SQL}


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_sql_on_sample_data(spark, name):
    data_dir = get_dataset_path("sf0.01")
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, REFERENCE_SQL[name])


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_sql_on_edge_cases(spark, odd_dataset, name):
    assert_matches_sql(
        QUERIES[name](spark, odd_dataset), odd_dataset, REFERENCE_SQL[name]
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dataset, name):
    result = QUERIES[name](spark, empty_dataset)
    if name in REFERENCE_SQL:
        assert_matches_sql(result, empty_dataset, REFERENCE_SQL[name])
    else:
        assert len(result.collect()) == (
            336 if name == "hourly_traffic_forecast" else 0
        )
