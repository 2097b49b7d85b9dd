"""Tests that compare each query's result with its DuckDB reference SQL."""

import pytest

from tallyline.catalog import QUERIES
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_cases_concurrently,
    run_sql,
    settings,
    get_reference_sql,
)

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]

# Use a time zone with daylight saving, and disable auto-broadcast to get large-table join strategies.
NON_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def run_queries(request, spark, folder):
    def run_query(name):
        result_df = QUERIES[name](spark, folder)
        return result_df.columns, collect_sorted_rows(result_df)

    return run_cases_concurrently(request, run_query)


@pytest.fixture(scope="module")
def sample_results(request, spark, small_tables):
    return run_queries(request, spark, small_tables)


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_tables):
    with settings(spark, NON_DEFAULT_CONF):
        return run_queries(request, spark, awkward_tables)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_tables):
    return run_queries(request, spark, empty_tables)


def get_validated_rows(results, name, folder):
    columns, rows = results[name].result()
    expected_columns, expected_rows = run_sql(folder, get_reference_sql(name))
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
    return rows


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_on_sample_tables(sample_results, small_tables, name):
    assert get_validated_rows(sample_results, name, small_tables)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_on_edge_case_tables(
    awkward_results, awkward_tables, name
):
    assert get_validated_rows(awkward_results, name, awkward_tables)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(empty_results, empty_tables, name):
    if name in QUERIES_WITH_SQL:
        get_validated_rows(empty_results, name, empty_tables)
    else:
        assert empty_results[name].result()[1] == []
