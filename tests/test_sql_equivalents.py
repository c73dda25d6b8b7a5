"""Test that each query with a SQL equivalent matches the result of running that SQL in DuckDB."""

import pytest

from tests.support import assert_same_rows, run_sql
from tillvoice.plans.catalog import discover_queries
from tillvoice.plans.sql import get_equivalent_sql, list_sql_queries


@pytest.mark.parametrize("name", list_sql_queries())
def test_matches_sql_on_sample_data(spark, sample_folder, name):
    assert_same_rows(
        discover_queries()[name](spark, sample_folder),
        run_sql(sample_folder, get_equivalent_sql(name)),
    )


@pytest.mark.parametrize("name", list_sql_queries())
def test_matches_sql_on_edge_case_data_with_many_partitions(
    spark, odd_folder, like_a_cluster, name
):
    expected = run_sql(odd_folder, get_equivalent_sql(name))
    assert expected
    assert_same_rows(discover_queries()[name](spark, odd_folder), expected)
