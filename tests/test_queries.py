"""Test each query against its reference SQL and on empty tables."""

from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from civicflow import catalog
from civicflow.plain_sql import has_sql
from tests.compare import assert_results_equal, run_reference_sql
from tests.records import write_tables

QUERIES = catalog.discover_queries()
SQL_QUERY_NAMES = [name for name, query in QUERIES.items() if has_sql(query)]


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_matches_sql_on_sample_data(spark: SparkSession, sample_data: Path, name: str):
    query = QUERIES[name]
    data_dir = str(sample_data / "sf0.01")
    assert_results_equal(query(spark, data_dir), run_reference_sql(query, data_dir))


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_matches_sql_on_edge_case_data(spark: SparkSession, odd_city: str, name: str):
    expected = run_reference_sql(QUERIES[name], odd_city)
    assert expected.num_rows > 0
    assert_results_equal(QUERIES[name](spark, odd_city), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_returns_no_rows_for_empty_tables(
    spark: SparkSession, tmp_path: Path, name: str
):
    assert QUERIES[name](spark, write_tables(tmp_path)).collect() == []
