"""Helpers for comparing Spark results against DuckDB and against each other."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from civicflow.catalog import Query
from civicflow.plain_sql import load_sql, prepend_ctes
from civicflow.sources.tables import SCHEMAS, get_table_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(get_table_path(data_dir, table))
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    return connection


def run_reference_sql(query: Query, data_dir: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB against the tables in ``data_dir``."""
    return connect_duckdb(data_dir).sql(load_sql(query)).to_arrow_table()


def fetch_rows(data_dir: str, statement: str) -> list[tuple]:
    """Run a SQL statement, which may reference the library's shared CTEs, and return its rows."""
    return connect_duckdb(data_dir).execute(prepend_ctes(statement)).fetchall()


def to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    """Convert a result to an Arrow table with timezone-naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    normalized_fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(normalized_fields))


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows sorted by non-float values first, so rounding error does not reorder them."""

    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [value for value in row if isinstance(value, float)]

    return sorted(
        zip(*(column.to_pylist() for column in to_arrow_table(result).columns)),
        key=sort_key,
    )


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, with a float tolerance to allow for summation order."""
    actual = to_arrow_table(actual)
    expected = to_arrow_table(expected)
    assert actual.schema == expected.schema, (actual.schema, expected.schema)
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(rows(actual), rows(expected)):
        assert all(map(_is_close, actual_row, expected_row)), (actual_row, expected_row)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
