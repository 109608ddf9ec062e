"""Small helpers for building column expressions."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    create_map,
    explode,
    lit,
    pmod,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def column_names(schema: str) -> list[str]:
    """Return the column names in a DDL schema such as ``zone_id string, aqi int``."""
    return StructType.fromDDL(schema).names


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def null_as_false(condition: Column) -> Column:
    """Coalesce a nullable condition to false."""
    return coalesce(condition, lit(False))


def all_not_null(*columns: str) -> Column:
    """Check that no given column is null. Unlike ``dropna``, this pushes down to the Parquet scan."""
    return reduce(operator.and_, (col(name).isNotNull() for name in columns))


def map_lookup(key: Column, mapping: Mapping[object, object]) -> Column:
    """Look up the key in a small literal map, returning null if it is missing."""
    map_col = create_map(*(lit(item) for pair in mapping.items() for item in pair))
    return try_element_at(map_col, key)


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact over the full range of longs."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, however often it is referenced.

    Catalyst inlines a regular column's expression into every filter on it. Wrapping it in a
    generator prevents this, while filters on other columns are still pushed down to the scan.
    """
    return df.withColumn(name, explode(array(expr)))
