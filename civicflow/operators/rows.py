"""Skew-resistant helpers for row selection, deduplication and lookup joins."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, pmod, struct, xxhash64


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's row with the greatest ``order_by``, using map-side partial aggregation."""
    return _select_one_per_key(
        df, keys, max_by(_pack_non_key_columns(df, keys), _build_sort_key(order_by))
    )


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's row with the smallest ``order_by``, using map-side partial aggregation."""
    return _select_one_per_key(
        df, keys, min_by(_pack_non_key_columns(df, keys), _build_sort_key(order_by))
    )


def deduplicate_records(records: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct ``rec_id`` and ``columns`` of a table with at-least-once writes."""
    return records.select("rec_id", *columns).distinct()


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return each key's first ``n`` rows, with the row number in ``place``.

    Spark applies the limit in every task before the shuffle, so no task receives all of a hot
    key's rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to an aggregate with few rows per key but any number of keys.

    Spark broadcasts the aggregate if it turns out to be small. Otherwise, adaptive query execution
    (AQE) splits the skewed keys of ``df``, but only when each side comes directly from its own
    shuffle. The rebalance hint stops the join from reusing the aggregate's shuffle.
    """
    return df.join(lookup_df.hint("rebalance"), list(keys), how)


def gathered_by(df: DataFrame, keys: Sequence[str], num_salts: int = 8) -> DataFrame:
    """Rebalance rows so that a write partitioned by ``keys`` produces few, evenly sized files.

    Each key is salted into ``num_salts`` buckets; AQE coalesces small partitions and splits large
    ones. The salt is a hash of the first column, an id, so it is deterministic across task
    retries. A sum would not be safe to hash, as its last digits can differ between attempts.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(df.columns[0]), lit(num_salts)))
    return salted.hint("rebalance", *keys, "_salt").drop("_salt")


def has_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Check whether both DataFrames contain the same rows, including duplicate counts."""
    signed = left.withColumn("_sign", lit(1)).unionByName(
        right.withColumn("_sign", lit(-1))
    )
    count_diffs = signed.groupBy(*left.columns).agg(F.sum("_sign").alias("_balance"))
    return count_diffs.filter(col("_balance") != 0).isEmpty()


def _pack_non_key_columns(df: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*(name for name in df.columns if name not in keys))


def _build_sort_key(order_by: Sequence[str]) -> Column:
    return struct(*order_by) if len(order_by) > 1 else col(order_by[0])


def _select_one_per_key(
    df: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    aggregated = df.groupBy(*keys).agg(agg_expr.alias("_row"))
    return aggregated.select(*keys, "_row.*").select(df.columns)
