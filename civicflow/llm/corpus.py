"""Corpus table access and the transformations shared by all operators."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    expr,
    getbit,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from civicflow.session import default_settings
from civicflow.sources.scratch import Materialize, materialize, short_lived_tables
from civicflow.sources.tables import get_table_path

NUM_SALTS = 64

# A materialized result no longer depends on its shuffle files, so they can be deleted immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``labels`` or ``benchmark`` table with all its columns."""
    return spark.read.parquet(get_table_path(data_dir, table))


def text_or_empty(column: str = "text") -> Column:
    """Return the column as a string, with nulls replaced by the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text``, to avoid column name collisions."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def row_key() -> Column:
    """Build a join key that distinguishes documents even if ``doc_id`` is null or duplicated."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


ROW_KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the `row_key`, aliased as ``row``, and a non-null ``text``."""
    return docs.select(row_key().alias("row"), text_or_empty().alias("text"))


def exclude_rows(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop the documents whose `row_key` matches a ``row`` of ``excluded_df``, keeping all columns."""
    keys_df = checkpoint_to_storage(excluded_df.select("row").distinct())
    return docs.join(keys_df, row_key() == keys_df["row"], "anti")


def get_unanimous_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` (0 or 1) for the documents whose non-null labels all agree."""
    means_df = labels.groupBy("doc_id").agg(avg(col(column).cast("int")).alias("label"))
    return means_df.filter(col("label").isin(0, 1)).withColumn(
        "label", col("label").cast("int")
    )


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so that it survives executor loss."""
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materialize]:
    """Yield a `checkpoint_to_storage` for intermediate results, whose files are deleted on exit."""
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF), short_lived_tables(
        spark
    ) as checkpoint:
        yield checkpoint


def with_group_totals(
    df: DataFrame,
    key: str,
    spread: str,
    totals: Mapping[str, Column],
    having: Column,
    how: str = "inner",
) -> DataFrame:
    """Join each row to the ``totals`` of its ``key``, for the keys whose totals satisfy ``having``.

    Unlike a window function, this avoids shuffling all of a key's rows to one partition. Totals
    are partially aggregated in each task, then joined back using a salt hashed from the ``spread``
    column. They are replicated only for the salts that occur for each key. ``df`` is scanned twice.
    """
    salted_df = df.withColumn("salt", _salt(spread))
    used_salts = F.filter(
        sequence(lit(0), lit(NUM_SALTS - 1)), lambda salt: getbit("salts", salt) == 1
    )
    totals_df = (
        salted_df.groupBy(key)
        .agg(
            expr("bit_or(shiftleft(1L, salt))").alias("salts"),
            *(total.alias(name) for name, total in totals.items()),
        )
        .filter(having)
        .select(key, *totals, explode(used_salts).alias("salt"))
    )
    return salted_df.join(totals_df, [key, "salt"], how).drop("salt")


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread: str, how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be heavily skewed on ``key``, to a table with few rows per key."""
    salted_df = df.withColumn("salt", _salt(spread))
    salted_lookup_df = lookup_df.join(salted_df.select(key, "salt").distinct(), key)
    return salted_df.join(salted_lookup_df, [key, "salt"], how).drop("salt")


def _salt(spread: str) -> Column:
    return pmod(xxhash64(spread), lit(NUM_SALTS)).cast("int")
