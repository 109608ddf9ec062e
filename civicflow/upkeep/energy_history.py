"""Backfill and compact the ward energy history that the streaming job appends to."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, input_file_name

from civicflow.functions.times import filter_valid_event_time
from civicflow.operators.rows import union_by_name
from civicflow.operators.windows import ENERGY_SUMMARY_SCHEMA, energy_summaries
from civicflow.sources.partitioned import ParquetTable
from civicflow.sources.scratch import materialize, create_scratch_folder
from civicflow.sources.tables import read_table


def energy_history(spark: SparkSession, output: str) -> ParquetTable:
    """Return the table of closed-window summaries, which has at most 96 rows per ward and day."""
    return ParquetTable(
        spark,
        f"{output}/ward_energy_history",
        ENERGY_SUMMARY_SCHEMA,
        partition_by=["date", "ward_id"],
        free_text=["ward_id"],
        small_partitions=True,
    )


def rebuild_history_partitions(history: ParquetTable, readings: DataFrame) -> None:
    """Overwrite each date and ward partition covered by the readings, picking up late data."""
    history.overwrite_partitions(energy_summaries(filter_valid_event_time(readings)))


def compact(history: ParquetTable) -> DataFrame:
    """Compact each partition's small files; return its totals and before/after file counts."""
    files = history.read().select(
        "date", "ward_id", input_file_name().alias("old_file")
    )
    files_before = materialize(files.distinct())
    history.compact()
    rows_after = history.read().withColumn("new_file", input_file_name())
    return (
        union_by_name(files_before, rows_after)
        .groupBy(col("date").cast("date").alias("reading_date"), "ward_id")
        .agg(
            count("new_file").alias("windows"),
            F.sum("total_kwh_consumed").alias("total_kwh"),
            F.max("peak_voltage").alias("peak_voltage"),
            count("old_file").alias("files_before"),
            count_distinct("new_file").alias("files_after"),
        )
    )


def ward_energy_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a history table from the stored readings and return its rows."""
    history = energy_history(spark, create_scratch_folder(spark, "history"))
    rebuild_history_partitions(history, read_table(spark, data_dir, "smart_meters"))
    return history.read()
