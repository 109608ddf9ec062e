"""Upsert incremental loads of schedule entries into the route schedule table."""

from pyspark.sql import DataFrame, SparkSession

from civicflow.operators.schedule import ENTRY_ORDER, get_current_schedule
from civicflow.sources.loads import split_into_daily_loads
from civicflow.sources.partitioned import ParquetTable
from civicflow.sources.scratch import create_scratch_folder
from civicflow.sources.tables import read_table


def schedule_table(spark: SparkSession, output: str) -> ParquetTable:
    """Return the schedule table in the output directory, with one row per route."""
    schema = (
        "route_id string, route_name string, scheduled_arrival_time string, terminal string, "
        "loaded_at timestamp, entry_id bigint"
    )
    return ParquetTable(spark, f"{output}/route_schedule", schema)


def upsert_schedule_entries(table: ParquetTable, entries: DataFrame) -> None:
    """Upsert a load, keeping the latest entry per route. Loads may repeat or be out of order."""
    table.upsert(get_current_schedule(entries), ["route_id"], ENTRY_ORDER)


def route_schedule_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stored entries into an empty table in daily loads and return its rows."""
    table = schedule_table(spark, create_scratch_folder(spark, "schedule"))
    for _, entries in split_into_daily_loads(
        read_table(spark, data_dir, "route_schedule"), "loaded_at"
    ):
        upsert_schedule_entries(table, entries)
    return table.read()
