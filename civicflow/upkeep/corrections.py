"""Merge late, duplicate and corrected meter readings into the stored ward summaries.

A correction can lower a maximum or move a reading to another ward, so the aggregates cannot be
updated incrementally. Instead, every version of a reading is appended to a ledger, and the windows
affected by a load are recomputed from it.
"""

from pyspark.sql import DataFrame, SparkSession

from civicflow.functions.times import period_start, utc_date
from civicflow.operators.meters import get_latest_versions, get_reading_versions
from civicflow.operators.windows import QUARTER_HOUR, aggregate_ward_energy
from civicflow.sources.loads import split_into_daily_loads
from civicflow.sources.partitioned import ParquetTable
from civicflow.sources.scratch import create_scratch_folder, short_lived_tables
from civicflow.sources.tables import read_table

_LEDGER_SCHEMA = (
    "meter_id string, reading_time timestamp, arrived_at timestamp, rec_id bigint, "
    "ward_id string, kwh_reading double, voltage double, power_factor double, date date"
)
_SUMMARY_SCHEMA = (
    "window_start timestamp, ward_id string, readings bigint, total_kwh_consumed double, "
    "avg_power_factor double, peak_voltage double, date date"
)


def ledger_table(spark: SparkSession, output: str) -> ParquetTable:
    """Return the table of all reading versions, partitioned by reading date."""
    return ParquetTable(spark, f"{output}/meter_ledger", _LEDGER_SCHEMA, ["date"])


def summary_table(spark: SparkSession, output: str) -> ParquetTable:
    """Return the table that summarises the latest reading versions, partitioned by window date."""
    return ParquetTable(spark, f"{output}/corrected_energy", _SUMMARY_SCHEMA, ["date"])


def merge_meter_readings(records: DataFrame, output: str) -> None:
    """Merge one load of readings. Duplicate versions count once, so reruns are idempotent."""
    spark = records.sparkSession
    ledger = ledger_table(spark, output)
    summaries = summary_table(spark, output)
    versions = get_reading_versions(
        records, "ward_id", "kwh_reading", "voltage", "power_factor"
    )
    ledger.append(versions.withColumn("date", utc_date("reading_time")))

    window_start = period_start("reading_time", QUARTER_HOUR).alias("window_start")
    date = utc_date("window_start").alias("date")
    with short_lived_tables(spark) as materialize_temp:
        affected_windows = materialize_temp(versions.select(window_start).distinct())
        partitions = summaries.partitions_of(affected_windows.select(date))
        affected_versions = (
            ledger.read(partitions)
            .select("*", window_start)
            .join(affected_windows, "window_start", "semi")
        )
        recomputed = (
            aggregate_ward_energy(get_latest_versions(affected_versions))
            .drop("window_end")
            .select("*", date)
        )
        unchanged = summaries.read(partitions).join(
            affected_windows, "window_start", "anti"
        )
        summaries.replace(partitions, unchanged.unionByName(recomputed))


def ward_energy_correction_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stored readings in daily loads by arrival time and return the final summaries."""
    output = create_scratch_folder(spark, "corrections")
    for _, records in split_into_daily_loads(
        read_table(spark, data_dir, "smart_meters"), "arrived_at"
    ):
        merge_meter_readings(records, output)
    return summary_table(spark, output).read().drop("date")
