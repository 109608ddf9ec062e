"""Live ward energy aggregates with bounded state, plus a count of readings dropped as late."""

import logging
import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from civicflow.functions.times import filter_valid_event_time, utc_date
from civicflow.operators.rows import union_by_name
from civicflow.operators.windows import ENERGY_LATENESS, aggregate_ward_energy
from civicflow.sources.feeds import METERS
from civicflow.sources.loads import Load
from civicflow.sources.partitioned import ParquetTable
from civicflow.sources.tables import read_table
from civicflow.streaming.replay import Replay
from civicflow.streaming.runtime import Job, Mode

_log = logging.getLogger(__name__)


def dashboard_table(spark: SparkSession, output: str) -> ParquetTable:
    """Return the dashboard table in the output folder."""
    schema = (
        "window_start timestamp, window_end timestamp, ward_id string, readings bigint, "
        "total_kwh_consumed double, avg_power_factor double, peak_voltage double, date date"
    )
    return ParquetTable(spark, f"{output}/ward_energy_live", schema, ["date"])


def start(spark: SparkSession, job: Job) -> list[StreamingQuery]:
    """Upsert changed windows, evicting their state once they pass the ten-minute watermark.

    Spark's own metric counts dropped partial aggregates, not readings, so a second query without
    a watermark counts the readings received per date as a baseline for `count_dropped_readings`.
    """
    readings = filter_valid_event_time(job.records(spark, METERS))
    windows = aggregate_ward_energy(
        job.allowing(readings, ENERGY_LATENESS, most_ahead=math.inf)
    )
    received_table = _get_received_table(spark, job.output)

    def update_received_counts(batch: DataFrame, load: Load) -> None:
        increments = batch.select(
            utc_date("reading_time").alias("date"), lit(1).alias("received")
        )
        by_date = union_by_name(increments, received_table.read()).groupBy("date")
        received_table.replace(
            None, by_date.agg(F.sum("received").alias("received")), load
        )

    return [
        job.upsert(
            "dashboard",
            windows.withColumn("date", utc_date("window_start")),
            dashboard_table(spark, job.output),
            ["ward_id", "window_start"],
        ),
        job.write("received", readings.select("reading_time"), update_received_counts),
    ]


def count_dropped_readings(spark: SparkSession, output: str) -> DataFrame:
    """Return the number of readings ``received``, ``counted`` and ``dropped`` per date.

    The counts are exact once both queries have caught up.
    """
    counted = dashboard_table(spark, output).read().select("date", "readings")
    return (
        union_by_name(_get_received_table(spark, output).read(), counted)
        .fillna(0)
        .groupBy("date")
        .agg(F.sum("received").alias("received"), F.sum("readings").alias("counted"))
        .withColumn("dropped", col("received") - col("counted"))
    )


def ward_energy_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored readings through the live job and return the resulting dashboard."""
    replay = Replay(read_table(spark, data_dir, METERS.name))
    backlog_job = Job.over_table(spark, data_dir, METERS.name)
    job = replace(backlog_job, source=replay.source, mode=Mode.LIVE, interval_sec=0)
    replay.play(start(spark, job))
    dropped_count = (
        count_dropped_readings(spark, job.output).agg(F.sum("dropped")).first()[0]
    )
    _log.warning("%d meter readings came too late to be counted", dropped_count or 0)
    return dashboard_table(spark, job.output).read().drop("date")


def _get_received_table(spark: SparkSession, output: str) -> ParquetTable:
    return ParquetTable(
        spark, f"{output}/meter_readings_received", "date date, received bigint"
    )
