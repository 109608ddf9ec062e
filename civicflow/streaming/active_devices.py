"""Approximate the hourly distinct device count for each feed in bounded memory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    theta_sketch_agg,
    theta_sketch_estimate,
    window,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from civicflow.functions.times import HOUR, utc_date
from civicflow.sources.feeds import FEEDS, decode, device_id
from civicflow.sources.partitioned import ParquetTable
from civicflow.streaming.runtime import Job, wait_for

# A sketch retains the 2 ** 14 smallest hashes: exact up to that cardinality, with about 0.8%
# error above it.
_SKETCH_BITS = 14


def devices_table(spark: SparkSession, output: str) -> ParquetTable:
    """Return the table of hourly device counts in an output directory."""
    schema = "topic string, arrival_hour timestamp, messages bigint, devices bigint, date date"
    return ParquetTable(spark, f"{output}/active_devices", schema, ["date"])


def start(
    spark: SparkSession, job: Job, lateness_sec: int = HOUR
) -> list[StreamingQuery]:
    """Start a query that maintains one theta sketch per feed and open hourly window.

    The estimate is unaffected by record order and duplicates.
    """
    records = decode(job.messages(spark, *FEEDS), *FEEDS).filter(
        device_id().isNotNull()
    )
    # Hash the IDs first: sketches ignore empty strings, but an empty ID counts as a device.
    sketch = theta_sketch_agg(xxhash64(device_id()), _SKETCH_BITS)
    hourly_counts = (
        job.allowing(records, lateness_sec, "arrived_at")
        .groupBy("topic", window("arrived_at", "1 hour"))
        .agg(
            count("*").alias("messages"), theta_sketch_estimate(sketch).alias("devices")
        )
        .withColumns(
            {"arrival_hour": col("window.start"), "date": utc_date("window.start")}
        )
    )
    table = devices_table(spark, job.output)
    return [job.upsert("devices", hourly_counts, table, ["topic", "arrival_hour"])]


def active_devices_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job over the stored message log and return the hourly counts."""
    job = Job.over_table(spark, data_dir, "feed_messages")
    wait_for(start(spark, job))
    return devices_table(spark, job.output).read().drop("date")
