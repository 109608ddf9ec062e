"""Sessionize the stream of bus positions into trips and log each completed trip."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from civicflow.functions.times import MINUTE, filter_valid_event_time, utc_date
from civicflow.operators.trips import TRIP_KEYS, TRIP_SCHEMA, summarize_trips
from civicflow.sources.feeds import BUS
from civicflow.sources.partitioned import ParquetTable
from civicflow.streaming.runtime import ROCKSDB_STATE_CONF, Job, wait_for

# Merge sessions within each partition first, so that only partial trips are shuffled.
_LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def trip_table(spark: SparkSession, output: str) -> ParquetTable:
    """Return the table of completed trips in the output directory, partitioned by start date."""
    return ParquetTable(
        spark, f"{output}/bus_trips", f"{TRIP_SCHEMA}, date date", ["date"]
    )


def start(
    spark: SparkSession, job: Job, lateness_sec: int = 30 * MINUTE
) -> list[StreamingQuery]:
    """Track open trips in session window state and append each once the watermark closes it."""
    records = job.allowing(
        filter_valid_event_time(job.records(spark, BUS)), lateness_sec
    )
    trip_inputs = records.select(
        *TRIP_KEYS, "reading_time", "speed_kmh", "occupancy_pct"
    )

    def build_trips(positions: DataFrame) -> DataFrame:
        return summarize_trips(positions).withColumn("date", utc_date("started_at"))

    table = trip_table(spark, job.output)
    conf = ROCKSDB_STATE_CONF | _LOCAL_SESSION_MERGE_CONF
    return [
        job.write_windows(
            "trips", job.spooled("trips", trip_inputs), build_trips, table.append, conf
        )
    ]


def bus_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job over the stored bus positions and return the logged trips."""
    job = Job.over_table(spark, data_dir, BUS.name)
    wait_for(start(spark, job))
    return trip_table(spark, job.output).read().drop("date")
