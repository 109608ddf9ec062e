"""Maintain a dashboard table of traffic metrics per zone and 15-minute window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from civicflow.functions.times import HOUR, filter_valid_event_time, utc_date
from civicflow.operators.windows import aggregate_zone_traffic
from civicflow.sources.feeds import SIGNALS
from civicflow.sources.partitioned import ParquetTable
from civicflow.streaming.runtime import Job, wait_for


def dashboard_table(spark: SparkSession, output: str) -> ParquetTable:
    """Return the dashboard table in the output directory."""
    schema = (
        "zone_id string, window_start timestamp, cycles bigint, vehicles bigint, max_wait_sec int, "
        "wait_per_vehicle_sec double, critical_cycles bigint, override_cycles bigint, date date"
    )
    return ParquetTable(spark, f"{output}/zone_traffic", schema, ["date"])


def start(
    spark: SparkSession, job: Job, lateness_sec: int = HOUR
) -> list[StreamingQuery]:
    """Upsert the windows updated by each micro-batch, rewriting only their date partitions."""
    signals = job.allowing(
        filter_valid_event_time(job.records(spark, SIGNALS)), lateness_sec
    )
    metrics = aggregate_zone_traffic(signals, job.limits).withColumn(
        "date", utc_date("window_start")
    )
    table = dashboard_table(spark, job.output)
    return [job.upsert("dashboard", metrics, table, ["zone_id", "window_start"])]


def zone_traffic_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job over the stored signal records and return the final dashboard."""
    job = Job.over_table(spark, data_dir, SIGNALS.name)
    wait_for(start(spark, job))
    return dashboard_table(spark, job.output).read().drop("date")
