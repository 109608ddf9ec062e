"""Enrich bus positions with their route's schedule for the arrival-time service."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from civicflow.functions.columns import column_names
from civicflow.functions.payloads import to_payload
from civicflow.operators.schedule import ENRICHED_SCHEMA, with_schedule
from civicflow.sources.feeds import BUS, decode
from civicflow.sources.loads import Load
from civicflow.sources.messages import (
    build_message,
    to_outgoing_messages,
    read_payloads,
)
from civicflow.sources.tables import read_parquet, get_table_path
from civicflow.streaming.runtime import Job, wait_for
from civicflow.upkeep.schedule import upsert_schedule_entries, schedule_table
from civicflow.upkeep.schedule_import import import_schedule

ENRICHED_TOPIC = "transit.enriched_gps"
UNSCHEDULED_TOPIC = "transit.unscheduled_gps"


def start(spark: SparkSession, job: Job, schedule: str) -> list[StreamingQuery]:
    """Upsert the entries at ``schedule`` into the schedule table, then join positions to it.

    The entries are read as Parquet, or as CSV if the path ends in ``.csv``. Every micro-batch
    rereads the table, so later loads take effect without a restart. Positions with no matching
    route go to `UNSCHEDULED_TOPIC`.
    """
    table = schedule_table(spark, job.output)
    if schedule.endswith(".csv"):
        import_schedule(spark, schedule, job.output)
    else:
        upsert_schedule_entries(table, read_parquet(spark, schedule, "route_schedule"))
    enriched_payload = to_payload(*column_names(ENRICHED_SCHEMA))
    unscheduled_payload = to_payload(
        "bus_id", "route_id", col("enriched_timestamp").alias("timestamp")
    )

    def enrich_batch(positions: DataFrame, load: Load) -> None:
        routes = table.read()
        messages = to_outgoing_messages(
            with_schedule(positions, routes),
            build_message(
                ENRICHED_TOPIC, enriched_payload, key="route_id", when=col("scheduled")
            ),
            build_message(
                UNSCHEDULED_TOPIC,
                unscheduled_payload,
                key="route_id",
                when=~col("scheduled"),
            ),
        )
        try:
            job.publish(messages, load)
        except (PySparkException, Py4JJavaError):
            if set(table.read().inputFiles()) == set(routes.inputFiles()):
                raise
            # A concurrent schedule load replaced the files mid-read, so retry the batch.
            enrich_batch(positions, load)

    return [
        job.write("enrichment", decode(job.messages(spark, BUS), BUS), enrich_batch)
    ]


def read_enriched_positions(spark: SparkSession, output: str) -> DataFrame:
    """Read the enriched positions in the output folder, each with its source message ID."""
    return read_payloads(spark, output, ENRICHED_TOPIC, ENRICHED_SCHEMA)


def route_enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job over the stored message log and return the enriched positions."""
    job = Job.over_table(spark, data_dir, "feed_messages")
    wait_for(start(spark, job, get_table_path(data_dir, "route_schedule")))
    return read_enriched_positions(spark, job.output)
