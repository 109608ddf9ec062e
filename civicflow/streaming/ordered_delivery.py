"""Publish bus positions in arrival order, keyed by route and with per-route sequence numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from civicflow.functions.columns import all_not_null
from civicflow.functions.times import min_timestamp
from civicflow.operators.proximity import group_by_route, build_route_timelines
from civicflow.operators.rows import union_by_name
from civicflow.sources.feeds import BUS
from civicflow.sources.messages import (
    build_message,
    to_outgoing_messages,
    read_payloads,
)
from civicflow.sources.scratch import Materialize
from civicflow.streaming.arrival_order import HOLD_SEC, ArrivalOrderProcessor
from civicflow.streaming.runtime import Job, wait_for

LATE_TOPIC = "bus_gps.out_of_order"


def start(
    spark: SparkSession, job: Job, hold_sec: int = HOLD_SEC
) -> list[StreamingQuery]:
    """Publish each position with a ``seq_no`` so consumers can verify order and detect gaps.

    Sequences continue across batches and restarts. A position more than ``hold_sec`` out of order
    can no longer be sequenced and is routed to `LATE_TOPIC`.
    """
    processor = ArrivalOrderProcessor(
        _assign_sequence_numbers,
        "route_id string, positions bigint",
        LATE_TOPIC,
        hold_sec,
    )
    return [processor.start(job, "delivery", job.unsplit().records(spark, BUS))]


def read_delivered_positions(spark: SparkSession, output: str) -> DataFrame:
    """Read the positions in the output folder with their message keys and sequence numbers."""
    schema = "route_id string, seq_no bigint, bus_id string, arrived_at timestamp"
    return read_payloads(spark, output, BUS.name, schema).withColumnsRenamed(
        {"msg_id": "rec_id", "route_id": "msg_key"}
    )


def route_ordered_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job over the stored bus positions and return the delivered positions."""
    job = Job.over_table(spark, data_dir, BUS.name)
    wait_for(start(spark, job))
    return read_delivered_positions(spark, job.output)


def _assign_sequence_numbers(
    batch: DataFrame, sent: DataFrame, keep: Materialize
) -> tuple[DataFrame, DataFrame]:
    timeline = union_by_name(
        batch.withColumn("positions", lit(1)),
        sent.withColumn("arrived_at", min_timestamp()),
    )
    position_count = F.sum("positions").alias("positions")
    counts = keep(group_by_route(timeline).agg(position_count))
    route_timelines = build_route_timelines(timeline, counts)
    # A single shuffle serves both to sequence rows and to split a hot route into consecutive files.
    sequenced = (
        route_timelines.with_running(
            route_timelines.in_ranges(timeline), sums=["positions"]
        )
        .withColumnRenamed("positions", "seq_no")
        .filter(all_not_null("rec_id"))
    )
    return (
        to_outgoing_messages(
            sequenced,
            build_message(
                BUS.name, BUS.payload("seq_no", "arrived_at"), key="route_id"
            ),
        ),
        counts.groupBy("route_id").agg(position_count),
    )
