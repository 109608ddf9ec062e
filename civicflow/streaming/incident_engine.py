"""Detect incidents in the air, signal and bus feeds and publish them to a single topic.

Each micro-batch uses the same detectors as the backfills. Air emergencies do not depend on record
order and run in a separate query. The other detectors keep state across batches: the open runs,
each bus's first-seen time, and its last position until that becomes stale.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from civicflow.functions.columns import column_names, all_not_null
from civicflow.functions.payloads import to_payload
from civicflow.operators import incidents
from civicflow.operators.proximity import (
    FLEET_SCHEMA,
    update_fleet_state,
    filter_located_positions,
)
from civicflow.operators.rows import union_by_name
from civicflow.sources.feeds import AIR, BUS, SIGNALS, decode, is_topic
from civicflow.sources.messages import (
    build_message,
    to_outgoing_messages,
    read_payloads,
)
from civicflow.sources.scratch import Materialize
from civicflow.streaming.arrival_order import HOLD_SEC, ArrivalOrderProcessor
from civicflow.streaming.runtime import Job, wait_for
from civicflow.thresholds import Thresholds

INCIDENT_TOPIC = "incidents"
LATE_TOPIC = "incidents.out_of_order"
INCIDENT_SCHEMA = "timestamp string, incident_type string, entity_id string, zone string, details string"

# Each row holds a bus's last position, a junction's open jam run or a route's open bunching run.
_STATE_SCHEMA = (
    f"{FLEET_SCHEMA}, junction_id string, cycles bigint, close_since timestamp"
)


def start(
    spark: SparkSession, job: Job, hold_sec: int = HOLD_SEC
) -> list[StreamingQuery]:
    """Publish air emergencies immediately, and gridlock and bus bunching in arrival order.

    Signal and bus records more than ``hold_sec`` out of order are routed to `LATE_TOPIC`.
    """
    readings = decode(job.messages(spark, AIR), AIR)
    emergencies = _to_incident_messages(
        incidents.detect_aqi_emergencies(readings, job.limits)
    )
    processor = ArrivalOrderProcessor(
        partial(_detect_incidents, job.limits), _STATE_SCHEMA, LATE_TOPIC, hold_sec
    )
    records = decode(job.unsplit().messages(spark, SIGNALS, BUS), SIGNALS, BUS)
    return [
        job.write("emergencies", emergencies, job.publish),
        processor.start(job, "incidents", records),
    ]


def read_published_incidents(spark: SparkSession, output: str) -> DataFrame:
    """Read the incidents in the output folder, each with the ID of its triggering message."""
    published = read_payloads(spark, output, INCIDENT_TOPIC, INCIDENT_SCHEMA)
    return published.withColumnRenamed("timestamp", "event_time")


def incident_engine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job over the stored message log and return the published incidents."""
    job = Job.over_table(spark, data_dir, "feed_messages")
    wait_for(start(spark, job))
    return read_published_incidents(spark, job.output)


def _detect_incidents(
    limits: Thresholds, batch: DataFrame, carry: DataFrame, keep: Materialize
) -> tuple[DataFrame, DataFrame]:
    def select_state(*columns: str) -> DataFrame:
        return carry.filter(all_not_null(*columns)).select(*columns)

    signals = batch.filter(is_topic(SIGNALS))
    positions = filter_located_positions(batch.filter(is_topic(BUS)))
    fleet_state = carry.filter(all_not_null("first_seen")).select(
        column_names(FLEET_SCHEMA)
    )
    bunching_state = select_state("route_id", "close_since")
    bunching_runs = incidents.compute_bunching_runs(
        positions, limits, fleet_state, bunching_state, keep
    )
    jam_runs = incidents.jam_runs(
        signals, limits, select_state("junction_id", "cycles")
    )
    # Downstream steps only need the records that trigger an incident or leave a run open.
    is_relevant = (
        incidents.is_gridlock(limits) | incidents.is_bunched(limits) | col("is_latest")
    )
    runs = keep(
        union_by_name(
            jam_runs.drop("run_first"), bunching_runs.drop("run_first")
        ).filter(is_relevant)
    )

    detected_incidents = union_by_name(
        incidents.detect_gridlock_incidents(runs, limits),
        incidents.detect_bunching_incidents(runs, limits),
    )
    open_runs = incidents.get_open_jam_runs(runs), incidents.get_open_bunching_runs(
        runs
    )
    return _to_incident_messages(detected_incidents), union_by_name(
        update_fleet_state(positions, fleet_state, limits), *open_runs
    )


def _to_incident_messages(detected_incidents: DataFrame) -> DataFrame:
    return to_outgoing_messages(
        detected_incidents.withColumnRenamed("event_time", "timestamp"),
        build_message(INCIDENT_TOPIC, to_payload(*column_names(INCIDENT_SCHEMA))),
    )
