"""Publish the three SLA responses: smog alerts, force-green commands and passenger updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from civicflow.functions.payloads import to_payload, to_timestamped_payload
from civicflow.operators import rules
from civicflow.operators.rows import union_by_name
from civicflow.sources.feeds import AIR, BUS, SIGNALS, decode, is_topic
from civicflow.sources.messages import (
    build_message,
    to_outgoing_messages,
    read_payloads,
)
from civicflow.streaming.runtime import Job, wait_for

ALERT_TOPIC = "alerts.incidents"
CONTROL_TOPIC = "traffic_signals.control"
LOCATION_TOPIC = "dashboard.bus-locations"


def start(spark: SparkSession, job: Job) -> list[StreamingQuery]:
    """Apply the SLA rules to messages from all three feeds on arrival, in one shuffle-free pass."""
    feeds = (AIR, SIGNALS, BUS)
    messages = to_outgoing_messages(
        decode(job.messages(spark, *feeds), *feeds),
        build_message(
            ALERT_TOPIC,
            to_timestamped_payload(*rules.smog_alert_fields()),
            when=is_topic(AIR) & rules.is_aqi_emergency(job.limits),
        ),
        build_message(
            CONTROL_TOPIC,
            to_timestamped_payload(*rules.force_green_fields()),
            when=is_topic(SIGNALS) & rules.needs_override(job.limits),
        ),
        build_message(
            LOCATION_TOPIC,
            to_payload(*rules.passenger_update_fields()),
            when=is_topic(BUS),
        ),
    )
    return [job.write("reactions", messages, job.publish)]


def read_published_reactions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the three topics from the output directory into one flattened DataFrame."""

    def read_normalized(
        topic: str, schema: str, label_col: str, entity_col: str
    ) -> DataFrame:
        payloads = read_payloads(spark, output_dir, topic, schema)
        other_cols = [
            name
            for name in payloads.columns
            if name not in ("msg_id", label_col, entity_col)
        ]
        leading_cols = [lit(topic).alias("out_topic"), col(label_col).alias("label")]
        return payloads.select(
            "msg_id", *leading_cols, col(entity_col).alias("entity_id"), *other_cols
        )

    alerts = read_normalized(
        ALERT_TOPIC,
        "type string, sensor_id string, zone string, aqi_reading int, "
        "pollutants struct<pm25 double, pm10 double>",
        label_col="type",
        entity_col="sensor_id",
    )
    commands = read_normalized(
        CONTROL_TOPIC,
        "action string, junction_id string, zone string, reason string",
        label_col="action",
        entity_col="junction_id",
    )
    updates = read_normalized(
        LOCATION_TOPIC,
        "status string, bus_id string, route_id string, lat double, lon double, occupancy string",
        label_col="status",
        entity_col="bus_id",
    )
    return union_by_name(
        alerts.select("*", "pollutants.*").drop("pollutants"), commands, updates
    )


def sla_processor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job over the stored message log and return all published messages."""
    job = Job.over_table(spark, data_dir, "feed_messages")
    wait_for(start(spark, job))
    return read_published_reactions(spark, job.output)
