"""Publish particulate alerts, compact bus positions and green extensions for congested cells."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from civicflow.functions.payloads import to_payload, to_timestamped_payload
from civicflow.functions.times import filter_valid_event_time
from civicflow.operators import rules
from civicflow.operators.rows import union_by_name
from civicflow.operators.windows import build_green_extensions
from civicflow.sources.feeds import AIR, BUS, decode, is_topic
from civicflow.sources.messages import (
    build_message,
    to_outgoing_messages,
    read_payloads,
)
from civicflow.streaming.runtime import ROCKSDB_STATE_CONF, Job, wait_for
from civicflow.streaming.sla_processor import ALERT_TOPIC, LOCATION_TOPIC

COMMAND_TOPIC = "traffic.signals.control"


def start(
    spark: SparkSession, job: Job, lateness_sec: int = 15, clock_skew_sec: int = 60
) -> list[StreamingQuery]:
    """Publish alerts and positions immediately, and cell commands as each 1-minute window closes.

    A position may arrive ``lateness_sec`` late even if other buses' clocks run ``clock_skew_sec``
    ahead. With the defaults, commands are emitted within the signals' 90-second response deadline.
    """
    immediate_messages = to_outgoing_messages(
        decode(job.messages(spark, AIR, BUS), AIR, BUS),
        build_message(
            ALERT_TOPIC,
            to_timestamped_payload(*rules.particulate_alert_fields()),
            when=is_topic(AIR) & rules.is_particulate_alert(job.limits),
        ),
        build_message(
            LOCATION_TOPIC,
            to_payload(*rules.light_position_fields()),
            when=is_topic(BUS),
        ),
    )
    records = filter_valid_event_time(decode(job.messages(spark, BUS), BUS))
    accepted_df = job.allowing(
        records, lateness_sec + clock_skew_sec, most_ahead=clock_skew_sec
    )
    positions = job.spooled(
        "speeds", accepted_df.select("reading_time", "lat", "lon", "speed_kmh")
    )

    def build_commands(speeds: DataFrame) -> DataFrame:
        command = build_message(COMMAND_TOPIC, to_timestamped_payload("*"))
        return to_outgoing_messages(build_green_extensions(speeds, job.limits), command)

    return [
        job.write("alerts_and_positions", immediate_messages, job.publish),
        job.write_windows(
            "commands", positions, build_commands, job.publish, ROCKSDB_STATE_CONF
        ),
    ]


def read_published_controls(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the alert, location and command topics into a single flat DataFrame."""

    def read_normalized(
        topic: str, schema: str, entity_col: str, reading_col: str
    ) -> DataFrame:
        payloads = read_payloads(
            spark,
            output_dir,
            topic,
            f"{entity_col} string, {reading_col} double, {schema}",
        )
        renamed_df = payloads.withColumnsRenamed(
            {entity_col: "entity_id", reading_col: "reading"}
        )
        return renamed_df.withColumn("out_topic", lit(topic))

    return union_by_name(
        read_normalized(ALERT_TOPIC, "action string", "sensor_id", "reading"),
        read_normalized(
            LOCATION_TOPIC,
            "lat double, lon double, updated_at string",
            "bus_id",
            "speed",
        ),
        read_normalized(
            COMMAND_TOPIC,
            "window_start timestamp, action string",
            "zone_id",
            "avg_speed",
        ),
    ).select(
        *("out_topic", "msg_id", "entity_id", "window_start", "reading", "action"),
        *("lat", "lon", "updated_at"),
    )


def congestion_control_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job over the stored message log and return all published messages."""
    job = Job.over_table(spark, data_dir, "feed_messages")
    wait_for(start(spark, job))
    return read_published_controls(spark, job.output)
