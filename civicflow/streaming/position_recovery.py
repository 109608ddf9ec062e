"""Reprocess bus dead letters and recover positions whose latitude and longitude were swapped."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit
from pyspark.sql.streaming import StreamingQuery

from civicflow.functions.columns import null_as_false, with_column_evaluated_once
from civicflow.functions.payloads import with_parsed_fields, swap_field_names
from civicflow.operators.rows import union_by_name
from civicflow.operators.validation import IMPOSSIBLE_GEO, is_in_city
from civicflow.sources.feeds import BUS
from civicflow.sources.messages import (
    build_message,
    to_outgoing_messages,
    read_payloads,
    get_topic_location,
)
from civicflow.streaming import dead_letter
from civicflow.streaming.dead_letter import DEAD_LETTER_TOPIC, ENVELOPE_SCHEMA
from civicflow.streaming.runtime import Job, wait_for

RECOVERED_TOPIC = "bus_gps.recovered"
UNRECOVERED_TOPIC = "dlq.unrecovered"


def start(spark: SparkSession, job: Job) -> list[StreamingQuery]:
    """Publish repaired bus dead letters and forward the rest unchanged to `UNRECOVERED_TOPIC`.

    Progress is checkpointed, so rerunning the job does not recover a message twice.
    """
    envelopes = (
        job.messages(spark, DEAD_LETTER_TOPIC)
        .filter(col("topic") == DEAD_LETTER_TOPIC)
        .select(
            col("msg_id").alias("rec_id"),
            col("payload").cast("string").alias("envelope"),
        )
    )
    bus_dead_letters = (
        with_column_evaluated_once(
            envelopes, "letter", from_json("envelope", ENVELOPE_SCHEMA)
        )
        .filter(col("letter.original_topic") == BUS.name)
        .withColumn("payload", col("letter.raw_payload"))
    )
    is_swapped = null_as_false(
        is_in_city(job.limits, lat="fields.lon", lon="fields.lat")
    )
    repaired_payload = swap_field_names(col("text"), "lat", "lon")
    messages = to_outgoing_messages(
        with_parsed_fields(
            bus_dead_letters, {"bus_id": "string", "lat": "double", "lon": "double"}
        ),
        build_message(
            RECOVERED_TOPIC, repaired_payload, key="fields.bus_id", when=is_swapped
        ),
        build_message(UNRECOVERED_TOPIC, col("envelope"), when=~is_swapped),
    )
    return [job.write("recovery", messages, job.publish)]


def read_replay_outcomes(spark: SparkSession, output: str) -> DataFrame:
    """Read the replayed dead letters in the output folder, with coordinates if recovered."""
    recovered = read_payloads(spark, output, RECOVERED_TOPIC, "lat double, lon double")
    unrecovered = read_payloads(spark, output, UNRECOVERED_TOPIC, "error_reason string")
    return union_by_name(
        unrecovered.withColumn("recovered", lit(False)),
        recovered.withColumns(
            {"error_reason": lit(IMPOSSIBLE_GEO), "recovered": lit(True)}
        ),
    )


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored message log, replay its dead letters and return their outcomes."""
    job = Job.over_table(spark, data_dir, "feed_messages")
    wait_for(dead_letter.start(spark, job))
    wait_for(
        start(
            spark,
            replace(job, source=get_topic_location(job.output, DEAD_LETTER_TOPIC)),
        )
    )
    return read_replay_outcomes(spark, job.output)
