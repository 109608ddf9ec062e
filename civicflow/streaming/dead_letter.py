"""Copy every air or bus message that fails validation to a dead-letter topic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from civicflow.functions.columns import column_names
from civicflow.functions.payloads import to_payload
from civicflow.operators.validation import VALIDATED_FEEDS, dead_letters
from civicflow.sources.messages import (
    build_message,
    to_outgoing_messages,
    read_payloads,
)
from civicflow.streaming.runtime import Job, wait_for

DEAD_LETTER_TOPIC = "dlq"
ENVELOPE_SCHEMA = "original_topic string, error_reason string, raw_payload string"


def start(spark: SparkSession, job: Job) -> list[StreamingQuery]:
    """Publish each invalid message in an envelope with the failure time and reason."""
    invalid_df = dead_letters(job.messages(spark, *VALIDATED_FEEDS), job.limits)
    envelopes = to_outgoing_messages(
        invalid_df.withColumnRenamed("msg_id", "rec_id"),
        build_message(DEAD_LETTER_TOPIC, _build_envelope()),
    )
    return [job.write("dead_letters", envelopes, job.publish)]


def dead_letter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job over the stored message log and return the published dead letters."""
    job = Job.over_table(spark, data_dir, "feed_messages")
    wait_for(start(spark, job))
    return read_payloads(spark, job.output, DEAD_LETTER_TOPIC, ENVELOPE_SCHEMA)


def _build_envelope() -> Column:
    return to_payload(
        current_timestamp().alias("failed_at"), *column_names(ENVELOPE_SCHEMA)
    )
