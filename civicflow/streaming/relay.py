"""Republish topics under the names that downstream consumers subscribe to."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2
from pyspark.sql.streaming import StreamingQuery

from civicflow.operators.rows import union_by_name
from civicflow.sources.feeds import AIR, BUS
from civicflow.sources.messages import read_topic
from civicflow.streaming.runtime import Job, wait_for

# Topic names expected by the city's congestion controller.
CONTROLLER_TOPICS = {BUS.name: "transit.bus-gps", AIR.name: "env.aqi"}


def start(spark: SparkSession, job: Job) -> list[StreamingQuery]:
    """Relay each topic in ``job.output_names``, preserving IDs, keys and payloads byte for byte."""
    if not (topics := list(job.output_names)):
        raise ValueError("name a target for at least one topic")
    messages = job.messages(spark, *topics).filter(col("topic").isin(topics))
    return [job.write("relay", messages, job.publish)]


def read_relayed_messages(spark: SparkSession, job: Job) -> DataFrame:
    """Read the target topics from the job's output folder, with a SHA-256 hash of each payload."""
    target_topics = sorted(set(job.output_names.values()))
    return union_by_name(
        *(read_topic(spark, job.output, topic) for topic in target_topics)
    ).select(
        "msg_id",
        col("topic").alias("out_topic"),
        "msg_key",
        "arrived_at",
        sha2("payload", 256).alias("payload_sha256"),
    )


def topic_relay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay the stored bus and air messages to the controller's topics and return the output."""
    job = replace(
        Job.over_table(spark, data_dir, "feed_messages"), output_names=CONTROLLER_TOPICS
    )
    wait_for(start(spark, job))
    return read_relayed_messages(spark, job)
