"""Process the signal feed with two independent consumers: high-priority control and analytics.

Each consumer is a separate query with its own checkpoint, topic and scheduler pool. With
``spark.scheduler.mode=FAIR``, which the CLI sets, analytics jobs cannot block control jobs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from civicflow.functions.payloads import to_payload
from civicflow.operators import rules
from civicflow.operators.rows import union_by_name
from civicflow.session import scheduler_pool
from civicflow.sources.feeds import SIGNALS, decode
from civicflow.sources.messages import (
    build_message,
    to_outgoing_messages,
    read_payloads,
)
from civicflow.streaming.runtime import Job, wait_for

READER_TOPICS = {
    "control": "traffic_signals.priority",
    "analytics": "traffic_signals.analytics",
}

# The control query must keep running even if the analytics query fails.
INDEPENDENT_QUERIES = True


def start_control(spark: SparkSession, job: Job) -> StreamingQuery:
    """Start the query that publishes a green-phase command for every critical wait."""
    payload = to_payload(*rules.critical_wait_fields())
    return _start_reader(
        spark, job, "control", payload, rules.is_critical_wait(job.limits)
    )


def start_analytics(spark: SparkSession, job: Job) -> StreamingQuery:
    """Start the query that forwards every decoded signal cycle to the analytics topic."""
    return _start_reader(spark, job, "analytics", SIGNALS.payload(), None)


def start(spark: SparkSession, job: Job) -> list[StreamingQuery]:
    """Start both consumers. With ``job.from_end``, a new consumer skips existing messages."""
    return [start_control(spark, job), start_analytics(spark, job)]


def read_published_readings(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the messages that each consumer published to the output directory."""
    schema = "junction_id string, avg_wait_sec int, action string"
    return union_by_name(
        *(
            read_payloads(spark, output_dir, topic, schema).select(
                lit(reader).alias("reader"), "*"
            )
            for reader, topic in READER_TOPICS.items()
        )
    )


def signal_priority_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both consumers over the stored message log and return their published messages."""
    job = Job.over_table(spark, data_dir, "feed_messages")
    wait_for(start(spark, job), INDEPENDENT_QUERIES)
    return read_published_readings(spark, job.output)


def _start_reader(
    spark: SparkSession,
    job: Job,
    reader: str,
    payload: Column,
    condition: Column | None,
) -> StreamingQuery:
    cycles = decode(job.messages(spark, SIGNALS, reader=reader), SIGNALS)
    messages = to_outgoing_messages(
        cycles, build_message(READER_TOPICS[reader], payload, "junction_id", condition)
    )
    with scheduler_pool(spark, reader):
        return job.write(reader, messages, job.publish)
