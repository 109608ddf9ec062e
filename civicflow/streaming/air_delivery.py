"""Deliver each air reading exactly once, deduplicating repeated and late retries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from civicflow.sources.feeds import AIR
from civicflow.sources.messages import (
    build_message,
    to_outgoing_messages,
    read_payloads,
)
from civicflow.streaming.runtime import ROCKSDB_STATE_CONF, Job, wait_for

FAULT_TOPIC = "air_quality.faults"


def start(
    spark: SparkSession, job: Job, forget_after_sec: int = 0
) -> list[StreamingQuery]:
    """Publish each new reading keyed by sensor, copying those with no AQI to the fault topic.

    Retries arrive with a new ID, so readings are deduplicated by content. By default the
    deduplication state is kept on disk indefinitely. If retries are known to arrive within a fixed
    time, set ``forget_after_sec`` to retain state only for that long.
    """
    records = job.records(spark, AIR)
    if forget_after_sec:
        watermarked_df = records.withWatermark(
            "arrived_at", f"{forget_after_sec} seconds"
        )
        readings = watermarked_df.dropDuplicatesWithinWatermark(list(AIR.columns))
    else:
        readings = _deduplicate_across_batches(records)
    messages = to_outgoing_messages(
        readings,
        build_message(AIR.name, AIR.payload(), key="sensor_id"),
        build_message(
            FAULT_TOPIC, AIR.payload(), key="sensor_id", when=col("aqi").isNull()
        ),
    )
    return [job.write("delivery", messages, job.publish, "update", ROCKSDB_STATE_CONF)]


def read_delivered_readings(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the delivered readings, flagging those with a null AQI as ``faulty``."""
    delivered_df = read_payloads(spark, output_dir, AIR.name, AIR.payload_schema).drop(
        "msg_id"
    )
    return delivered_df.toDF(*AIR.columns).withColumn("faulty", col("aqi").isNull())


def air_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job over the stored air readings and return the delivered readings."""
    job = Job.over_table(spark, data_dir, AIR.name)
    wait_for(start(spark, job))
    return read_delivered_readings(spark, job.output)


def _deduplicate_across_batches(records: DataFrame) -> DataFrame:
    """Emit each distinct reading only in the first micro-batch that contains it.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a producer
    stuck in a retry loop does not overload a single task.
    """
    return (
        records.withColumn("batch_time", current_timestamp())
        .groupBy(*AIR.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
    )
