"""Audits of delivery guarantees: message loss, duplicates and per-route ordering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    length,
    sha2,
    unhex,
    when,
)

from civicflow.functions.columns import all_not_null
from civicflow.functions.times import seconds_between
from civicflow.sources.feeds import BUS, is_topic, with_feed_columns
from civicflow.sources.tables import read_table


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Count missing and duplicate offsets within each topic partition's offset range."""
    distinct_offset_count = count_distinct("log_offset")
    return messages.groupBy("topic", "partition_no").agg(
        count("*").alias("messages"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        (F.max("log_offset") - F.min("log_offset") + 1 - distinct_offset_count).alias(
            "missing"
        ),
        (count("*") - distinct_offset_count).alias("stored_again"),
    )


def log_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored log for messages lost or duplicated during ingestion from the broker."""
    return find_offset_gaps(read_table(spark, data_dir, "feed_messages"))


def count_retries(messages: DataFrame) -> DataFrame:
    """Count producer retries (same key and payload) per topic, with the maximum retry delay.

    Payloads are compared by hash to avoid shuffling them. Empty payloads are excluded because
    they cannot identify a retry.
    """
    copies = col("copies")
    spread_sec = col("spread_sec")
    return (
        messages.filter(length("payload") > 0)
        .groupBy("topic", "msg_key", unhex(sha2("payload", 256)))
        .agg(
            count("*").alias("copies"),
            seconds_between(F.min("arrived_at"), F.max("arrived_at")).alias(
                "spread_sec"
            ),
        )
        .groupBy("topic")
        .agg(
            F.sum(copies).alias("messages"),
            F.sum(copies - 1).alias("repeats"),
            F.max(copies).alias("most_copies"),
            F.max(when(copies > 1, spread_sec)).alias("latest_repeat_sec"),
        )
    )


def retry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retries in the stored log, which show how long to retain deduplication state."""
    return count_retries(read_table(spark, data_dir, "feed_messages"))


def find_multi_partition_routes(messages: DataFrame) -> DataFrame:
    """Find routes whose positions span multiple partitions and so have no ordering guarantee."""
    return (
        with_feed_columns(messages.filter(is_topic(BUS)), BUS)
        .filter(all_not_null("route_id"))
        .groupBy("route_id")
        .agg(
            count("*").alias("positions"),
            count_if(col("msg_key") == col("route_id")).alias("keyed_by_route"),
            count_distinct("partition_no").alias("partitions"),
        )
        .filter(col("partitions") > 1)
    )


def route_keying_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report routes in the stored log that streaming bunching detection may read out of order."""
    return find_multi_partition_routes(read_table(spark, data_dir, "feed_messages"))
