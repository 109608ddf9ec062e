"""Decoding, validation and schema profiling of raw messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, count, count_if, inline, when

from civicflow.functions.payloads import with_field_types
from civicflow.functions.times import parse_event_time
from civicflow.operators import validation
from civicflow.operators.rows import join_lookup
from civicflow.sources.feeds import FEEDS, area_id, decode, device_id, is_topic
from civicflow.sources.scratch import materialize
from civicflow.sources.tables import read_table
from civicflow.thresholds import DEFAULTS, Thresholds


def decode_readings(messages: DataFrame) -> DataFrame:
    """Decode all four feeds into one typed table. Measures belonging to other feeds are null."""
    return decode(messages, *FEEDS).select(
        col("rec_id").alias("msg_id"),
        "topic",
        device_id().alias("device_id"),
        area_id().alias("area_id"),
        parse_event_time("event_time").alias("reading_time"),
        *(
            when(is_topic(feed), col(name)).alias(name)
            for feed in FEEDS
            for name in feed.measures
        ),
    )


def decode_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the stored message log."""
    return decode_readings(read_table(spark, data_dir, "feed_messages"))


def valid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored air and bus messages that pass validation, for use by downstream jobs."""
    return validation.filter_valid_messages(
        read_table(spark, data_dir, "feed_messages")
    )


def count_failures_by_sender(
    messages: DataFrame, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Count validation failures by reason per failing message key, with the last failure time."""
    reason = col("error_reason")
    error_codes = {
        "invalid_json": validation.INVALID_JSON,
        "null_metric": validation.NULL_METRIC,
        "aqi_out_of_range": validation.AQI_OUT_OF_RANGE,
        "impossible_geo": validation.IMPOSSIBLE_GEO,
    }
    return (
        validation.validate_messages(messages, thresholds)
        .groupBy("topic", "msg_key")
        .agg(
            count("*").alias("messages"),
            *(
                count_if(reason == code).alias(name)
                for name, code in error_codes.items()
            ),
            (count(reason) / count("*")).alias("failure_rate"),
            F.max(when(reason.isNotNull(), col("arrived_at"))).alias("last_failure"),
        )
        .filter(col("failure_rate") > 0)
    )


def dead_letter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dead-letter rates per message key for the stored message log."""
    return count_failures_by_sender(read_table(spark, data_dir, "feed_messages"))


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Profile the top-level fields and JSON types observed in each topic to detect schema drift."""
    # Append a null sentinel entry to each payload so the same pass also counts the payloads.
    field_entries = array_append("fields", None)
    field_stats = materialize(
        with_field_types(messages)
        .select(
            "topic",
            "arrived_at",
            inline(field_entries).alias("field_name", "json_type"),
        )
        .groupBy("topic", "field_name", "json_type")
        .agg(
            count("*").alias("messages"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )
    is_field = col("field_name").isNotNull()
    payload_counts = field_stats.filter(~is_field).select(
        "topic", col("messages").alias("payloads")
    )
    return join_lookup(field_stats.filter(is_field), payload_counts, ["topic"]).select(
        *("topic", "field_name", "json_type", "messages"),
        (col("messages") / col("payloads")).alias("topic_share"),
        *("first_seen", "last_seen"),
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the payload fields and types observed in the stored message log."""
    return profile_payload_fields(read_table(spark, data_dir, "feed_messages"))
