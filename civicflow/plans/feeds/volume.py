"""Throughput and skew per topic, for capacity planning."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    inline,
    length,
    lit,
    when,
    zeroifnull,
)

from civicflow.functions.columns import all_not_null
from civicflow.functions.times import HOUR, period_index, period_start
from civicflow.sources.tables import read_table


def compute_throughput(messages: DataFrame) -> DataFrame:
    """Compute each topic's hourly volume, traffic share, peak per-second rate and partition skew."""
    keys = ["topic", "arrival_hour"]
    counts = (
        messages.withColumns(
            {
                "arrival_hour": period_start("arrived_at", HOUR),
                "second": period_index("arrived_at", 1),
            }
        )
        .groupingSets(
            [[*keys, "second"], [*keys, "partition_no"]],
            *keys,
            "second",
            "partition_no",
        )
        .agg(F.count("*").alias("count"), F.sum(length("payload")).alias("bytes"))
    )
    is_per_second = all_not_null("second")
    count = col("count")
    total = col("messages")
    return (
        counts.groupBy(*keys)
        .agg(
            F.sum(when(is_per_second, count)).alias("messages"),
            zeroifnull(F.sum(when(is_per_second, col("bytes")))).alias("payload_bytes"),
            F.max(when(is_per_second, count)).alias("peak_per_second"),
            F.max(when(~is_per_second, count)).alias("busiest_partition"),
        )
        .select(
            *(*keys, "messages", "payload_bytes"),
            (total / F.sum(total).over(Window.partitionBy("arrival_hour"))).alias(
                "mix_share"
            ),
            "peak_per_second",
            (col("busiest_partition") / total).alias("busiest_partition_share"),
        )
    )


def feed_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly throughput for the stored message log."""
    return compute_throughput(read_table(spark, data_dir, "feed_messages"))


def find_hot_keys(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find keys with at least ``min_share`` of their topic's messages, in one low-memory pass.

    Each task keeps a frequent-items sketch per topic, and the sketches are merged. Estimates never
    undercount and overcount by at most 10% of ``min_share``, so there are no false negatives and
    any false positive is within 10% of the threshold.
    """
    max_keys = math.ceil(2 / min_share)
    top_keys = call_function(
        "approx_top_k", col("msg_key"), lit(max_keys), lit(15 * max_keys)
    )
    return (
        messages.filter(all_not_null("msg_key"))
        .groupBy("topic")
        .agg(top_keys.alias("top"), F.count("*").alias("topic_messages"))
        .select("topic", inline("top").alias("msg_key", "messages"), "topic_messages")
        .filter(col("messages") / col("topic_messages") >= min_share)
    )


def hot_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's approximate hot keys (routes and devices) in the stored message log."""
    return find_hot_keys(read_table(spark, data_dir, "feed_messages"))
