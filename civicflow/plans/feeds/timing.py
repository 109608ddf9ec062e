"""Audits of late data, out-of-order arrival and latency against the streaming jobs' limits."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from civicflow.functions.columns import all_not_null, map_lookup
from civicflow.functions.times import (
    HOUR,
    period_start,
    seconds_between,
    with_reading_time,
)
from civicflow.operators.quantiles import compute_percentiles
from civicflow.operators.rows import union_by_name
from civicflow.operators.sequences import Timelines
from civicflow.operators.windows import ADVISORY_LATENESS, ENERGY_LATENESS
from civicflow.sources.feeds import AIR, ARRIVAL_ORDER, BUS, METERS, SIGNALS
from civicflow.sources.scratch import materialize
from civicflow.sources.tables import read_table

# Per feed, in seconds: the watermark delay of its windowed job, the intended out-of-order
# tolerance of its incident detector, and the target latency from event time to broker arrival.
ALLOWED_LATENESS = {METERS.name: ENERGY_LATENESS, AIR.name: ADVISORY_LATENESS}
OUT_OF_ORDER_TOLERANCE = {AIR.name: 10, SIGNALS.name: 15, BUS.name: 5}
LATENCY_TARGETS = {BUS.name: 60, SIGNALS.name: 90, AIR.name: 120}

_DETECTOR_KEYS = {
    AIR.name: AIR.device,
    SIGNALS.name: SIGNALS.device,
    BUS.name: BUS.area,
}


def read_feed_timestamps(
    spark: SparkSession, data_dir: str, entity_cols: Mapping[str, str]
) -> DataFrame:
    """Read event and arrival times from several feeds, with ``feed``, ``rec_id`` and ``entity_id``.

    ``entity_cols`` maps each feed to its entity column. ``reading_time`` is null if unparseable.
    """
    feed_dfs = []
    for feed, entity_col in entity_cols.items():
        timestamps = with_reading_time(read_table(spark, data_dir, feed)).select(
            lit(feed).alias("feed"),
            col(entity_col).alias("entity_id"),
            *ARRIVAL_ORDER,
            "reading_time",
        )
        # Only air readings are written at-least-once; other tables skip the deduplication shuffle.
        feed_dfs.append(timestamps.distinct() if feed == AIR.name else timestamps)
    return union_by_name(*feed_dfs)


def find_late_records(
    timestamps: DataFrame, allowed_lateness: Mapping[str, int] = ALLOWED_LATENESS
) -> DataFrame:
    """Find records that lag their feed's running maximum event time by more than allowed."""
    valid_records = timestamps.filter(all_not_null("reading_time"))
    # Break arrival-time ties by event time so that simultaneous records cannot make each other late.
    return (
        Timelines(valid_records, ["feed"], ["arrived_at", "reading_time", "rec_id"])
        .with_running(
            valid_records.withColumn("newest", col("reading_time")), maxima=["newest"]
        )
        .withColumn("lag_sec", seconds_between("reading_time", "newest"))
        .filter(col("lag_sec") > map_lookup(col("feed"), allowed_lateness))
        .select(
            "feed",
            "rec_id",
            col("entity_id").alias("device_id"),
            "reading_time",
            "lag_sec",
        )
    )


def late_reading_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored meter and air readings that the streaming jobs may have dropped as late."""
    return find_late_records(
        read_feed_timestamps(spark, data_dir, {f.name: f.device for f in (METERS, AIR)})
    )


def compute_out_of_order_stats(
    timestamps: DataFrame, tolerances: Mapping[str, int] = OUT_OF_ORDER_TOLERANCE
) -> DataFrame:
    """Count the records that arrive out of event-time order per entity, with the maximum lag."""
    keys = ["feed", "entity_id"]
    lag = seconds_between("reading_time", "newest")
    valid_records = timestamps.filter(all_not_null("entity_id", "reading_time"))
    return (
        Timelines(valid_records, keys, ARRIVAL_ORDER)
        .with_running(
            valid_records.withColumn("newest", col("reading_time")), maxima=["newest"]
        )
        .groupBy(*keys)
        .agg(
            count("*").alias("records"),
            count_if(lag > 0).alias("out_of_order"),
            count_if(lag > map_lookup(col("feed"), tolerances)).alias("beyond_bound"),
            F.max(lag).alias("max_lag_sec"),
        )
    )


def out_of_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-order statistics for the stored records, per incident detector key."""
    return compute_out_of_order_stats(
        read_feed_timestamps(spark, data_dir, _DETECTOR_KEYS)
    )


def compute_latency_stats(
    timestamps: DataFrame, targets: Mapping[str, int] = LATENCY_TARGETS
) -> DataFrame:
    """Count records meeting the latency target per feed and hour, with the exact p95 latency."""
    keys = ["feed", "arrival_hour"]
    latencies = materialize(
        timestamps.select(
            "feed",
            period_start("arrived_at", HOUR).alias("arrival_hour"),
            seconds_between("reading_time", "arrived_at").alias("delay"),
        )
    )
    latency = col("delay")
    target = col("goal_sec")
    return (
        latencies.withColumn("goal_sec", map_lookup(col("feed"), targets))
        .groupBy(*keys, target)
        .agg(
            count("*").alias("records"),
            count_if(latency.isNull()).alias("unreadable"),
            count_if(latency < 0).alias("clock_ahead"),
            count_if((latency >= 0) & (latency < target)).alias("within_goal"),
            count_if(latency >= target).alias("missed"),
        )
        .join(
            compute_percentiles(latencies.filter(latency >= 0), keys, "delay", 95),
            keys,
            "left",
        )
        .withColumnRenamed("percentile", "p95_delay_sec")
    )


def sla_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly latency for the stored bus, signal and air records."""
    return compute_latency_stats(read_feed_timestamps(spark, data_dir, _DETECTOR_KEYS))
