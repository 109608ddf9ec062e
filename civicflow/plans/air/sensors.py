"""Reports that identify air quality sensors in need of repair or calibration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    median,
    struct,
    try_divide,
    when,
)

from civicflow.functions.columns import all_not_null
from civicflow.functions.times import HOUR, period_index, filter_valid_event_time
from civicflow.operators.rows import join_lookup, deduplicate_records
from civicflow.sources.feeds import AIR
from civicflow.sources.tables import read_table


def count_missing_metrics(readings: DataFrame) -> DataFrame:
    """Count each sensor's nulls per metric, and its readings in which all metrics are null."""
    metrics = ("aqi", "pm25", "pm10", "no2")
    return (
        deduplicate_records(readings, AIR.device, *metrics)
        .groupBy(AIR.device)
        .agg(
            count("*").alias("readings"),
            *(count_if(col(name).isNull()).alias(f"null_{name}") for name in metrics),
            count_if(coalesce(*metrics).isNull()).alias("all_null"),
        )
        .withColumn("fault_rate", col("null_aqi") / col("readings"))
    )


def null_metric_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null metric counts per sensor for the stored readings."""
    return count_missing_metrics(read_table(spark, data_dir, AIR.name))


def compute_peer_bias(readings: DataFrame) -> DataFrame:
    """Compute each sensor's median ratio of hourly PM2.5 to the mean of its zone's other sensors.

    The leave-one-out mean subtracts the sensor's value from the zone total, avoiding a self-join
    of sensor pairs. The maximum is kept out of that total, because an extreme value from a stuck
    sensor would wipe out the others through loss of floating-point precision.
    """
    valid_readings = readings.filter(
        all_not_null("sensor_id", "zone_id") & (col("pm25") > 0)
    )
    sensor_hourly_means = (
        filter_valid_event_time(
            deduplicate_records(
                valid_readings, "sensor_id", "zone_id", "pm25", "event_time"
            )
        )
        .groupBy(
            "sensor_id", "zone_id", period_index("reading_time", HOUR).alias("hour")
        )
        .agg(avg("pm25").alias("level"))
    )
    zone_hour_keys = ["zone_id", "hour"]
    level = col("level")
    zone_maxima = sensor_hourly_means.groupBy(zone_hour_keys).agg(
        F.max(struct("level", "sensor_id")).alias("top")
    )
    is_max_sensor = col("sensor_id") == col("top.sensor_id")
    zone_hourly_totals = (
        join_lookup(sensor_hourly_means, zone_maxima, zone_hour_keys)
        .filter(~is_max_sensor)
        .groupBy(*zone_hour_keys, "top")
        .agg(F.sum("level").alias("rest"), count("*").alias("peers"))
    )
    peer_sum = col("rest") + when(is_max_sensor, 0.0).otherwise(
        col("top.level") - level
    )
    ratio = try_divide(level, peer_sum / col("peers"))
    return (
        join_lookup(sensor_hourly_means, zone_hourly_totals, zone_hour_keys)
        .groupBy("sensor_id", "zone_id")
        .agg(count("*").alias("hours_compared"), median(ratio).alias("median_ratio"))
    )


def sensor_peer_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sensor's bias relative to its zone peers from the stored readings."""
    return compute_peer_bias(read_table(spark, data_dir, AIR.name))
