"""Zone-level reports that combine air quality and traffic data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from civicflow.functions.columns import all_not_null
from civicflow.functions.times import HOUR, period_index, filter_valid_event_time
from civicflow.operators.rows import get_last_per_key, deduplicate_records
from civicflow.operators.rules import needs_override
from civicflow.operators.validation import is_valid_aqi
from civicflow.plans.air.advisories import deduplicate_zone_profiles
from civicflow.sources.feeds import AIR, ARRIVAL_ORDER, SIGNALS, Feed
from civicflow.sources.tables import read_table
from civicflow.thresholds import DEFAULTS, Thresholds


def build_status_board(
    profiles: DataFrame,
    readings: DataFrame,
    signals: DataFrame,
    thresholds: Thresholds = DEFAULTS,
) -> DataFrame:
    """Summarize each profiled zone using each device's latest valid reading or signal cycle."""
    air_status = _group_latest_by_zone(
        readings.filter(is_valid_aqi(thresholds)), AIR, "aqi"
    ).agg(
        count("*").alias("sensors"),
        avg("aqi").alias("avg_aqi"),
        F.max("aqi").alias("max_aqi"),
    )
    traffic_status = _group_latest_by_zone(
        signals.withColumn("stuck", needs_override(thresholds)), SIGNALS, "stuck"
    ).agg(
        count("*").alias("junctions"), count_if("stuck").alias("junctions_to_override")
    )
    return (
        deduplicate_zone_profiles(profiles)
        .select("zone_id", "population")
        .join(air_status, "zone_id", "left")
        .join(traffic_status, "zone_id", "left")
        .fillna(0, ["sensors", "junctions", "junctions_to_override"])
    )


def zone_status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each zone's current air quality and signal status from the stored records."""
    tables = ("zone_profile", AIR.name, SIGNALS.name)
    return build_status_board(*(read_table(spark, data_dir, table) for table in tables))


def compute_lagged_correlation(
    signals: DataFrame,
    readings: DataFrame,
    lag_hours: Sequence[int] = (0, 1, 2),
    thresholds: Thresholds = DEFAULTS,
) -> DataFrame:
    """Correlate each zone's hourly mean wait time with its mean AQI ``lag_hours`` later.

    The Pearson coefficient is null for fewer than three hourly pairs or a constant series.
    """
    valid_readings = deduplicate_records(
        readings.filter(is_valid_aqi(thresholds)), "zone_id", "aqi", "event_time"
    )
    lagged_waits = (
        compute_hourly_zone_means(signals, "avg_wait_sec")
        .withColumn("lag_hours", explode(lit(list(lag_hours))))
        .withColumn("hour", col("hour") + col("lag_hours"))
    )
    wait, aqi = col("avg_wait_sec"), col("aqi")
    can_correlate = (
        (count("*") >= 3) & (F.min(wait) < F.max(wait)) & (F.min(aqi) < F.max(aqi))
    )
    pearson = try_divide(covar_pop(wait, aqi), stddev_pop(wait) * stddev_pop(aqi))
    return (
        lagged_waits.join(
            compute_hourly_zone_means(valid_readings, "aqi"), ["zone_id", "hour"]
        )
        .groupBy("zone_id", "lag_hours")
        .agg(
            count("*").alias("pairs"), when(can_correlate, pearson).alias("correlation")
        )
    )


def traffic_air_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lagged correlation of wait time and AQI per zone from the stored records."""
    return compute_lagged_correlation(
        read_table(spark, data_dir, SIGNALS.name), read_table(spark, data_dir, AIR.name)
    )


def compute_hourly_zone_means(records: DataFrame, measure: str) -> DataFrame:
    """Average a measure per zone and ``hour``, expressed as hours since the epoch."""
    return (
        filter_valid_event_time(records.filter(all_not_null("zone_id", measure)))
        .groupBy("zone_id", period_index("reading_time", HOUR).alias("hour"))
        .agg(avg(measure).alias(measure))
    )


def _group_latest_by_zone(records: DataFrame, feed: Feed, measure: str) -> GroupedData:
    """Take the latest record for each device and group by that record's zone."""
    records_with_device = records.filter(all_not_null(feed.device))
    projected = records_with_device.select(
        feed.device, *ARRIVAL_ORDER, "zone_id", measure
    )
    return get_last_per_key(projected, [feed.device], ARRIVAL_ORDER).groupBy("zone_id")
