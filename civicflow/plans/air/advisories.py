"""Batch reports on health advisories: levels, duration and population exposure."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, row_number, when

from civicflow.functions.columns import all_not_null
from civicflow.functions.times import (
    MINUTE,
    period_index,
    filter_valid_event_time,
    utc_date,
)
from civicflow.operators.rows import deduplicate_records
from civicflow.operators.validation import is_valid_aqi
from civicflow.operators.windows import (
    ADVISORY_SLIDE_DURATION,
    NO_ADVISORY,
    classify_advisory_level,
    advisory_sliding_window,
    health_advisories,
    aggregate_zone_aqi,
)
from civicflow.sources.feeds import AIR
from civicflow.sources.tables import read_table
from civicflow.thresholds import DEFAULTS, Thresholds


def health_advisory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute health advisories from the stored readings, including late arrivals."""
    readings = _prepare_aqi_readings(read_table(spark, data_dir, "air_quality"))
    return health_advisories(readings, read_table(spark, data_dir, "zone_profile"))


def compare_raw_and_clean_advisories(
    readings: DataFrame, profiles: DataFrame, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Compare each window's advisory level from raw readings and from valid, deduplicated ones."""
    is_clean = all_not_null("pm25") & is_valid_aqi(thresholds)
    raw_mean = F.sum(col("aqi").cast("double") * col("count")) / F.sum("count")
    raw_level = classify_advisory_level("raw_avg_aqi", thresholds)
    clean_level = classify_advisory_level("clean_avg_aqi", thresholds)
    reading_counts = (
        readings.filter(all_not_null("zone_id", "aqi")).groupBy(*AIR.columns).count()
    )
    return (
        filter_valid_event_time(reading_counts)
        .groupBy("zone_id", advisory_sliding_window()["end"].alias("window_end"))
        .agg(
            raw_mean.alias("raw_avg_aqi"),
            avg(when(is_clean, col("aqi"))).alias("clean_avg_aqi"),
        )
        .join(profiles, "zone_id", "semi")
        .filter((raw_level != NO_ADVISORY) | (clean_level != NO_ADVISORY))
        .withColumns(
            {
                "raw_level": raw_level,
                "clean_level": clean_level,
                "changed": raw_level != clean_level,
            }
        )
    )


def validated_health_advisory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where invalid or duplicate stored readings changed the advisory level."""
    return compare_raw_and_clean_advisories(
        read_table(spark, data_dir, "air_quality"),
        read_table(spark, data_dir, "zone_profile"),
    )


def detect_smog_episodes(
    readings: DataFrame, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Merge each zone's consecutive advisory windows into episodes (gaps and islands).

    A zone has one window per five minutes regardless of sensor count, so partitions stay small.
    """
    zone_window = Window.partitionBy("zone_id").orderBy("window_start")
    episode_id = period_index(
        "window_start", ADVISORY_SLIDE_DURATION
    ) - row_number().over(zone_window)
    return (
        aggregate_zone_aqi(_prepare_aqi_readings(readings))
        .filter(col("avg_aqi") > thresholds.advisory_aqi)
        .withColumn("chain", episode_id)
        .groupBy("zone_id", "chain")
        .agg(
            F.min("window_start").alias("started_at"),
            F.max("window_end").alias("ended_at"),
            count("*").alias("windows"),
            count_if(col("avg_aqi") > thresholds.critical_aqi).alias(
                "critical_windows"
            ),
            F.max("avg_aqi").alias("peak_avg_aqi"),
        )
        .drop("chain")
    )


def advisory_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the start, end and peak AQI of each smog episode in the stored readings."""
    return detect_smog_episodes(read_table(spark, data_dir, "air_quality"))


def compute_daily_exposure(
    readings: DataFrame, profiles: DataFrame, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Compute advisory minutes per profiled zone and day, weighted by population and schools.

    Sliding windows overlap, so each one counts only for its five-minute slide duration.
    """
    duration_aggs = {
        name: (
            count_if(col("avg_aqi") > threshold) * (ADVISORY_SLIDE_DURATION // MINUTE)
        ).alias(name)
        for name, threshold in (
            ("advisory_minutes", thresholds.advisory_aqi),
            ("critical_minutes", thresholds.critical_aqi),
        )
    }
    return (
        aggregate_zone_aqi(_prepare_aqi_readings(readings))
        .groupBy("zone_id", utc_date("window_start").alias("exposure_date"))
        .agg(*duration_aggs.values())
        .join(deduplicate_zone_profiles(profiles), "zone_id")
        .select(
            *("zone_id", "exposure_date", *duration_aggs),
            (col("advisory_minutes") * col("population")).alias("person_minutes"),
            (col("critical_minutes") * col("number_schools")).alias("school_minutes"),
        )
    )


def population_exposure_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily advisory exposure of residents and schools from the stored readings."""
    return compute_daily_exposure(
        read_table(spark, data_dir, "air_quality"),
        read_table(spark, data_dir, "zone_profile"),
    )


def deduplicate_zone_profiles(profiles: DataFrame) -> DataFrame:
    """Return one row per zone, taking the maximum of each count when profiles conflict."""
    max_aggs = [F.max(name).alias(name) for name in ("population", "number_schools")]
    return profiles.filter(all_not_null("zone_id")).groupBy("zone_id").agg(*max_aggs)


def _prepare_aqi_readings(readings: DataFrame) -> DataFrame:
    non_null_readings = readings.filter(all_not_null("zone_id", "aqi"))
    return filter_valid_event_time(
        deduplicate_records(non_null_readings, "zone_id", "aqi", "event_time")
    )
