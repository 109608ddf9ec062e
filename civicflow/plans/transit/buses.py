"""Per-bus reports: status and location updates, daily distance and idle periods."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from civicflow.functions.columns import all_not_null
from civicflow.functions.geo import haversine_m
from civicflow.functions.times import (
    HOUR,
    MINUTE,
    seconds_between,
    filter_valid_event_time,
    utc_date,
)
from civicflow.operators import rules
from civicflow.operators.sequences import Timelines
from civicflow.operators.tracks import TRACK_ORDER
from civicflow.operators.validation import is_in_city
from civicflow.sources.tables import read_table
from civicflow.thresholds import DEFAULTS, Thresholds


def bus_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the passenger update for each stored position."""
    return read_table(spark, data_dir, "bus_gps").select(
        "rec_id", *rules.passenger_update_fields()
    )


def bus_location_light(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the map update for each stored position, for replaying a day on the map."""
    return read_table(spark, data_dir, "bus_gps").select(
        "rec_id", *rules.light_position_fields()
    )


def compute_daily_distance(
    positions: DataFrame, max_speed_kmh: float = 120, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Sum the metres driven per bus and day, excluding legs above ``max_speed_kmh`` as GPS errors."""
    valid_positions = filter_valid_event_time(
        positions.filter(all_not_null("bus_id") & is_in_city(limits))
    )
    timelines = Timelines(valid_positions, ["bus_id"], TRACK_ORDER)
    max_gap_sec = limits.position_fresh_sec
    is_gps_jump = col("metres") / col("gap_sec") * HOUR / 1000 > max_speed_kmh
    return (
        timelines.with_previous(
            timelines.first_per_instant(valid_positions), "lat", "lon"
        )
        .filter(col("gap_sec") < max_gap_sec)
        .withColumn("metres", haversine_m("previous.lat", "previous.lon", "lat", "lon"))
        .groupBy("bus_id", utc_date("reading_time").alias("service_date"))
        .agg(
            count("*").alias("legs"),
            count_if(is_gps_jump).alias("jumps"),
            F.sum(when(is_gps_jump, 0.0).otherwise(col("metres"))).alias("distance_m"),
        )
    )


def bus_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bus's daily distance from the stored positions."""
    return compute_daily_distance(read_table(spark, data_dir, "bus_gps"))


def detect_idle_periods(
    positions: DataFrame,
    min_duration_sec: int = 2 * MINUTE,
    limits: Thresholds = DEFAULTS,
) -> DataFrame:
    """Find periods of at least ``min_duration_sec`` in which a bus kept reporting while idle."""

    def is_same_idle_period(previous: Column, current: Column) -> Column:
        gap = seconds_between(previous["reading_time"], current["reading_time"])
        return previous["idle"] & current["idle"] & (gap < limits.position_fresh_sec)

    location_cols = ("route_id", "lat", "lon")
    track = filter_valid_event_time(positions.filter(all_not_null("bus_id"))).select(
        "bus_id", *TRACK_ORDER, *location_cols, rules.is_idle().alias("idle")
    )
    return (
        Timelines(track, ["bus_id"], TRACK_ORDER)
        .with_runs(track, [*location_cols, "idle"], is_same_idle_period)
        .filter(col("run_place") > 1)
        .groupBy("bus_id", "run_first")
        .agg(
            F.max("reading_time").alias("ended_at"),
            F.max("run_place").alias("positions"),
        )
        .select(
            "bus_id",
            col("run_first.reading_time").alias("started_at"),
            *("ended_at", "positions"),
            *(f"run_first.{name}" for name in location_cols),
        )
        .filter(seconds_between("started_at", "ended_at") >= min_duration_sec)
    )


def bus_idle_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect idle periods in the stored positions."""
    return detect_idle_periods(read_table(spark, data_dir, "bus_gps"))
