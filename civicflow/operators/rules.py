"""Stateless row-level rules for both batch and streaming DataFrames.

A null value never exceeds a threshold.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    struct,
    when,
)

from civicflow.functions.columns import null_as_false
from civicflow.thresholds import DEFAULTS, Thresholds

Fields = list[Column]


def is_aqi_emergency(limits: Thresholds = DEFAULTS) -> Column:
    """Check whether a reading's AQI exceeds the emergency threshold."""
    return col("aqi") > limits.emergency_aqi


def is_particulate_alert(limits: Thresholds = DEFAULTS) -> Column:
    """Check whether a reading's PM2.5 exceeds the alert threshold."""
    return col("pm25") > limits.alert_pm25


def is_critical_wait(limits: Thresholds = DEFAULTS) -> Column:
    """Check whether a red-light wait exceeds the threshold for control room intervention."""
    return _red_wait_exceeds(limits.critical_wait_sec)


def needs_override(limits: Thresholds = DEFAULTS) -> Column:
    """Check whether a red-light wait exceeds the SLA."""
    return _red_wait_exceeds(limits.override_wait_sec)


def is_jammed(limits: Thresholds = DEFAULTS) -> Column:
    """Check whether a signal cycle counts towards gridlock; never null."""
    return null_as_false(col("avg_wait_sec") > limits.gridlock_wait_sec)


def is_idle() -> Column:
    """Check whether a bus is idle, treating unknown speed as idle; never null."""
    return ~null_as_false(col("speed_kmh") > 0)


def smog_alert_fields() -> Fields:
    """Return the alert payload columns for a reading that matches `is_aqi_emergency`."""
    return [
        lit("SEVERE_SMOG_ALERT").alias("type"),
        col("zone_id").alias("zone"),
        col("sensor_id"),
        col("aqi").alias("aqi_reading"),
        struct("pm25", "pm10").alias("pollutants"),
    ]


def particulate_alert_fields() -> Fields:
    """Return the alert payload columns for a reading that matches `is_particulate_alert`."""
    return [
        lit("AQI_EMERGENCY").alias("type"),
        col("sensor_id"),
        col("pm25").alias("reading"),
        lit("Dispatch Health Advisory").alias("action"),
    ]


def force_green_fields() -> Fields:
    """Return the command payload columns for a junction that matches `needs_override`."""
    return [
        col("junction_id"),
        col("zone_id").alias("zone"),
        lit("FORCE_GREEN").alias("action"),
        format_string("Wait time %ds exceeded SLA", "avg_wait_sec").alias("reason"),
    ]


def critical_wait_fields() -> Fields:
    """Return the control room instruction columns for a cycle that matches `is_critical_wait`."""
    return [
        col("junction_id"),
        col("avg_wait_sec"),
        lit("Force Green Phase").alias("action"),
    ]


def passenger_update_fields() -> Fields:
    """Return the passenger update columns: bus location, movement status and occupancy."""
    occupancy = coalesce("occupancy_pct", lit(0)).cast("string")
    return [
        *map(col, ("bus_id", "route_id", "lat", "lon")),
        when(is_idle(), "IDLE").otherwise("MOVING").alias("status"),
        concat(occupancy, lit("%")).alias("occupancy"),
    ]


def light_position_fields() -> Fields:
    """Return the minimal columns needed to display a bus on a map."""
    return [
        *map(col, ("bus_id", "lat", "lon")),
        col("speed_kmh").alias("speed"),
        col("event_time").alias("updated_at"),
    ]


def _red_wait_exceeds(threshold_sec: int) -> Column:
    return (col("signal_phase") == "RED") & (col("avg_wait_sec") > threshold_sec)
