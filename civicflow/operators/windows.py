"""Event-time window aggregations over records with a ``reading_time``.

Each works in batch and, after ``withWatermark``, in streaming. All use partial aggregation before
the shuffle, so they tolerate any amount of skew across wards or cells.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    count,
    count_if,
    format_string,
    lit,
    when,
)

from civicflow.functions.columns import ColumnOrName, as_column, named, all_not_null
from civicflow.functions.geo import cell_name, round_degrees
from civicflow.functions.times import MINUTE, utc_date, format_utc
from civicflow.operators.rules import is_critical_wait, needs_override
from civicflow.thresholds import DEFAULTS, Thresholds

QUARTER_HOUR = 15 * MINUTE
ADVISORY_WINDOW_DURATION = 10 * MINUTE
ADVISORY_SLIDE_DURATION = 5 * MINUTE

# Watermark delays: how long streaming jobs wait for late readings before closing a window.
ENERGY_LATENESS = 10 * MINUTE
ADVISORY_LATENESS = 5 * MINUTE

# Message published for each advisory level.
ADVISORY_MESSAGES = {
    "CRITICAL": "CRITICAL: Enact immediate indoor schooling protocol",
    "WARNING": "WARNING: Restrict outdoor physical activity for vulnerable age groups",
}
NO_ADVISORY = "NONE"

ENERGY_SUMMARY_SCHEMA = (
    "window_start string, window_end string, ward_id string, total_kwh_consumed double, "
    "avg_power_factor double, peak_voltage double, date string"
)


def tumbling_window(duration_sec: int) -> Column:
    """Return a tumbling ``window`` of ``duration_sec`` seconds over ``reading_time``."""
    return F.window("reading_time", f"{duration_sec} seconds")


def advisory_sliding_window() -> Column:
    """Return the sliding ``window`` over ``reading_time`` used for advisories."""
    return F.window(
        "reading_time",
        f"{ADVISORY_WINDOW_DURATION} seconds",
        f"{ADVISORY_SLIDE_DURATION} seconds",
    )


def aggregate_ward_energy(readings: DataFrame) -> DataFrame:
    """Aggregate energy consumption and power quality per ward and 15-minute window."""
    aggregations = {
        "readings": count("*"),
        "total_kwh_consumed": F.sum("kwh_reading"),
        "avg_power_factor": avg("power_factor"),
        "peak_voltage": F.max("voltage"),
    }
    return _aggregate_by_window(
        readings, tumbling_window(QUARTER_HOUR), ["ward_id"], aggregations
    )


def energy_summaries(readings: DataFrame) -> DataFrame:
    """Format `aggregate_ward_energy` for publishing and storage, with times as UTC strings."""
    formatted_bounds = {
        bound: format_utc(bound) for bound in ("window_start", "window_end")
    }
    return (
        aggregate_ward_energy(readings)
        .withColumns(
            {"date": utc_date("window_start").cast("string"), **formatted_bounds}
        )
        .drop("readings")
    )


def aggregate_zone_aqi(readings: DataFrame) -> DataFrame:
    """Compute ``avg_aqi`` per zone and advisory window."""
    return _aggregate_by_window(
        readings, advisory_sliding_window(), ["zone_id"], {"avg_aqi": avg("aqi")}
    )


def classify_advisory_level(
    avg_aqi: ColumnOrName, limits: Thresholds = DEFAULTS
) -> Column:
    """Classify a zone's average AQI as ``CRITICAL``, ``WARNING`` or ``NONE``."""
    avg_aqi = as_column(avg_aqi)
    return (
        when(avg_aqi > limits.critical_aqi, "CRITICAL")
        .when(avg_aqi > limits.advisory_aqi, "WARNING")
        .otherwise(NO_ADVISORY)
    )


def health_advisories(
    readings: DataFrame, profiles: DataFrame, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Build an advisory with zone demographics for each window above the advisory AQI threshold.

    Zones without a profile are dropped. Profiles are joined after aggregating and filtering to
    keep the join input small.
    """
    is_critical = col("avg_aqi") > limits.critical_aqi
    advisory_text = when(is_critical, ADVISORY_MESSAGES["CRITICAL"]).otherwise(
        ADVISORY_MESSAGES["WARNING"]
    )
    return (
        aggregate_zone_aqi(readings)
        .filter(col("avg_aqi") > limits.advisory_aqi)
        .join(profiles.distinct(), "zone_id")
        .select(
            format_utc("window_end").alias("alert_time"),
            col("zone_id").alias("zone"),
            col("avg_aqi").alias("rolling_avg_aqi"),
            *("zone_name", "population", "number_schools"),
            advisory_text.alias("health_advisory_text"),
        )
    )


def with_map_cell(positions_df: DataFrame) -> DataFrame:
    """Drop positions with null coordinates or speed, and round coordinates to their grid cell."""
    return positions_df.filter(all_not_null("lat", "lon", "speed_kmh")).withColumns(
        {axis: round_degrees(axis) for axis in ("lat", "lon")}
    )


def get_speed_aggregations() -> dict[str, Column]:
    """Return the aggregate expressions used to detect congestion."""
    return {"avg_speed": avg("speed_kmh"), "positions": count("*")}


def build_green_extensions(
    positions_df: DataFrame, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Build a green-phase extension command per grid cell and minute with low average bus speed."""
    reason = format_string(
        "Congestion detected (Avg speed: %.1f km/h)", bround("avg_speed", 1)
    )
    return (
        _aggregate_by_window(
            with_map_cell(positions_df),
            tumbling_window(MINUTE),
            ["lat", "lon"],
            get_speed_aggregations(),
        )
        .filter(col("avg_speed") < limits.crawl_speed_kmh)
        .select(
            cell_name("lat", "lon").alias("zone_id"),
            *("window_start", "avg_speed", "positions"),
            lit("EXTEND_GREEN_PHASE").alias("action"),
            reason.alias("reason"),
        )
    )


def aggregate_zone_traffic(
    signals: DataFrame, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Aggregate traffic volume and wait times per zone and 15-minute window."""
    weight = when(
        all_not_null("avg_wait_sec") & (col("vehicle_count") > 0), col("vehicle_count")
    )
    total_wait_sec = F.sum(weight.cast("double") * col("avg_wait_sec"))
    aggregations = {
        "cycles": count("*"),
        "vehicles": F.sum("vehicle_count"),
        "max_wait_sec": F.max("avg_wait_sec"),
        "wait_per_vehicle_sec": total_wait_sec / F.sum(weight),
        "critical_cycles": count_if(is_critical_wait(limits)),
        "override_cycles": count_if(needs_override(limits)),
    }
    return _aggregate_by_window(
        signals, tumbling_window(QUARTER_HOUR), ["zone_id"], aggregations
    ).drop("window_end")


def _aggregate_by_window(
    df: DataFrame, window: Column, keys: list[str], aggregations: dict[str, Column]
) -> DataFrame:
    window_bounds = [
        col(f"window.{bound}").alias(f"window_{bound}") for bound in ("start", "end")
    ]
    return (
        df.groupBy(window, *keys)
        .agg(*named(aggregations))
        .select(*window_bounds, *keys, *aggregations)
    )
