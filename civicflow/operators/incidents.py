"""The three incident detectors: hazardous air, junction gridlock and bus bunching.

All return ``rec_id, event_time, incident_type, entity_id, zone, details``, one row per triggering
record. Gridlock and bunching track runs of consecutive records in arrival order. Incremental
callers pass in the runs left open by earlier batches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string, lit, when

from civicflow.functions.columns import all_not_null
from civicflow.functions.times import min_timestamp, seconds_between
from civicflow.operators.proximity import (
    compute_first_seen,
    build_route_timelines,
    with_first_close_bus,
)
from civicflow.operators.rows import union_by_name
from civicflow.operators.rules import is_aqi_emergency, is_jammed
from civicflow.operators.sequences import Timelines
from civicflow.sources.feeds import ARRIVAL_ORDER
from civicflow.sources.scratch import Materialize, materialize
from civicflow.thresholds import DEFAULTS, Thresholds

AQI_EMERGENCY = "AQI_EMERGENCY"
TRAFFIC_GRIDLOCK = "TRAFFIC_GRIDLOCK"
BUS_BUNCHING = "BUS_BUNCHING"

# Routes cross zones, so their incidents are assigned to a network-wide zone.
TRANSIT_ZONE = "TRANSIT_NET"


def detect_aqi_emergencies(
    readings: DataFrame, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Return an incident for every hazardous air quality reading."""
    details = format_string("Hazardous air quality detected: AQI %d", "aqi")
    return readings.filter(is_aqi_emergency(limits)).select(
        _build_incident_columns(AQI_EMERGENCY, "sensor_id", col("zone_id"), details)
    )


def jam_runs(
    signals: DataFrame,
    limits: Thresholds = DEFAULTS,
    open_runs: DataFrame | None = None,
) -> DataFrame:
    """Return each junction's records with ``cycles`` (consecutive jammed cycles) and ``run_first``.

    ``open_runs`` is the output of `get_open_jam_runs` for the preceding records.
    """
    records = signals.filter(all_not_null("junction_id")).select(
        *("junction_id", *ARRIVAL_ORDER, "zone_id", "event_time", "avg_wait_sec"),
        is_jammed(limits).alias("jammed"),
        lit(1).cast("long").alias("cycles"),
    )
    if open_runs is not None:
        records = _prepend_open_runs(records, open_runs.withColumn("jammed", lit(True)))
    runs = Timelines(records, ["junction_id"], ARRIVAL_ORDER, bounded=True).with_runs(
        records, ["zone_id", "jammed", "cycles"], lambda a, b: a["jammed"] & b["jammed"]
    )
    cycle_count = col("run_first.cycles") + col("run_place") - 1
    return runs.withColumn("cycles", when(col("jammed"), cycle_count).otherwise(0))


def get_open_jam_runs(runs: DataFrame) -> DataFrame:
    """Return the junctions whose latest `jam_runs` record is jammed, with its ``cycles``."""
    return runs.filter(col("is_latest") & (col("cycles") > 0)).select(
        "junction_id", "cycles"
    )


def is_gridlock(limits: Thresholds = DEFAULTS) -> Column:
    """Check whether a `jam_runs` record has reached the gridlock cycle threshold."""
    return col("cycles") >= limits.gridlock_cycles


def detect_gridlock_incidents(
    runs: DataFrame, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Return an incident, with its ``cycles``, for every gridlocked `jam_runs` record."""
    details = format_string(
        f"Gridlock detected: Wait time > {limits.gridlock_wait_sec}s for %d consecutive cycles",
        "cycles",
    )
    return runs.filter(_is_record() & is_gridlock(limits)).select(
        *_build_incident_columns(
            TRAFFIC_GRIDLOCK, "junction_id", col("zone_id"), details
        ),
        col("cycles").cast("int"),
    )


def compute_bunching_runs(
    positions: DataFrame,
    limits: Thresholds = DEFAULTS,
    fleet: DataFrame | None = None,
    open_runs: DataFrame | None = None,
    keep: Materialize = materialize,
    close_only: bool = False,
) -> DataFrame:
    """Return positions with ``close_since``, the start time of the route's current bunching run.

    ``positions`` comes from `filter_located_positions`. Any close pair extends a route's run; a
    position with no close bus ends it and has a null ``close_since``. ``fleet`` and ``open_runs``
    are the outputs of `update_fleet_state` and `get_open_bunching_runs` for the preceding
    positions. ``close_only`` drops positions outside any run, most of them before they are
    materialized and shuffled.
    """
    first_seen = keep(compute_first_seen(positions, fleet))
    timelines = build_route_timelines(positions, first_seen)
    proximity_df = with_first_close_bus(
        positions, timelines, limits, fleet, keep, first_seen
    )
    if close_only:
        # Only the first of several consecutive unmatched positions is needed to end a run.
        proximity_df = proximity_df.filter(
            all_not_null("other_bus_id") | ~col("after_lone")
        )
    records = proximity_df.select(
        *("route_id", *ARRIVAL_ORDER, "bus_id", "other_bus_id", "event_time"),
        when(all_not_null("other_bus_id"), col("arrived_at")).alias("close_since"),
    )
    if timelines.is_cut:
        # Sliced timelines are read twice, so materialize to avoid repeating the proximity search.
        records = keep(records)
    if open_runs is not None:
        records = _prepend_open_runs(records, open_runs)

    def both_close(previous: Column, current: Column) -> Column:
        return previous["close_since"].isNotNull() & current["close_since"].isNotNull()

    runs = timelines.with_runs(records, ["close_since"], both_close)
    runs = runs.withColumn("close_since", col("run_first.close_since"))
    return runs.filter(all_not_null("close_since")) if close_only else runs


def get_open_bunching_runs(runs: DataFrame) -> DataFrame:
    """Return the routes whose last `compute_bunching_runs` run is open, with ``close_since``."""
    return runs.filter(col("is_latest") & all_not_null("close_since")).select(
        "route_id", "close_since"
    )


def is_bunched(limits: Thresholds = DEFAULTS) -> Column:
    """Check whether a `compute_bunching_runs` position has reached the duration threshold."""
    return seconds_between("close_since", "arrived_at") >= limits.bunching_duration_sec


def detect_bunching_incidents(
    runs: DataFrame, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Return an incident for every `compute_bunching_runs` position that satisfies `is_bunched`."""
    metres = limits.bunching_distance_m
    minutes = limits.bunching_duration_sec / 60
    details = format_string(
        f"Buses %s and %s bunched under {metres}m for > {minutes:g} min.",
        "bus_id",
        "other_bus_id",
    )
    return runs.filter(_is_record() & is_bunched(limits)).select(
        _build_incident_columns(BUS_BUNCHING, "route_id", lit(TRANSIT_ZONE), details)
    )


def detect_all_incidents(
    readings: DataFrame,
    jam_runs_df: DataFrame,
    bunching_runs_df: DataFrame,
    limits: Thresholds = DEFAULTS,
) -> DataFrame:
    """Union the incidents from air quality readings, `jam_runs` and `compute_bunching_runs`."""
    return (
        detect_aqi_emergencies(readings, limits)
        .unionByName(detect_gridlock_incidents(jam_runs_df, limits).drop("cycles"))
        .unionByName(detect_bunching_incidents(bunching_runs_df, limits))
    )


def _build_incident_columns(
    incident_type: str, entity_col: str, zone: Column, details: Column
) -> list[Column]:
    return [
        col("rec_id"),
        col("event_time"),
        lit(incident_type).alias("incident_type"),
        col(entity_col).alias("entity_id"),
        zone.alias("zone"),
        details.alias("details"),
    ]


def _prepend_open_runs(records: DataFrame, open_runs: DataFrame) -> DataFrame:
    """Add each open run as a sentinel row with no ``rec_id``, ordered before its key's records."""
    return union_by_name(records, open_runs.withColumn("arrived_at", min_timestamp()))


def _is_record() -> Column:
    return col("rec_id").isNotNull()
