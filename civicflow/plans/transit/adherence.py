"""Schedule adherence: how early or late buses reach the terminals of their scheduled trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from civicflow.functions.columns import null_as_false, all_not_null
from civicflow.functions.geo import haversine_m
from civicflow.functions.times import (
    HOUR,
    MINUTE,
    seconds_between,
    filter_valid_event_time,
)
from civicflow.operators.rows import join_lookup, union_by_name
from civicflow.operators.schedule import get_current_schedule
from civicflow.operators.sequences import Timelines
from civicflow.operators.trips import TRIP_KEYS
from civicflow.operators.validation import is_in_city
from civicflow.sources.scratch import materialize
from civicflow.sources.tables import read_table
from civicflow.thresholds import DEFAULTS, Thresholds

_DESTINATION_KEYS = [*TRIP_KEYS, "terminal_lat", "terminal_lon"]


def compute_adherence(
    positions: DataFrame,
    trips: DataFrame,
    tolerance_sec: int = 5 * MINUTE,
    max_delay_sec: int = 3 * HOUR,
    terminal_radius_m: int = 100,
    limits: Thresholds = DEFAULTS,
) -> DataFrame:
    """Compute the arrival time (``reached_at``), delay and ``status`` of each scheduled trip.

    A trip is matched to the first arrival from `detect_terminal_arrivals` whose ``on_way_at`` falls
    between the scheduled departure and the bus's next scheduled departure for the same terminal.
    Trips with no match, or with a delay above ``max_delay_sec``, are ``UNSERVED``. Trips without a
    bus, a route, a departure before the arrival, or a terminal in the city are ``UNUSABLE``.
    Trips that differ only in ``trip_id`` are deduplicated.
    """
    is_valid = all_not_null(*TRIP_KEYS) & is_in_city(
        limits, lat="terminal_lat", lon="terminal_lon"
    )
    is_valid = null_as_false(
        is_valid & (col("scheduled_departure") < col("scheduled_arrival"))
    )
    dedup_keys = [name for name in trips.columns if name != "trip_id"]
    unique_trips = materialize(
        trips.groupBy(dedup_keys).agg(F.min("trip_id").alias("trip_id"))
    )
    departures = unique_trips.filter(is_valid).select(
        *_DESTINATION_KEYS,
        col("scheduled_departure").alias("on_way_at"),
        col("trip_id").alias("rec_id"),
        struct("scheduled_departure", "trip_id").alias("trip"),
    )
    track = filter_valid_event_time(positions.filter(is_in_city(limits)))
    arrivals = detect_terminal_arrivals(
        track, departures.select(_DESTINATION_KEYS).distinct(), terminal_radius_m
    )
    events = union_by_name(
        materialize(arrivals).withColumn("is_arrival", lit(True)), departures
    )
    first_arrivals = (
        Timelines(events, _DESTINATION_KEYS, ["on_way_at", "is_arrival", "rec_id"])
        .with_running(events, maxima=["trip"])
        .groupBy("trip.trip_id")
        .agg(F.min("reached_at").alias("reached_at"))
    )
    delay = seconds_between("scheduled_arrival", "reached_at")
    status = (
        when(~is_valid, "UNUSABLE")
        .when(delay.isNull(), "UNSERVED")
        .when(delay > tolerance_sec, "LATE")
        .when(delay < -tolerance_sec, "EARLY")
        .otherwise("ON_TIME")
    )
    return (
        unique_trips.join(first_arrivals, "trip_id", "left")
        .withColumn("reached_at", when(delay <= max_delay_sec, col("reached_at")))
        .select(
            *(
                "trip_id",
                "route_id",
                "bus_id",
                "terminal",
                "scheduled_arrival",
                "reached_at",
            ),
            delay.alias("delay_sec"),
            status.alias("status"),
        )
    )


def detect_terminal_arrivals(
    track: DataFrame, terminals: DataFrame, radius_m: int
) -> DataFrame:
    """Detect when a bus comes within ``radius_m`` of one of its terminals from 3x that distance.

    ``on_way_at`` is the last time it was seen at least that far away. This hysteresis prevents
    gaps in the track and movement around the terminal from counting as arrivals.
    """
    distance = haversine_m("lat", "lon", "terminal_lat", "terminal_lon")
    geofence_states = materialize(
        join_lookup(track, terminals, TRIP_KEYS)
        .filter((distance <= radius_m) | (distance >= 3 * radius_m))
        .select(
            *_DESTINATION_KEYS,
            "reading_time",
            "rec_id",
            (distance <= radius_m).alias("is_there"),
        )
    )
    return (
        Timelines(geofence_states, _DESTINATION_KEYS, ["reading_time", "rec_id"])
        .with_previous(geofence_states, "is_there")
        .filter(col("is_there") & ~col("previous.is_there"))
        .select(
            *(*_DESTINATION_KEYS, "rec_id"),
            col("previous.reading_time").alias("on_way_at"),
            col("reading_time").alias("reached_at"),
        )
    )


def schedule_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-trip schedule adherence from the stored positions and add the route name."""
    positions, trips, schedule_entries = (
        read_table(spark, data_dir, name)
        for name in ("bus_gps", "trip_schedule", "route_schedule")
    )
    route_names = get_current_schedule(schedule_entries).select(
        "route_id", "route_name"
    )
    adherence = compute_adherence(positions, trips)
    return join_lookup(adherence, route_names, ["route_id"], "left").select(
        *adherence.columns, "route_name"
    )
