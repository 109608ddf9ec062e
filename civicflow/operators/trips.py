"""Sessionize bus positions into trips by bus and route, splitting on an inactivity gap."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, session_window

from civicflow.functions.columns import all_not_null
from civicflow.functions.times import MINUTE, seconds_between
from civicflow.operators.sequences import Timelines
from civicflow.operators.tracks import TRACK_ORDER

TRIP_SESSION_GAP = 10 * MINUTE
TRIP_KEYS = ("bus_id", "route_id")

TRIP_SCHEMA = (
    "bus_id string, route_id string, started_at timestamp, ended_at timestamp, positions bigint, "
    "avg_speed_kmh double, peak_occupancy_pct int"
)


def summarize_trips(positions_df: DataFrame) -> DataFrame:
    """Aggregate a stream of positions with a ``reading_time`` into one row per trip."""
    return (
        positions_df.filter(all_not_null(*TRIP_KEYS))
        .groupBy(
            *TRIP_KEYS, session_window("reading_time", f"{TRIP_SESSION_GAP} seconds")
        )
        .agg(
            F.min("reading_time").alias("started_at"),
            F.max("reading_time").alias("ended_at"),
            count("*").alias("positions"),
            avg("speed_kmh").alias("avg_speed_kmh"),
            F.max("occupancy_pct").alias("peak_occupancy_pct"),
        )
        .drop("session_window")
    )


def with_trip_start(positions_df: DataFrame, *columns: str) -> DataFrame:
    """Add ``departure``, the time and ``columns`` of the trip's first position. Batch only."""

    def is_same_trip(previous: Column, current: Column) -> Column:
        return (
            seconds_between(previous["reading_time"], current["reading_time"])
            <= TRIP_SESSION_GAP
        )

    tracks_df = positions_df.filter(all_not_null(*TRIP_KEYS))
    runs_df = Timelines(tracks_df, TRIP_KEYS, TRACK_ORDER).with_runs(
        tracks_df, columns, is_same_trip
    )
    return runs_df.withColumnRenamed("run_first", "departure").drop(
        "run_place", "is_latest"
    )
