"""Resolve the route schedule from its changelog and join it to bus positions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from civicflow.functions.columns import column_names, all_not_null
from civicflow.operators.rows import get_last_per_key, join_lookup, union_by_name
from civicflow.operators.sequences import Timelines

# A route's current entry is the last one in this sort order.
ENTRY_ORDER = ("loaded_at", "entry_id")
SCHEDULE_DETAIL_COLUMNS = ("route_name", "scheduled_arrival_time", "terminal")

ENRICHED_SCHEMA = (
    "bus_id string, route_id string, route_name string, lat double, lon double, speed_kmh int, "
    "scheduled_arrival_time string, terminal string, enriched_timestamp string"
)


def get_current_schedule(entries: DataFrame) -> DataFrame:
    """Return the latest entry for each route, without filling its nulls from older entries."""
    return get_last_per_key(
        entries.filter(all_not_null("route_id")), ["route_id"], ENTRY_ORDER
    )


def with_schedule(positions: DataFrame, schedule: DataFrame) -> DataFrame:
    """Enrich every position to `ENRICHED_SCHEMA`, adding ``scheduled``, true if its route matched.

    ``schedule`` has one row per route. It grows with the network, so no broadcast hint is applied.
    """
    schedule_lookup = schedule.select(
        "route_id", *SCHEDULE_DETAIL_COLUMNS, lit(True).alias("scheduled")
    )
    return (
        join_lookup(positions, schedule_lookup, ["route_id"], "left")
        .withColumnRenamed("event_time", "enriched_timestamp")
        .select(
            "rec_id",
            *column_names(ENRICHED_SCHEMA),
            all_not_null("scheduled").alias("scheduled"),
        )
    )


def with_schedule_as_of(df: DataFrame, entries: DataFrame, time_col: str) -> DataFrame:
    """As-of join the ``entry_id`` and details of the route's entry in effect at ``time_col``.

    Entries and rows are unioned into one timeline per route, so the cost scales with the sum of a
    route's revisions and rows rather than their product. Each row needs a unique ``rec_id``.
    """
    revisions = entries.filter(all_not_null("route_id")).select(
        "route_id",
        col("loaded_at").alias(time_col),
        col("entry_id").alias("rec_id"),
        struct(*ENTRY_ORDER, *SCHEDULE_DETAIL_COLUMNS).alias("_in_force"),
    )
    # An entry takes effect at its own timestamp, so it sorts before rows with that timestamp.
    combined = union_by_name(df.withColumn("_is_row", lit(True)), revisions)
    return (
        Timelines(combined, ["route_id"], [time_col, "_is_row", "rec_id"])
        .with_running(combined, maxima=["_in_force"])
        .filter("_is_row")
        .select(
            *df.columns,
            *(f"_in_force.{name}" for name in ("entry_id", *SCHEDULE_DETAIL_COLUMNS)),
        )
    )
