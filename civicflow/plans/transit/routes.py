"""Reports that join stored positions with the route schedule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct

from civicflow.functions.columns import named
from civicflow.functions.times import hour_of_day, filter_valid_event_time
from civicflow.operators.rules import is_idle
from civicflow.operators.schedule import (
    get_current_schedule,
    with_schedule,
    with_schedule_as_of,
)
from civicflow.sources.tables import read_table


def route_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the stored positions with the current schedule, dropping unscheduled routes."""
    schedule = get_current_schedule(read_table(spark, data_dir, "route_schedule"))
    enriched = with_schedule(read_table(spark, data_dir, "bus_gps"), schedule)
    return enriched.filter("scheduled").drop("scheduled")


def route_enrich_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every stored position with the schedule as of its arrival time."""
    positions = read_table(spark, data_dir, "bus_gps")
    return with_schedule_as_of(
        positions.select("rec_id", "bus_id", "route_id", "arrived_at"),
        read_table(spark, data_dir, "route_schedule"),
        "arrived_at",
    ).drop("arrived_at")


def find_unscheduled_routes(
    positions: DataFrame, schedule_entries: DataFrame
) -> DataFrame:
    """Return the routes reported by buses that have never appeared in the schedule."""
    return (
        positions.groupBy("route_id")
        .agg(
            count("*").alias("positions"),
            count_distinct("bus_id").alias("buses"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
        .join(schedule_entries.select("route_id").distinct(), "route_id", "anti")
    )


def route_unmapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unscheduled routes with the number of stored positions that cannot be enriched."""
    return find_unscheduled_routes(
        read_table(spark, data_dir, "bus_gps"),
        read_table(spark, data_dir, "route_schedule"),
    )


def compute_crowding(
    positions: DataFrame, schedule_entries: DataFrame, crowded_pct: int = 80
) -> DataFrame:
    """Compute occupancy and idle metrics per scheduled route and hour of day."""
    aggregations = {
        "positions": count("*"),
        "avg_occupancy_pct": avg("occupancy_pct"),
        "crowded_share": avg((col("occupancy_pct") >= crowded_pct).cast("int")),
        "idle_share": avg(is_idle().cast("int")),
    }
    return (
        filter_valid_event_time(positions)
        .groupBy("route_id", hour_of_day("reading_time").alias("hour_of_day"))
        .agg(*named(aggregations))
        .join(get_current_schedule(schedule_entries), "route_id")
        .select("route_id", "hour_of_day", "route_name", *aggregations)
    )


def route_crowding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute route crowding from the stored positions."""
    return compute_crowding(
        read_table(spark, data_dir, "bus_gps"),
        read_table(spark, data_dir, "route_schedule"),
    )
