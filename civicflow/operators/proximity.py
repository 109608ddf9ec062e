"""Find the close buses on the same route for each reported bus position."""

from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lag,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from civicflow.functions.columns import null_as_false, all_not_null
from civicflow.functions.geo import haversine_m
from civicflow.functions.times import MICROS_PER_SECOND, seconds_between
from civicflow.operators.close_counts import SHORT_RANGE, count_close
from civicflow.operators.sequences import Timelines, get_sampled_order_columns
from civicflow.sources.feeds import ARRIVAL_ORDER
from civicflow.sources.scratch import Materialize, materialize
from civicflow.thresholds import DEFAULTS, Thresholds

FLEET_SCHEMA = (
    "route_id string, bus_id string, first_seen decimal(38,0), "
    "arrived_at timestamp, rec_id bigint, lat double, lon double"
)

_BUS_KEYS = ("route_id", "bus_id")

_PROXIMITY_RESULT_SCHEMA = "close_buses bigint, other_bus_id string, _lat double, _lon double, _after_lone boolean"

# Up to this many buses per route are compared pairwise; larger fleets are counted by spatial cell.
MAX_PAIRWISE_FLEET_SIZE = 1000


def filter_located_positions(positions: DataFrame) -> DataFrame:
    """Keep positions with a bus, route and coordinates, selecting the columns the search needs."""
    return positions.filter(all_not_null(*_BUS_KEYS, "lat", "lon")).select(
        "rec_id", *_BUS_KEYS, "lat", "lon", "event_time", "arrived_at"
    )


def build_route_timelines(
    positions: DataFrame, summary: DataFrame | None = None
) -> Timelines:
    """Build a timeline of each route's positions in arrival order.

    Pass ``summary``, a materialized aggregate of `group_by_route`, to avoid a sampling scan.
    """
    return Timelines(
        positions, ["route_id"], ARRIVAL_ORDER, bounded=True, summary=summary
    )


def group_by_route(positions: DataFrame, *columns: str) -> GroupedData:
    """Group by route and ``columns``, keeping rows sampled by `build_route_timelines` separate."""
    sample_cols = get_sampled_order_columns(positions, ["route_id"], ARRIVAL_ORDER)
    return positions.groupBy("route_id", *columns, *sample_cols)


def compute_first_seen(
    positions: DataFrame, fleet: DataFrame | None = None
) -> DataFrame:
    """Return the earliest arrival in each of a bus's `group_by_route` groups as ``first_seen``."""
    grouped = group_by_route(_union_fleet_state(positions, fleet), "bus_id")
    return grouped.agg(F.min("first_seen").alias("first_seen"))


def update_fleet_state(
    positions: DataFrame, fleet: DataFrame | None = None, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Return ``first_seen`` and the latest position (null if stale) for each route and bus.

    ``positions`` comes from `filter_located_positions`.
    """
    latest = F.max(struct(*ARRIVAL_ORDER, "lat", "lon"))
    age_sec = seconds_between(
        "latest.arrived_at", positions.agg(F.max("arrived_at")).scalar()
    )
    return (
        _union_fleet_state(positions, fleet)
        .groupBy(*_BUS_KEYS)
        .agg(F.min("first_seen").alias("first_seen"), latest.alias("latest"))
        .withColumn(
            "latest",
            when(~null_as_false(age_sec >= limits.position_fresh_sec), col("latest")),
        )
        .select(*_BUS_KEYS, "first_seen", "latest.*")
    )


def with_close_buses(
    positions: DataFrame,
    timelines: Timelines,
    limits: Thresholds = DEFAULTS,
    paired_fleet: int = MAX_PAIRWISE_FLEET_SIZE,
) -> DataFrame:
    """Compare each position with the latest earlier position of every other bus on its route.

    Another bus is close if that position is still fresh and within the bunching distance. Adds
    the count ``close_buses``, plus ``other_bus_id`` and ``distance_m`` for the close bus seen
    first on the route. ``positions`` comes from `filter_located_positions` and ``timelines`` from
    `build_route_timelines`.

    Positions are compared within their slice of the route's timeline, in the task that sorts it,
    so neither pairs nor cells are materialized or shuffled. If any route has more than
    ``paired_fleet`` buses, dense clusters are counted by spatial cell, with identical results.
    """
    df = _union_fleet_state(positions, None)
    bus_numbers = materialize(_assign_bus_numbers(df))
    max_fleet_size = (
        bus_numbers.groupBy("route_id").count().agg(F.max("count")).first()[0] or 0
    )
    pairwise_limit = paired_fleet if max_fleet_size <= paired_fleet else SHORT_RANGE
    distance = haversine_m("lat", "lon", "_lat", "_lon").alias("distance_m")
    return _compute_proximity(
        df, bus_numbers, timelines, limits, pairwise_limit
    ).select(*positions.columns, "other_bus_id", distance, "close_buses")


def with_first_close_bus(
    positions: DataFrame,
    timelines: Timelines,
    limits: Thresholds = DEFAULTS,
    fleet: DataFrame | None = None,
    materialize_fn: Materialize = materialize,
    first_seen: DataFrame | None = None,
) -> DataFrame:
    """Add ``other_bus_id``, as defined in `with_close_buses`, and ``after_lone``.

    ``after_lone`` is true only if the route's previous position had no close bus. It is false
    whenever the search cannot determine this, such as at the start of a slice.

    ``fleet`` is the output of `update_fleet_state` for the preceding positions. Pass
    ``first_seen``, the materialized `compute_first_seen` of both inputs, to avoid a scan.
    """
    df = _union_fleet_state(positions, fleet)
    bus_numbers = materialize_fn(
        _assign_bus_numbers(df if first_seen is None else first_seen)
    )
    prev_unmatched = (col("_after_lone") & col("_after_own")).alias("after_lone")
    proximity_df = _compute_proximity(df, bus_numbers, timelines, limits, SHORT_RANGE)
    return proximity_df.select(*positions.columns, "other_bus_id", prev_unmatched)


def _compute_proximity(
    df: DataFrame,
    bus_numbers: DataFrame,
    timelines: Timelines,
    limits: Thresholds,
    pairwise_limit: int,
) -> DataFrame:
    """Run `count_close` on the output of `_union_fleet_state` and return only the new rows."""
    fresh_sec = limits.position_fresh_sec
    sliced_df = timelines.with_context(
        df.filter(all_not_null("lat")).drop("first_seen"), "bus_id", fresh_sec
    )
    numbered_df = sliced_df.join(bus_numbers, list(_BUS_KEYS), "left")
    sorted_df = _sort_slices_by_arrival(numbered_df, timelines, fresh_sec)
    search_fn = partial(
        count_close, metres=limits.bunching_distance_m, short_range=pairwise_limit
    )
    schema = StructType(
        [*sorted_df.schema, *StructType.fromDDL(_PROXIMITY_RESULT_SCHEMA)]
    )
    return sorted_df.mapInArrow(search_fn, schema).filter(_is_new_slice_row())


def _is_new_slice_row() -> Column:
    return col("_is_new") & ~col("is_context")


def _assign_bus_numbers(df: DataFrame) -> DataFrame:
    """Assign each route and bus pair a unique ``bus_no`` that increases with ``first_seen``."""
    return (
        df.groupBy(*_BUS_KEYS)
        .agg(F.min("first_seen").alias("first_seen"))
        .orderBy("first_seen", *_BUS_KEYS)
        .select(*_BUS_KEYS, monotonically_increasing_id().alias("bus_no"))
    )


def _union_fleet_state(positions: DataFrame, fleet: DataFrame | None) -> DataFrame:
    # Encode arrival order as one decimal: unlike a struct, it can be aggregated without sorting.
    micros = unix_micros("arrived_at").cast("decimal(18,0)")
    arrival_key = (micros * lit(Decimal(2**64)) + col("rec_id")).cast("decimal(38,0)")
    new_positions = positions.withColumns(
        {"first_seen": arrival_key, "_is_new": lit(True)}
    )
    if fleet is None:
        return new_positions
    return new_positions.unionByName(
        fleet.withColumn("_is_new", lit(False)), allowMissingColumns=True
    )


def _sort_slices_by_arrival(
    df: DataFrame, timelines: Timelines, fresh_sec: int
) -> DataFrame:
    """Sort each slice by arrival and add ``_fresh_for`` and ``_after_own``.

    ``_fresh_for`` is the number of later rows that arrive before the row goes stale.
    ``_after_own`` is true if the previous row is a new row of this slice, not carried-over context.
    """
    slice_window = Window.partitionBy(*timelines.partition)
    arrival_window = slice_window.orderBy("_micros", "rec_id")
    freshness_window = slice_window.orderBy("_micros").rangeBetween(
        Window.unboundedPreceding, fresh_sec * MICROS_PER_SECOND - 1
    )
    rows_until_stale = when(
        all_not_null("_micros"), count("*").over(freshness_window) - col("_place")
    )
    return (
        timelines.spread(df)
        .withColumn("_micros", unix_micros("arrived_at"))
        .withColumn("_place", row_number().over(arrival_window))
        .withColumn(
            "_after_own", lag(_is_new_slice_row(), 1, False).over(arrival_window)
        )
        .withColumn("_fresh_for", greatest(rows_until_stale, lit(0)))
        # This matches the output ordering of the windows, so Spark does not sort again.
        .sortWithinPartitions(*timelines.partition, "_micros", "rec_id")
        .drop("_micros", "_place")
    )
