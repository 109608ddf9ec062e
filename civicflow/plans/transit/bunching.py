"""Bus bunching reports: close pairs, episodes, convoys and headways."""

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    greatest,
    hypot,
    inline,
    lit,
    struct,
    timestamp_seconds,
)

from civicflow.functions.columns import all_not_null
from civicflow.functions.geo import (
    EARTH_RADIUS_M,
    haversine_m,
    project_to_tangent_plane,
)
from civicflow.functions.times import (
    HOUR,
    MINUTE,
    period_index,
    filter_valid_event_time,
)
from civicflow.operators.graphs import (
    encode_grid_node,
    get_grid_offset,
    with_connected_group,
)
from civicflow.operators.incidents import (
    detect_bunching_incidents,
    compute_bunching_runs,
    is_bunched,
)
from civicflow.operators.proximity import (
    filter_located_positions,
    build_route_timelines,
    with_close_buses,
)
from civicflow.operators.rows import get_last_per_key
from civicflow.operators.sequences import Timelines
from civicflow.operators.tracks import (
    CELL_AXES,
    TRACK_ORDER,
    detect_cell_entries,
    map_to_city_grid,
)
from civicflow.operators.validation import is_in_city
from civicflow.sources.scratch import materialize
from civicflow.sources.tables import read_table
from civicflow.thresholds import DEFAULTS, Thresholds

_ROUTE_MINUTE_KEYS = ["route_id", "minute"]

# Convoy cell size as a fraction of the bunching distance; keeps the diagonal just under it.
_CELL_SIZE_RATIO = 0.7


def bus_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored positions that have another bus on the same route nearby."""
    positions = filter_located_positions(read_table(spark, data_dir, "bus_gps")).drop(
        "event_time"
    )
    return (
        with_close_buses(positions, build_route_timelines(positions))
        .filter(col("close_buses") > 0)
        .select(
            "rec_id", "route_id", "bus_id", "other_bus_id", "distance_m", "close_buses"
        )
    )


def bus_bunching_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill bunching incidents from the stored positions."""
    runs = compute_bunching_runs(
        filter_located_positions(read_table(spark, data_dir, "bus_gps")),
        close_only=True,
    )
    return detect_bunching_incidents(runs)


def detect_bunching_episodes(
    positions: DataFrame, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Return one row per route bunching episode that lasted long enough to raise an incident."""
    return (
        compute_bunching_runs(filter_located_positions(positions), limits)
        .filter(all_not_null("close_since"))
        .groupBy(col("run_first.rec_id").alias("first_rec_id"), "route_id")
        .agg(
            F.min("arrived_at").alias("started_at"),
            F.max("arrived_at").alias("ended_at"),
            count("*").alias("positions"),
            count_distinct("bus_id").alias("buses"),
            count_if(is_bunched(limits)).alias("incidents"),
        )
        .filter(col("incidents") > 0)
    )


def bunching_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bunching episodes in the stored positions."""
    return detect_bunching_episodes(read_table(spark, data_dir, "bus_gps"))


def detect_convoys(positions: DataFrame, limits: Thresholds = DEFAULTS) -> DataFrame:
    """Find connected components of nearby buses for each route and minute.

    Buses in the same grid cell are always within the bunching distance, so edges are only built
    between cells, using a semi join that stops at the first nearby bus.
    """
    valid_positions = filter_valid_event_time(
        positions.filter(all_not_null("bus_id", "route_id") & is_in_city(limits))
    )
    bucketed = valid_positions.withColumn(
        "minute", period_index("reading_time", MINUTE)
    )
    bus_keys = [*_ROUTE_MINUTE_KEYS, "bus_id"]
    cell_size_m = _CELL_SIZE_RATIO * limits.bunching_distance_m
    axes = dict.fromkeys(("x", "y"), int(EARTH_RADIUS_M / cell_size_m) + 1)
    latest_positions = materialize(
        get_last_per_key(
            bucketed.select(*bus_keys, *TRACK_ORDER, "lat", "lon"),
            bus_keys,
            TRACK_ORDER,
        )
        .withColumns(project_to_tangent_plane(limits.city_centre))
        .withColumns({axis: col(axis) / cell_size_m for axis in ("east", "north")})
        .withColumns({"x": floor("east"), "y": floor("north")})
        .select(
            *bus_keys,
            "lat",
            "lon",
            "east",
            "north",
            encode_grid_node(axes).alias("node"),
        )
    )
    cells = latest_positions.groupBy(*_ROUTE_MINUTE_KEYS, "node").agg(
        F.min("bus_id").alias("bus_id"), count("*").alias("buses")
    )
    return (
        with_connected_group(
            cells, _build_cell_edges(latest_positions, axes, limits), _ROUTE_MINUTE_KEYS
        )
        .withColumn("window_start", timestamp_seconds(col("minute") * MINUTE))
        .groupBy("route_id", "window_start", "group")
        .agg(F.min("bus_id").alias("platoon_id"), F.sum("buses").alias("buses"))
        .filter(col("buses") > 1)
        .drop("group")
    )


def bus_platoons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect convoys in the stored positions."""
    return detect_convoys(read_table(spark, data_dir, "bus_gps"))


def headways(
    positions: DataFrame, max_headway_sec: int = HOUR, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Summarize the seconds between consecutive buses of a route entering each grid cell.

    Gaps longer than ``max_headway_sec`` are ignored.
    """
    route_cell_keys = ["route_id", *CELL_AXES]
    gap = col("gap_sec")
    cell_entries = detect_cell_entries(
        map_to_city_grid(positions, limits), ["route_id", "bus_id"], limits
    )
    entries = materialize(cell_entries.select(*route_cell_keys, *TRACK_ORDER, "bus_id"))
    return (
        Timelines(entries, route_cell_keys, TRACK_ORDER)
        .with_previous(entries, "bus_id")
        .filter((col("previous.bus_id") != col("bus_id")) & (gap <= max_headway_sec))
        .groupBy(*route_cell_keys)
        .agg(
            count("*").alias("headways"),
            F.min(gap).alias("min_sec"),
            avg(gap).alias("mean_sec"),
            F.max(gap).alias("max_sec"),
        )
    )


def route_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headways from the stored positions to show where service on a route is irregular."""
    return headways(read_table(spark, data_dir, "bus_gps"))


def _build_cell_edges(
    positions: DataFrame, axes: dict[str, int], limits: Thresholds
) -> DataFrame:
    """Return ``(low, high)`` edges between cells with buses within bunching distance of each other."""
    neighbour_offsets = [
        struct(lit(dx).alias("dx"), lit(dy).alias("dy"), lit(offset).alias("offset"))
        for dx, dy in itertools.product(range(-2, 3), repeat=2)
        if (offset := get_grid_offset(axes, (dx, dy))) > 0
    ]

    def get_axis_distance(axis: str, offset_col: str) -> Column:
        distance_to_centre = F.abs(floor(axis) + col(offset_col) + 0.5 - col(axis))
        return greatest(distance_to_centre - 0.5, lit(0.0))

    points = positions.drop("bus_id").distinct()
    distance_to_cell = hypot(
        get_axis_distance("east", "dx"), get_axis_distance("north", "dy")
    )
    candidates = (
        points.select("*", inline(array(*neighbour_offsets)))
        .filter(distance_to_cell * _CELL_SIZE_RATIO < 1.001)
        .withColumns({"low": col("node"), "high": col("node") + col("offset")})
        .alias("bus")
    )
    join_conditions = [
        *(col(f"bus.{name}") == col(f"other.{name}") for name in _ROUTE_MINUTE_KEYS),
        col("high") == col("other.node"),
        haversine_m("bus.lat", "bus.lon", "other.lat", "other.lon")
        <= limits.bunching_distance_m,
    ]
    matched = candidates.join(points.alias("other"), join_conditions, "semi")
    return matched.select(*_ROUTE_MINUTE_KEYS, "low", "high").distinct()
