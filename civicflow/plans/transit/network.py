"""Bus stops and cell-to-cell travel times inferred from GPS positions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, greatest, lit, min_by, when

from civicflow.functions.columns import all_not_null
from civicflow.functions.geo import grid_cell
from civicflow.functions.times import seconds_between
from civicflow.operators.graphs import (
    encode_grid_node,
    least_costs,
    with_connected_components,
)
from civicflow.operators.sequences import Timelines
from civicflow.operators.tracks import (
    CELL_AXES,
    TRACK_ORDER,
    map_to_city_grid,
    is_same_cell,
)
from civicflow.operators.validation import is_in_city
from civicflow.sources.scratch import materialize
from civicflow.sources.tables import read_table
from civicflow.thresholds import DEFAULTS, Thresholds

# Stop detection uses grid cells of 0.0001 degrees, about 11 metres.
_STOP_DECIMALS = 4
_STOP_CELL_AXES = {
    "cell_lat": 90 * 10**_STOP_DECIMALS,
    "cell_lon": 180 * 10**_STOP_DECIMALS,
}


def infer_stops(
    positions: DataFrame, min_positions: int = 5, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Infer each route's stops by clustering adjacent cells where its buses are often stationary."""
    stationary = positions.filter(
        all_not_null("route_id") & (col("speed_kmh") == 0) & is_in_city(limits)
    )
    dense_cells = (
        stationary.withColumns(grid_cell(_STOP_DECIMALS))
        .groupBy("route_id", *_STOP_CELL_AXES)
        .agg(
            count("*").alias("positions"),
            F.sum("lat").alias("lat"),
            F.sum("lon").alias("lon"),
        )
        .filter(col("positions") >= min_positions)
    )
    return (
        with_connected_components(dense_cells, ["route_id"], _STOP_CELL_AXES)
        .groupBy("route_id", "group")
        .agg(
            *(min_by(axis, "node").alias(axis) for axis in _STOP_CELL_AXES),
            count("*").alias("cells"),
            F.sum("positions").alias("positions"),
            (F.sum("lat") / F.sum("positions")).alias("centre_lat"),
            (F.sum("lon") / F.sum("positions")).alias("centre_lon"),
        )
        .drop("group")
    )


def bus_stop_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer stops and terminals from the stored positions."""
    return infer_stops(read_table(spark, data_dir, "bus_gps"))


def compute_travel_times(
    positions: DataFrame, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Compute the shortest bus travel time from the busiest grid cell to every reachable cell.

    Positions are aggregated into edges weighted by the mean time between neighbouring cells, so
    the shortest-path search sees at most eight edges per cell regardless of data volume.
    """
    edges = materialize(_links(positions, limits))
    cells = edges.groupBy("node", *CELL_AXES).agg(F.sum("positions").alias("positions"))
    busiest_cell = cells.orderBy(desc("positions"), "node").limit(1)
    origin = busiest_cell.select("node", lit(0.0).alias("cost"))
    path_costs = least_costs(edges.filter(all_not_null("source")), origin)
    return path_costs.join(cells, "node").select(
        *CELL_AXES, col("cost").alias("travel_sec")
    )


def cell_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute travel times from the stored positions."""
    return compute_travel_times(read_table(spark, data_dir, "bus_gps"))


def _links(positions: DataFrame, limits: Thresholds) -> DataFrame:
    """Build graph edges by counting positions per cell and neighbouring ``source`` cell, if any.

    ``cost`` is the mean time between entering the source cell and entering the target cell.
    """

    def is_same_visit(previous: Column, current: Column) -> Column:
        gap = seconds_between(previous["reading_time"], current["reading_time"])
        return is_same_cell(previous, current) & (gap < limits.position_fresh_sec)

    track = map_to_city_grid(positions.filter(all_not_null("bus_id")), limits).select(
        "bus_id", *TRACK_ORDER, *CELL_AXES, encode_grid_node(CELL_AXES).alias("node")
    )
    timelines = Timelines(track, ["bus_id"], TRACK_ORDER)
    max_gap_sec = limits.position_fresh_sec
    visits = timelines.with_runs(
        timelines.sliced(track), list(CELL_AXES), is_same_visit
    )
    with_entry_time = visits.withColumn("entered_at", col("run_first.reading_time"))
    transitions = timelines.with_previous(
        with_entry_time, "node", *CELL_AXES, "entered_at"
    )
    cells_moved = greatest(
        *(F.abs(col(axis) - col("previous")[axis]) for axis in CELL_AXES)
    )
    source = when(
        (cells_moved == 1) & (col("gap_sec") < max_gap_sec), col("previous.node")
    )
    return transitions.groupBy(source.alias("source"), "node", *CELL_AXES).agg(
        avg(seconds_between("previous.entered_at", "entered_at")).alias("cost"),
        count("*").alias("positions"),
    )
