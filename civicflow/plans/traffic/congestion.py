"""Traffic congestion reports that use buses as probe vehicles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    min_by,
    percentile_approx,
    struct,
    timestamp_seconds,
    when,
    xxhash64,
)

from civicflow.functions.columns import named, all_not_null
from civicflow.functions.geo import cell_name
from civicflow.functions.times import (
    MINUTE,
    hour_of_day,
    period_index,
    filter_valid_event_time,
)
from civicflow.operators.graphs import with_connected_components
from civicflow.operators.spacing import throttle_arrivals
from civicflow.operators.tracks import CELL_AXES, map_to_city_grid
from civicflow.operators.windows import (
    build_green_extensions,
    get_speed_aggregations,
    with_map_cell,
)
from civicflow.sources.feeds import ARRIVAL_ORDER
from civicflow.sources.scratch import materialize
from civicflow.sources.tables import read_table
from civicflow.thresholds import DEFAULTS, Thresholds

# Upper bound on the minutes between the epoch and any parseable timestamp.
_MINUTE_BOUND = 2**32


def grid_congestion_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill green-phase extensions per grid cell and minute from the stored positions."""
    return build_green_extensions(
        filter_valid_event_time(read_table(spark, data_dir, "bus_gps"))
    )


def detect_floating_window_congestion(
    positions: DataFrame, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Detect congested cells using arrival-triggered (floating) windows.

    This models a controller without a timer: the city-wide window closes on the first position
    that arrives at least a minute after it opened, and the next window opens at the same time.
    """
    valid_positions = with_map_cell(positions)
    bucketed = valid_positions.withColumn("minute", period_index("arrived_at", MINUTE))
    arrival_key = struct(*ARRIVAL_ORDER)
    return (
        bucketed.join(_build_floating_windows(valid_positions), "minute")
        .filter((arrival_key > col("opener")) & (arrival_key <= col("closer")))
        .groupBy(
            col("opener.arrived_at").alias("opened_at"),
            col("closer.arrived_at").alias("closed_at"),
            "lat",
            "lon",
        )
        .agg(*named(get_speed_aggregations()))
        .filter(col("avg_speed") < limits.crawl_speed_kmh)
        .withColumn("zone_id", cell_name("lat", "lon"))
        .select("opened_at", "closed_at", "zone_id", *get_speed_aggregations())
    )


def grid_congestion_floating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run floating-window congestion detection on the stored positions."""
    return detect_floating_window_congestion(read_table(spark, data_dir, "bus_gps"))


def detect_jams(positions: DataFrame, limits: Thresholds = DEFAULTS) -> DataFrame:
    """Cluster congested cell-minutes that are adjacent in space and time into traffic jams.

    Each jam is identified by its first cell-minute.
    """
    congested = (
        map_to_city_grid(positions.filter(all_not_null("speed_kmh")), limits)
        .groupBy(period_index("reading_time", MINUTE).alias("minute"), *CELL_AXES)
        .agg(avg("speed_kmh").alias("avg_speed"))
        .filter(col("avg_speed") < limits.crawl_speed_kmh)
    )
    return (
        with_connected_components(congested, [], {"minute": _MINUTE_BOUND, **CELL_AXES})
        .groupBy("group")
        .agg(
            timestamp_seconds(F.min("minute") * MINUTE).alias("first_minute"),
            *(min_by(axis, "node").alias(axis) for axis in CELL_AXES),
            timestamp_seconds(F.max("minute") * MINUTE).alias("last_minute"),
            count("*").alias("cell_minutes"),
            count_distinct(*CELL_AXES).alias("cells"),
        )
        .drop("group")
    )


def congestion_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect traffic jams in the stored positions."""
    return detect_jams(read_table(spark, data_dir, "bus_gps"))


def build_speed_map(positions: DataFrame, limits: Thresholds = DEFAULTS) -> DataFrame:
    """Estimate median speed and distinct buses per grid cell and hour of day using sketches."""
    # HLL sketches ignore empty strings, so hash the IDs to count an empty ID as a bus too.
    bus_id_hash = when(all_not_null("bus_id"), xxhash64("bus_id"))
    return (
        map_to_city_grid(positions.filter(all_not_null("speed_kmh")), limits)
        .groupBy(*CELL_AXES, hour_of_day("reading_time").alias("hour_of_day"))
        .agg(
            count("*").alias("positions"),
            percentile_approx("speed_kmh", 0.5, 1000).alias("median_speed"),
            hll_sketch_estimate(hll_sketch_agg(bus_id_hash, 13)).alias("buses"),
        )
    )


def grid_speed_map_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the approximate city-wide speed map from the stored positions."""
    return build_speed_map(read_table(spark, data_dir, "bus_gps"))


def _build_floating_windows(positions: DataFrame) -> DataFrame:
    """Return the bounds ``(opener, closer]`` of each window, exploded by the ``minute`` join key.

    There is at most one window per minute of history, regardless of the number of positions.
    """
    boundaries = materialize(throttle_arrivals(positions, [], MINUTE))
    # The first position opens a window without closing one, so a null ID keeps it in that window.
    opener_id = when(all_not_null("kept_before"), col("rec_id")).alias("rec_id")
    window_starts = boundaries.select(
        col("arrived_at").alias("kept_before"),
        struct("arrived_at", opener_id).alias("opener"),
    )
    # Only the closing record can arrive more than a minute after the window opens.
    start_minute, end_minute = (
        period_index(name, MINUTE) for name in ("kept_before", "arrived_at")
    )
    return boundaries.join(window_starts, "kept_before").select(
        "opener",
        struct(*ARRIVAL_ORDER).alias("closer"),
        explode(
            array_distinct(array(start_minute, start_minute + 1, end_minute))
        ).alias("minute"),
    )
