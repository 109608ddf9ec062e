"""Bus tracks: positions ordered by event time and mapped to the city grid."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from civicflow.functions.columns import null_as_false, all_not_null
from civicflow.functions.geo import grid_cell
from civicflow.functions.times import filter_valid_event_time
from civicflow.operators.sequences import Timelines
from civicflow.operators.validation import is_in_city
from civicflow.thresholds import DEFAULTS, Thresholds

TRACK_ORDER = ("reading_time", "rec_id")

# Grid cell columns and their maximum absolute values, in hundredths of a degree.
CELL_AXES = {"cell_lat": 90 * 100, "cell_lon": 180 * 100}


def map_to_city_grid(
    positions_df: DataFrame, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Filter to positions inside the city with a valid event time, and add their grid cell."""
    return filter_valid_event_time(positions_df.filter(is_in_city(limits))).withColumns(
        grid_cell()
    )


def is_same_cell(left: Column, right: Column) -> Column:
    """Check whether two structs refer to the same grid cell."""
    return (left["cell_lat"] == right["cell_lat"]) & (
        left["cell_lon"] == right["cell_lon"]
    )


def detect_cell_entries(
    gridded_df: DataFrame, keys: Sequence[str], limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Return the `map_to_city_grid` rows where a track enters a cell or resumes after a gap."""
    tracks_df = gridded_df.filter(all_not_null(*keys))
    freshness_sec = limits.position_fresh_sec
    lagged_df = Timelines(tracks_df, keys, TRACK_ORDER).with_previous(
        tracks_df, *CELL_AXES
    )
    is_same_visit = is_same_cell(col("previous"), struct(*CELL_AXES)) & (
        col("gap_sec") < freshness_sec
    )
    return lagged_df.filter(~null_as_false(is_same_visit)).drop("previous", "gap_sec")
