"""Tests for the timestamp, distance and grid cell functions."""

import math
import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import unix_micros

from civicflow.functions import geo, times
from civicflow.thresholds import DEFAULTS

VALID_TIMESTAMPS = {
    "2025-10-01T12:30:45": datetime(2025, 10, 1, 12, 30, 45, tzinfo=UTC),
    "2025-10-05T02:30:00": datetime(2025, 10, 5, 2, 30, tzinfo=UTC),
    "2024-02-29T00:00:00.5Z": datetime(2024, 2, 29, 0, 0, 0, 500_000, tzinfo=UTC),
    "2025-10-01T00:00:00.000001+05:30": datetime(2025, 9, 30, 18, 30, 0, 1, tzinfo=UTC),
    "1969-12-31T15:59:59-08:00": datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
    "2025-10-01T00:00:00-00:45": datetime(2025, 10, 1, 0, 45, tzinfo=UTC),
    "2025-10-01T23:59:00+23:59": datetime(2025, 10, 1, tzinfo=UTC),
}
INVALID_TIMESTAMPS = (
    *(
        None,
        "",
        "2025",
        "10:30",
        "2025-10-01",
        "2025-10-01 12:30:45",
        " 2025-10-01T12:30:45",
    ),
    *("2025-02-29T00:00:00", "2025-10-01T24:00:00", "2025-10-01T12:30:45.1234567"),
    *("2025-10-01T12:30:45z", "2025-10-01T12:30:45+05", "２０２５-10-01T12:30:45"),
    *("2025-10-01T12:30:45+24:00", "2025-10-01T12:30:45+05:60"),
)


def test_parses_only_complete_iso_timestamps(spark: SparkSession):
    input_df = spark.createDataFrame(
        [(text,) for text in (*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS)], "t string"
    )
    parsed_df = input_df.select("t", unix_micros(times.parse_event_time("t")))
    epoch = datetime.fromtimestamp(0, UTC)
    microsecond = timedelta(microseconds=1)
    expected = {
        text: (timestamp - epoch) // microsecond
        for text, timestamp in VALID_TIMESTAMPS.items()
    }
    assert dict(parsed_df.collect()) == expected | dict.fromkeys(INVALID_TIMESTAMPS)


def test_date_hour_and_format_use_utc_including_pre_epoch(spark: SparkSession):
    timestamps_df = spark.createDataFrame(
        [(timestamp,) for timestamp in VALID_TIMESTAMPS.values()], "t timestamp"
    )
    actual_df = timestamps_df.select(
        times.utc_date("t"), times.hour_of_day("t"), times.format_utc("t")
    )
    assert actual_df.collect() == [
        (t.date(), t.hour, f"{t:%F %T}") for t in VALID_TIMESTAMPS.values()
    ]


def test_haversine_matches_known_distances(spark: SparkSession):
    half_circumference_m = math.pi * geo.EARTH_RADIUS_M
    expected = {
        (18.5, 73.5, 18.5, 73.5): 0.0,
        (18.0, 73.5, 19.0, 73.5): half_circumference_m / 180,
        (0.0, 179.5, 0.0, -179.5): half_circumference_m / 180,
        (18.5, 73.5, -18.5, -106.5): half_circumference_m,
        (None, 73.5, 18.5, 73.5): None,
    }
    pairs_df = spark.createDataFrame(
        list(expected), "a double, b double, c double, d double"
    )
    actual = [
        row[0] for row in pairs_df.select(geo.haversine_m(*pairs_df.columns)).collect()
    ]
    assert actual == pytest.approx(list(expected.values()))


def test_tangent_plane_distance_never_exceeds_haversine(spark: SparkSession):
    rng = random.Random(5)
    starts = [(rng.uniform(-400, 400), rng.uniform(-400, 400)) for _ in range(500)]
    ends = [
        (lat + rng.gauss(0, 0.002), lon + rng.gauss(0, 0.002)) for lat, lon in starts
    ]
    pairs = [
        (*origin, *destination)
        for a, b in zip(starts, ends)
        for origin, destination in ((a, b), (b, a))
    ]
    pairs_df = spark.createDataFrame(
        pairs, "lat double, lon double, lat_2 double, lon_2 double"
    )
    projected_cols = geo.project_to_tangent_plane(DEFAULTS.city_centre).values()
    actual = pairs_df.select(
        geo.haversine_m(*pairs_df.columns), *projected_cols
    ).collect()
    for (distance_m, *projected_start), (_, *projected_end) in zip(
        actual[::2], actual[1::2]
    ):
        assert math.dist(projected_start, projected_end) <= distance_m + 1e-3


def test_grid_cells_use_decimal_half_even_rounding(spark: SparkSession):
    expected = {
        (18.505, 73.455): ("ZONE-18.5-73.46", 1850, 7346),
        (18.515, 73.4651): ("ZONE-18.52-73.47", 1852, 7347),
        (18.999, 74.0): ("ZONE-19.0-74.0", 1900, 7400),
        (-0.004, -0.125): ("ZONE-0.0--0.12", 0, -12),
        (2e7, None): (None, 2 * 10**9, None),
    }
    coords_df = spark.createDataFrame(list(expected), "lat double, lon double")
    actual_df = coords_df.select(geo.cell_name("lat", "lon"), *geo.grid_cell().values())
    assert actual_df.collect() == list(expected.values())
