"""Boundary tests for the incident detection and validation rules."""

import random

import pytest
from pyspark.sql import SparkSession

from civicflow.operators import incidents, validation
from civicflow.operators.proximity import (
    MAX_PAIRWISE_FLEET_SIZE,
    filter_located_positions,
    build_route_timelines,
    with_close_buses,
)
from civicflow.sources.feeds import AIR, BUS, SIGNALS
from tests.compare import rows
from tests.records import make_signal_cycle, make_dataframe, position, raw

DEGREES_PER_METRE = 1 / 111_194.9266


def north(metres: float) -> float:
    return 18.5 + metres * DEGREES_PER_METRE


def test_gridlock_requires_three_consecutive_long_waits(spark: SparkSession):
    wait_times = (200, 181, 190, 180, 200, 200, None, 200, 200, 200, 250)
    cycles = [
        make_signal_cycle(n * n * 3600, rec_id=n, avg_wait_sec=wait)
        for n, wait in enumerate(wait_times)
    ]
    null_key_cycles = [
        make_signal_cycle(n, rec_id=100 + n, junction_id=None, avg_wait_sec=999)
        for n in range(3)
    ]
    runs_df = incidents.jam_runs(
        make_dataframe(spark, SIGNALS.name, cycles + null_key_cycles)
    )
    actual = incidents.detect_gridlock_incidents(runs_df).orderBy("rec_id").collect()
    assert [(row.rec_id, row.cycles) for row in actual] == [(2, 3), (9, 3), (10, 4)]
    assert (
        actual[-1].details
        == "Gridlock detected: Wait time > 180s for 4 consecutive cycles"
    )


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize(
    "paired_fleet", [MAX_PAIRWISE_FLEET_SIZE, 0], ids=["in pairs", "by cell"]
)
def test_proximity_requires_fresh_latest_position_within_200_metres(
    spark: SparkSession, paired_fleet: int
):
    # Each route is one test case: a list of (seconds, bus_id, metres north). Bus X reports last.
    reports_by_route = {
        "fresh": [(0, "A", 0), (119.999999, "X", 0)],
        "stale": [(0, "A", 0), (120, "X", 0)],
        "near": [(0, "A", 0), (0, "X", 199.99)],
        "far": [(0, "A", 0), (0, "X", 200.01)],
        "moved on": [(0, "A", 0), (1, "A", 500), (2, "X", 0)],
        "alone": [(0, "X", 0), (1, "X", 0)],
        "first seen": [(-9999, "B", 900), (0, "A", 1), (1, "B", 150), (2, "X", 0)],
        "flooded": [(0, "A", 0), *[(1, "B", 900)] * 40, (2, "X", 0)],
    }
    records = [
        position(seconds, route_id=route_id, bus_id=bus_id, lat=north(metres))
        for route_id, reports in reports_by_route.items()
        for seconds, bus_id, metres in reports
    ]
    positions_df = filter_located_positions(make_dataframe(spark, BUS.name, records))
    proximity_df = with_close_buses(
        positions_df, build_route_timelines(positions_df), paired_fleet=paired_fleet
    )
    assert proximity_df.count() == len(records)
    close_df = proximity_df.filter("bus_id = 'X' AND close_buses > 0")
    assert rows(close_df.select("route_id", "other_bus_id", "close_buses")) == [
        ("first seen", "B", 2),
        ("flooded", "A", 1),
        ("fresh", "A", 1),
        ("near", "A", 1),
    ]


def test_grid_cell_proximity_matches_pairwise_for_dense_fleet(spark: SparkSession):
    rng = random.Random(3)
    records = [
        position(
            rng.randrange(400),
            bus_id=f"B{rng.randrange(300)}",
            lat=north(rng.gauss(0, stddev_m)),
            lon=73.5 + rng.gauss(0, stddev_m) * DEGREES_PER_METRE + lon_wraps * 360,
        )
        for stddev_m, lon_wraps in rng.choices(
            [(0, 0), (30, 0), (300, 0), (300, 1)], k=2000
        )
    ]
    positions_df = filter_located_positions(make_dataframe(spark, BUS.name, records))
    timelines = build_route_timelines(positions_df)
    by_cell_df = with_close_buses(positions_df, timelines, paired_fleet=0)
    assert rows(by_cell_df) == rows(with_close_buses(positions_df, timelines))


def test_bunching_requires_five_minutes_and_resets_on_isolated_bus(spark: SparkSession):
    offsets_sec = (-10, 0, 100, 200, 299.999999, 300, 310, 400, 500, 600, 699, 700)
    bunched_positions = [
        position(t, rec_id=n, bus_id="AB"[n % 2]) for n, t in enumerate(offsets_sec)
    ]
    isolated_position = position(320, rec_id=99, bus_id="C", lat=north(5000))
    runs_df = incidents.compute_bunching_runs(
        filter_located_positions(
            make_dataframe(spark, BUS.name, [*bunched_positions, isolated_position])
        )
    )
    actual = incidents.detect_bunching_incidents(runs_df).orderBy("rec_id").collect()
    assert [offsets_sec[row.rec_id] for row in actual] == [300, 310, 700]
    assert actual[0].details == "Buses B and A bunched under 200m for > 5 min."
    assert (actual[0].entity_id, actual[0].zone) == ("R1", "TRANSIT_NET")


def test_validation_reports_first_failing_rule(spark: SparkSession):
    # Synthetic payloads, both valid and corrupt.
    expected_errors = {
        (AIR.name, b'{"aqi": 0, "pm25": 0}'): None,
        (AIR.name, b' {"aqi": 500.0, "pm25": 1}\n'): None,
        (AIR.name, b'{"aqi": 500.5, "pm25": 1}'): validation.AQI_OUT_OF_RANGE,
        (AIR.name, b'{"aqi": -1, "pm25": 1}'): validation.AQI_OUT_OF_RANGE,
        (AIR.name, b'{"aqi": 900}'): validation.NULL_METRIC,
        (AIR.name, b'{"aqi": "50", "pm25": 1}'): validation.NULL_METRIC,
        (AIR.name, b'{"aqi": 50, "pm25": 1} ok'): validation.INVALID_JSON,
        (AIR.name, None): validation.INVALID_JSON,
        (BUS.name, b'{"lat": 18, "lon": 74}'): None,
        (BUS.name, b'{"lat": 19.000001, "lon": 73}'): validation.IMPOSSIBLE_GEO,
        (BUS.name, b'{"at": {"lat": 18, "lon": 74}}'): validation.IMPOSSIBLE_GEO,
        (BUS.name, b'{"lat": 18, "lon": 74, "id": "\xe9"}'): validation.INVALID_JSON,
    }
    messages_df = make_dataframe(
        spark,
        "feed_messages",
        [*(raw(*message) for message in expected_errors), raw(SIGNALS.name, b"?")],
    )
    actual = validation.validate_messages(messages_df).collect()
    assert {
        (row.topic, row.payload): row.error_reason for row in actual
    } == expected_errors
