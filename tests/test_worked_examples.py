"""Tests that run reports on small inputs and compare them with hand-calculated results."""

import re
from collections.abc import Callable
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from civicflow import catalog
from civicflow.functions.payloads import swap_field_names
from civicflow.models.ward_load import next_day_load
from civicflow.operators import graphs
from civicflow.operators.proximity import (
    update_fleet_state,
    filter_located_positions,
    build_route_timelines,
    with_first_close_bus,
)
from civicflow.session import default_settings
from civicflow.sources import scratch
from tests.compare import assert_results_equal, rows, run_reference_sql
from tests.records import (
    air,
    at,
    make_signal_cycle,
    entry,
    make_dataframe,
    make_meter_reading,
    make_planned_trip,
    position,
    write_tables,
)

SECONDS_PER_DAY = 86_400
ReportRunner = Callable[..., DataFrame]


@pytest.fixture
def report(spark: SparkSession, tmp_path: Path) -> ReportRunner:
    """Return a function that writes the given input tables and runs a named query on them."""
    return lambda name, **tables: catalog.discover_queries()[name](
        spark, write_tables(tmp_path, **tables)
    )


def naive_utc_at(seconds: float) -> datetime:
    return at(seconds).replace(tzinfo=None)


def test_gridlock_episodes(report: ReportRunner):
    j1_cycles = [
        make_signal_cycle(60 * n, avg_wait_sec=wait)
        for n, wait in enumerate([181, 300, 200, 180, 999])
    ]
    j2_cycles = [
        make_signal_cycle(seconds, junction_id="J2", avg_wait_sec=190)
        for seconds in (120, 500, 9000)
    ]
    result_df = report("gridlock_episodes", traffic_signals=j1_cycles + j2_cycles)
    assert set(rows(result_df)) == {
        (
            j1_cycles[0]["rec_id"],
            "J1",
            "Z1",
            naive_utc_at(0),
            naive_utc_at(120),
            3,
            300,
            1,
        ),
        (
            j2_cycles[0]["rec_id"],
            "J2",
            "Z1",
            naive_utc_at(120),
            naive_utc_at(9000),
            3,
            190,
            2,
        ),
    }


def test_bunching_episodes(report: ReportRunner):
    bunched_positions = [position(100 * n, bus_id=f"B{n % 2}") for n in range(6)]
    result_df = report(
        "bunching_episodes", bus_gps=[*bunched_positions, position(510, lat=18.6)]
    )
    assert rows(result_df) == [
        (
            bunched_positions[1]["rec_id"],
            "R1",
            naive_utc_at(100),
            naive_utc_at(500),
            5,
            2,
            2,
        )
    ]


def test_advisory_episodes(report: ReportRunner):
    readings = [
        air(0, aqi=160),
        air(300, aqi=260),
        air(1500, aqi=151),
        air(9000, aqi=150),
    ]
    assert set(rows(report("advisory_episodes", air_quality=readings))) == {
        ("Z1", naive_utc_at(-300), naive_utc_at(900), 3, 2, 260.0),
        ("Z1", naive_utc_at(1200), naive_utc_at(2100), 2, 0, 151.0),
    }


def test_ward_peak_demand(report: ReportRunner):
    readings = [
        make_meter_reading(0, kwh_reading=3.0),
        make_meter_reading(900, kwh_reading=3.0),
    ]
    readings += [
        make_meter_reading(1800 + n, ward_id=None, kwh_reading=2.0) for n in range(2)
    ]
    assert rows(report("ward_peak_demand", smart_meters=readings)) == [
        (
            "W1",
            date(2025, 10, 1),
            naive_utc_at(0),
            3.0,
            6 / (96 * 3),
            naive_utc_at(1800),
            0.0,
        ),
        (
            None,
            date(2025, 10, 1),
            naive_utc_at(1800),
            4.0,
            4 / (96 * 4),
            naive_utc_at(1800),
            4.0,
        ),
    ]


def test_route_headways(report: ReportRunner):
    bus_passes = [
        (0, "B1"),
        (119, "B1"),
        (200, "B2"),
        (320, "B2"),
        (720, "B1"),
        (4321, "B2"),
    ]
    result_df = report(
        "route_headways",
        bus_gps=[position(seconds, bus_id=bus_id) for seconds, bus_id in bus_passes],
    )
    assert rows(result_df) == [("R1", 1850, 7350, 2, 200.0, 300.0, 400.0)]


def test_bus_platoons(report: ReportRunner):
    # 0.001 degrees of latitude is about 111 m.
    lat_by_bus = {"B3": 18.5, "B10": 18.5015, "B2": 18.503, "B1": 18.505}
    positions = [
        position(9, bus_id=bus_id, lat=lat) for bus_id, lat in lat_by_bus.items()
    ]
    result_df = report("bus_platoons", bus_gps=[position(1, bus_id="B1"), *positions])
    assert rows(result_df) == [("R1", naive_utc_at(0), "B10", 3)]


def test_cell_travel_times(report: ReportRunner):
    slow_trip = [
        position(seconds, lat=lat)
        for seconds, lat in ((0, 18.5), (20, 18.5), (100, 18.51))
    ]
    fast_trip = [
        position(40 * n, bus_id="B2", lat=lat)
        for n, lat in enumerate((18.5, 18.51, 18.52))
    ]
    position_after_gap = position(220, lat=18.51, lon=73.51)
    result_df = report(
        "cell_travel_times", bus_gps=[*slow_trip, *fast_trip, position_after_gap]
    )
    assert rows(result_df) == [
        (1850, 7350, 0.0),
        (1851, 7350, 70.0),
        (1852, 7350, 110.0),
    ]


def test_late_reading_audit(report: ReportRunner):
    same_arrival_reading = make_meter_reading(0, arrived_at=at(1000))
    boundary_reading = make_meter_reading(400, arrived_at=at(1001))
    late_reading = make_meter_reading(399.5, arrived_at=at(1001))
    result_df = report(
        "late_reading_audit",
        smart_meters=[
            make_meter_reading(1000),
            same_arrival_reading,
            boundary_reading,
            late_reading,
        ],
    )
    assert rows(result_df) == [
        ("smart_meters", late_reading["rec_id"], "M1", naive_utc_at(399.5), 600.5)
    ]


def test_sla_latency_report(report: ReportRunner):
    delayed_positions = [
        position(100, arrived_at=at(100 + delay)) for delay in (-1, 0, 59.5, 60, 200)
    ]
    result_df = report(
        "sla_latency_report",
        bus_gps=[*delayed_positions, position(0, event_time="soon")],
    )
    assert rows(result_df) == [("bus_gps", naive_utc_at(0), 60, 6, 1, 1, 2, 2, 200.0)]


def test_grid_congestion_floating(report: ReportRunner):
    speed_by_offset = {5: 2, 64: 4, 70: 12, 129: 30, 130: 0, 200: 9, 259: 1}
    positions = [
        position(seconds, speed_kmh=speed) for seconds, speed in speed_by_offset.items()
    ]
    assert set(rows(report("grid_congestion_floating", bus_gps=positions))) == {
        (naive_utc_at(5), naive_utc_at(70), "ZONE-18.5-73.5", 6.0, 3),
        (naive_utc_at(130), naive_utc_at(200), "ZONE-18.5-73.5", 9.0, 1),
    }


def test_schedule_adherence(report: ReportRunner):
    trips = [
        make_planned_trip(day * SECONDS_PER_DAY, day * SECONDS_PER_DAY + 1200)
        for day in range(4)
    ] + [make_planned_trip(600, 0)]
    signal_loss_trip = [
        position(0),
        position(1200, lat=18.55),
        position(3000, lat=18.6),
    ]
    incomplete_trip = [
        position(SECONDS_PER_DAY),
        position(SECONDS_PER_DAY + 1200, lat=18.59),
    ]
    round_trip = [
        position(3 * SECONDS_PER_DAY + 600 * n, lat=lat)
        for n, lat in enumerate((18.6, 18.5, 18.6))
    ]
    positions = signal_loss_trip + incomplete_trip + round_trip
    result_df = report(
        "schedule_adherence",
        bus_gps=positions,
        trip_schedule=trips,
        route_schedule=[entry(0)],
    )
    assert result_df.orderBy("trip_id").select("status", "delay_sec").collect() == [
        ("LATE", 1800.0),
        ("UNSERVED", None),
        ("UNSERVED", None),
        ("ON_TIME", 0.0),
        ("UNUSABLE", None),
    ]


def test_sensor_peer_bias_handles_extreme_readings(report: ReportRunner):
    readings = [air(0, pm25=3.4e38), air(0, sensor_id="S2", pm25=20.0)]
    assert rows(report("sensor_peer_bias", air_quality=readings)) == [
        ("S1", "Z1", 1, 3.4e38 / 20),
        ("S2", "Z1", 1, 20 / 3.4e38),
    ]


def test_load_forecast_uses_old_hourly_readings(spark: SparkSession):
    old_readings = [
        make_meter_reading(
            -300 * SECONDS_PER_DAY + 3600 * hour, kwh_reading=float(hour)
        )
        for hour in range(24)
    ]
    forecast_df = next_day_load(
        make_dataframe(spark, "smart_meters", old_readings), at(0)
    ).orderBy("hour_start")
    assert [row.predicted_kwh for row in forecast_df.collect()] == list(range(24))


def test_swap_field_names_preserves_all_other_bytes(spark: SparkSession):
    json_suffix = r', "n": 12345678901234567.89, "a": [{"lat": 1e400}, "lat"], "s": "\"lat\": {é"} '
    payload = r' {"lat" : 73.50,"lon":18' + json_suffix
    expected = ' {"lon" : 73.50,"lat":18' + json_suffix
    swapped_col = swap_field_names(lit(payload), "lat", "lon")
    assert spark.range(1).select(swapped_col).first() == (expected,)


def test_first_close_bus_skips_many_out_of_range_candidates(spark: SparkSession):
    depot_positions = [position(n, bus_id=f"B{n}") for n in range(12)]
    # 222 m from the depot: its buses are candidate matches, but these are close only to each other.
    outside_positions = [position(n, bus_id=f"B{n}", lat=18.502) for n in range(12, 15)]
    positions_df = filter_located_positions(
        make_dataframe(spark, "bus_gps", depot_positions + outside_positions)
    )
    result_df = with_first_close_bus(
        positions_df, build_route_timelines(positions_df)
    ).orderBy("arrived_at")
    assert [row.other_bus_id for row in result_df.collect()] == [
        None,
        *["B0"] * 11,
        None,
        "B12",
        "B12",
    ]


def test_fleet_state_expires_stale_positions(spark: SparkSession):
    positions = [position(seconds, bus_id=f"B{seconds}") for seconds in (0, 1, 120)]
    fleet_df = update_fleet_state(
        filter_located_positions(make_dataframe(spark, "bus_gps", positions))
    )
    assert rows(fleet_df.select("bus_id", "lat")) == [
        ("B0", None),
        ("B1", 18.5),
        ("B120", 18.5),
    ]


@pytest.mark.parametrize(
    ("name", "city", "links"),
    [
        ("congestion_clusters", "sf0.001", 40),
        ("bus_platoons", "sf0.001", 8),
        ("bus_stop_discovery", "sf0.01", 20),
        ("cell_travel_times", "sf0.001", 12),
    ],
)
def test_distributed_graph_reports_match_reference_and_use_scalable_plans(
    spark: SparkSession,
    sample_data: Path,
    monkeypatch: pytest.MonkeyPatch,
    name: str,
    city: str,
    links: int,
):
    plans = []
    original_through_files = scratch._through_files

    def capture_plan_and_materialize(df: DataFrame, path: str) -> DataFrame:
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_through_files(df, path)

    for algorithm in (graphs.with_connected_group, graphs.least_costs):
        monkeypatch.setattr(algorithm, "__defaults__", (links,))
    monkeypatch.setattr(scratch, "_through_files", capture_plan_and_materialize)
    query = catalog.discover_queries()[name]
    data_dir = str(sample_data / city)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_results_equal(query(spark, data_dir), run_reference_sql(query, data_dir))
    assert any("rangepartitioning" in plan for plan in plans)
    assert not re.search(
        "CartesianProduct|BroadcastExchange|BatchEvalPython", "".join(plans)
    )
