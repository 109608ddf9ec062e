"""Test the proximity search against a brute-force reference and check its shuffle cost at scale."""

import math
import random
from collections import defaultdict
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from civicflow.functions.geo import EARTH_RADIUS_M
from civicflow.operators.proximity import (
    MAX_PAIRWISE_FLEET_SIZE,
    filter_located_positions,
    build_route_timelines,
    with_close_buses,
    with_first_close_bus,
)
from civicflow.operators.sequences import MIN_SLICE_ROWS_CONF, TASK_ROWS_CONF
from civicflow.plans.city.incidents import incidents_union
from civicflow.plans.transit.bunching import bus_bunching_backfill, bus_proximity
from civicflow.session import default_settings, forced_settings
from civicflow.sources.tables import read_table
from tests.compare import assert_results_equal, run_reference_sql
from tests.records import make_signal_cycle, make_dataframe, position, write_tables

DEGREES_PER_METRE = math.degrees(1 / EARTH_RADIUS_M)


@pytest.fixture
def task_rows(spark: SparkSession) -> Iterator[int]:
    """Lower the target task size to 500 rows and yield that value."""
    with default_settings(spark, {TASK_ROWS_CONF: "500", MIN_SLICE_ROWS_CONF: "100"}):
        yield 500


def make_clustered_positions(
    num_records: int, buses: int, routes: int = 1
) -> list[dict]:
    """Generate positions at an origin, just inside and outside 200 m of it, and scattered around."""
    rng = random.Random(7)
    clusters = [
        (0, 0),
        (199.9999, 0),
        (200.0001, 0),
        (0, 30),
        (0, 150),
        (0, 150),
        (0, 3_000_000),
    ]
    return [
        position(
            rng.randrange(600),
            rec_id=rec_id,
            route_id=f"R{rng.randrange(routes)}",
            bus_id=f"B{rng.randrange(buses)}",
            lat=18.5 + rng.gauss(north_m, stddev_m) * DEGREES_PER_METRE,
            lon=73.5 + rng.gauss(0, stddev_m) * DEGREES_PER_METRE,
        )
        for rec_id, (north_m, stddev_m) in enumerate(
            rng.choices(clusters, k=num_records)
        )
    ]


def haversine_distance_m(start: dict, end: dict) -> float:
    hav_lat, hav_lon = (
        math.sin(math.radians(end[axis] - start[axis]) / 2) ** 2
        for axis in ("lat", "lon")
    )
    cos_product = math.cos(math.radians(start["lat"])) * math.cos(
        math.radians(end["lat"])
    )
    return (
        2 * EARTH_RADIUS_M * math.asin(math.sqrt(abs(hav_lat + cos_product * hav_lon)))
    )


def brute_force_nearby_buses(records: list[dict]) -> dict[int, tuple]:
    """Map each record ID to its first nearby bus and its count of nearby buses."""
    latest_by_route, expected = defaultdict(dict), {}
    for record in sorted(
        records, key=lambda record: (record["arrived_at"], record["rec_id"])
    ):
        nearby_ids = [
            bus_id
            for bus_id, last_position in latest_by_route[record["route_id"]].items()
            if bus_id != record["bus_id"]
            and (record["arrived_at"] - last_position["arrived_at"]).total_seconds()
            < 120
            and haversine_distance_m(record, last_position) <= 200
        ]
        expected[record["rec_id"]] = (
            nearby_ids[0] if nearby_ids else None,
            len(nearby_ids),
        )
        latest_by_route[record["route_id"]][record["bus_id"]] = record
    return expected


def get_shuffle_read_rows_per_task(
    spark: SparkSession, build_query: Callable[[], DataFrame]
) -> list[int]:
    """Build and run the query, and return the number of shuffle records read by each task."""
    sc = spark.sparkContext._jsc.sc()
    first_job_id = sc.dagScheduler().numTotalJobs()
    build_query().write.format("noop").mode("overwrite").save()
    sc.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, sc.dagScheduler().numTotalJobs())
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        tasks.apply(i).taskMetrics().get().shuffleReadMetrics().recordsRead()
        for tasks in (
            sc.statusStore().taskList(stage_id, 0, 10_000) for stage_id in stage_ids
        )
        for i in range(tasks.size())
    ]


@pytest.mark.parametrize("routes", [1, 12], ids=["cut route", "whole routes"])
@pytest.mark.parametrize(
    "paired_fleet", [MAX_PAIRWISE_FLEET_SIZE, 0], ids=["in pairs", "by cell"]
)
@pytest.mark.usefixtures("tiny_slices")
def test_close_buses_match_brute_force_across_slices_and_batches(
    spark: SparkSession, paired_fleet: int, routes: int
):
    records = make_clustered_positions(4000, buses=300, routes=routes)
    positions_df = filter_located_positions(make_dataframe(spark, "bus_gps", records))
    with forced_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "257"}
    ):
        actual = with_close_buses(
            positions_df, build_route_timelines(positions_df), paired_fleet=paired_fleet
        )
        actual = [
            (row.rec_id, (row.other_bus_id, row.close_buses))
            for row in actual.collect()
        ]
    assert sorted(actual) == sorted(brute_force_nearby_buses(records).items())


def test_large_fleet_shuffles_few_rows_per_position(
    spark: SparkSession, tmp_path: Path
):
    records = make_clustered_positions(6000, buses=MAX_PAIRWISE_FLEET_SIZE + 200)
    data_dir = write_tables(tmp_path, bus_gps=records)
    assert sum(
        get_shuffle_read_rows_per_task(spark, lambda: bus_proximity(spark, data_dir))
    ) < 3 * len(records)


def test_proximity_search_bounds_rows_per_task(
    spark: SparkSession, tmp_path: Path, task_rows: int
):
    data_dir = write_tables(
        tmp_path, bus_gps=make_clustered_positions(12 * task_rows, buses=10)
    )
    positions_df = filter_located_positions(read_table(spark, data_dir, "bus_gps"))
    shuffle_reads = get_shuffle_read_rows_per_task(
        spark,
        lambda: with_first_close_bus(positions_df, build_route_timelines(positions_df)),
    )
    assert 0 < max(shuffle_reads) < 3 * task_rows


def test_bunching_backfill_bounds_rows_per_task(
    spark: SparkSession, tmp_path: Path, task_rows: int
):
    data_dir = write_tables(
        tmp_path, bus_gps=make_clustered_positions(12 * task_rows, buses=10)
    )
    shuffle_reads = get_shuffle_read_rows_per_task(
        spark, lambda: bus_bunching_backfill(spark, data_dir)
    )
    assert 0 < max(shuffle_reads) < 3 * task_rows


def test_incidents_union_bounds_rows_per_task_and_matches_sql(
    spark: SparkSession, tmp_path: Path, task_rows: int
):
    offsets_sec = range(12 * task_rows)
    data_dir = write_tables(
        tmp_path,
        bus_gps=[
            position(n, bus_id=f"B{n % 5}", lat=18.5 if n % 700 else 18.6)
            for n in offsets_sec
        ],
        traffic_signals=[
            make_signal_cycle(n, junction_id=f"J{n % 60}", avg_wait_sec=n % 499)
            for n in offsets_sec
        ],
    )
    shuffle_reads = get_shuffle_read_rows_per_task(
        spark, lambda: incidents_union(spark, data_dir)
    )
    assert 0 < max(shuffle_reads) < 3 * task_rows
    assert_results_equal(
        incidents_union(spark, data_dir), run_reference_sql(incidents_union, data_dir)
    )
