"""Check that sketch-based and watermarked results match exact results within their error bounds."""

from collections.abc import Iterable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from civicflow.plans.feeds.volume import find_hot_keys, hot_keys_approx
from civicflow.plans.traffic.congestion import grid_speed_map_approx
from civicflow.plans.traffic.junctions import wait_percentiles_approx
from civicflow.streaming.active_devices import active_devices_approx
from civicflow.streaming.energy_dashboard import ward_energy_watermarked
from civicflow.upkeep import meter_counts
from tests.compare import fetch_rows, rows


@pytest.fixture(params=["sample", "odd"])
def data_dir(request: pytest.FixtureRequest, sample_data: Path, odd_city: str) -> str:
    return odd_city if request.param == "odd" else str(sample_data / "sf0.1")


def index_by_key(
    result: DataFrame | Iterable[tuple], num_key_columns: int
) -> dict[tuple, tuple]:
    result_rows = rows(result) if isinstance(result, DataFrame) else list(result)
    by_key = {row[:num_key_columns]: row[num_key_columns:] for row in result_rows}
    assert len(by_key) == len(result_rows) > 0
    return by_key


def assert_approx_counts(
    actual: dict[tuple, tuple], expected: dict[tuple, tuple]
) -> None:
    """Compare each row's first value (a count) exactly and its last (a distinct count) approximately."""
    assert actual.keys() == expected.keys()
    for key, row in expected.items():
        assert actual[key][0] == row[0]
        assert actual[key][-1] == pytest.approx(row[-1], rel=0.05, abs=2)


def is_approx_quantile(
    estimate: int, values: list[int], quantile: float, rank_error: float
) -> bool:
    count_below = sum(value < estimate for value in values)
    count_at_or_below = count_below + values.count(estimate)
    return (
        count_below < count_at_or_below
        and count_below / len(values) - rank_error
        <= quantile
        <= count_at_or_below / len(values) + rank_error
    )


def test_active_devices_within_error_bounds(spark: SparkSession, data_dir: str):
    query = """
        SELECT topic, date_trunc('hour', arrived_at), count(*), count(DISTINCT device)
        FROM (SELECT 'bus_gps' AS topic, arrived_at, bus_id AS device FROM bus_messages
              UNION ALL SELECT 'traffic_signals', arrived_at, junction_id FROM signal_messages
              UNION ALL SELECT 'air_quality', arrived_at, sensor_id FROM air_messages
              UNION ALL SELECT 'smart_meters', arrived_at, meter_id FROM meter_messages)
        WHERE device IS NOT NULL GROUP BY ALL"""
    actual_df = active_devices_approx(spark, data_dir)
    assert_approx_counts(
        index_by_key(actual_df, 2), index_by_key(fetch_rows(data_dir, query), 2)
    )


def test_meter_counts_within_error_bounds(spark: SparkSession, data_dir: str):
    query = """
        SELECT ['ward_day', 'ward', 'day', 'all'][1 + grouping(ward_id, day)], ward_id, day,
               count(*), count(DISTINCT meter_id)
        FROM (SELECT *, ts::date AS day FROM meters)
        WHERE meter_id IS NOT NULL AND ward_id IS NOT NULL AND day IS NOT NULL
        GROUP BY CUBE (ward_id, day)"""
    actual_df = meter_counts.ward_meter_counts_approx(spark, data_dir)
    assert_approx_counts(
        index_by_key(actual_df, 3), index_by_key(fetch_rows(data_dir, query), 3)
    )


def test_meter_sketch_size_is_bounded_at_high_cardinality(
    spark: SparkSession, tmp_path: Path
):
    table = meter_counts.sketch_table(spark, str(tmp_path))
    readings_df = spark.range(500_000).selectExpr(
        "string(id) AS meter_id",
        "'W1' AS ward_id",
        "'2025-10-01T00:00:00' AS event_time",
    )
    meter_counts.upsert_meter_sketches(table, readings_df)
    assert len(table.read().first().meters) < 17_000
    estimate = meter_counts.estimate_meter_counts(table.read()).first().meters
    assert estimate == pytest.approx(500_000, rel=0.03)


def test_speed_map_within_error_bounds(spark: SparkSession, data_dir: str):
    query = """
        SELECT cell_lat, cell_lon, hour(ts), count(*), list(speed_kmh), count(DISTINCT bus_id)
        FROM bus WHERE in_city AND ts IS NOT NULL AND speed_kmh IS NOT NULL GROUP BY ALL"""
    expected = index_by_key(fetch_rows(data_dir, query), 3)
    actual = index_by_key(grid_speed_map_approx(spark, data_dir), 3)
    assert_approx_counts(actual, expected)
    assert all(
        is_approx_quantile(actual[key][1], expected[key][1], 0.5, 0.01)
        for key in expected
    )


def test_wait_percentiles_within_error_bounds(spark: SparkSession, data_dir: str):
    query = """
        SELECT zone_id, signal_phase, list(avg_wait_sec)
        FROM signals WHERE avg_wait_sec IS NOT NULL GROUP BY ALL"""
    expected = index_by_key(fetch_rows(data_dir, query), 2)
    actual = index_by_key(wait_percentiles_approx(spark, data_dir), 2)
    assert actual.keys() == expected.keys()
    for key, (wait_times,) in expected.items():
        cycle_count, *estimates = actual[key]
        assert cycle_count == len(wait_times)
        assert all(
            is_approx_quantile(e, wait_times, q, 0.005)
            for e, q in zip(estimates, (0.5, 0.9, 0.99))
        )


def test_hot_keys_within_error_bounds(spark: SparkSession, data_dir: str):
    query = """
        SELECT topic, msg_key, count(*), sum(count(*)) OVER (PARTITION BY topic)
        FROM feed_messages WHERE msg_key IS NOT NULL GROUP BY 1, 2"""
    expected = index_by_key(fetch_rows(data_dir, query), 2)
    actual = index_by_key(hot_keys_approx(spark, data_dir), 2)
    assert all(
        key in actual
        for key, (count, total) in expected.items()
        if count * 100 >= total
    )
    for key, (estimate, total) in actual.items():
        count = expected[key][0]
        assert total == expected[key][1]
        assert 0.009 * total <= count <= estimate <= count + 0.001 * total


def test_finds_hot_key_at_threshold_when_keys_outnumber_counters(spark: SparkSession):
    key_expr = "CASE WHEN id % 100 = 0 THEN 'hot' WHEN id % 120 = 1 THEN 'warm' ELSE string(id) END"
    messages_df = spark.range(400_000).selectExpr(
        "'t' AS topic", f"{key_expr} AS msg_key"
    )
    (hot_key,) = find_hot_keys(messages_df).collect()
    assert hot_key.msg_key == "hot" and 4000 <= hot_key.messages <= 4400


def test_watermark_drops_only_late_readings(spark: SparkSession, data_dir: str):
    query = """
        SELECT time_bucket(INTERVAL 15 MINUTE, ts), ward_id, count(*) FILTER (late IS NOT TRUE),
               count(*), sum(kwh_reading), avg(power_factor), max(voltage)
        FROM (SELECT *, ts + INTERVAL 10 MINUTE < max(ts) OVER (ORDER BY arrived_at, rec_id) AS late
              FROM meters WHERE ts IS NOT NULL)
        GROUP BY ALL"""
    expected = index_by_key(fetch_rows(data_dir, query), 2)
    actual = index_by_key(
        ward_energy_watermarked(spark, data_dir).drop("window_end"), 2
    )
    assert actual.keys() <= expected.keys()
    for key, (on_time_count, *exact_aggregates) in expected.items():
        assert on_time_count <= actual.get(key, (0,))[0] <= exact_aggregates[0]
        if on_time_count == exact_aggregates[0]:
            assert list(actual[key]) == pytest.approx(exact_aggregates)
