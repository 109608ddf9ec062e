"""Test that streaming jobs match a single-pass run after restarts and batch replays."""

import os
from collections.abc import Callable
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from civicflow.sources.feeds import BUS, METERS
from civicflow.sources.messages import read_payloads
from civicflow.sources.tables import read_table, get_table_path
from civicflow.streaming import (
    active_devices,
    air_delivery,
    alert_suppression,
    congestion_control,
    dead_letter,
    energy_dashboard,
    fleet_map,
    landing,
    ordered_delivery,
    outage_watch,
    relay,
    route_enrichment,
    signal_priority,
    sla_processor,
    trip_log,
    ward_energy,
)
from civicflow.streaming.runtime import Mode
from civicflow.upkeep.energy_history import energy_history
from tests.compare import assert_results_equal, rows, run_reference_sql
from tests.odd_city import odd_tables
from tests.records import make_meter_reading, position, make_feed_message
from tests.streams import StreamHarness, split_into_batches

MESSAGE_LOG_TABLE = "feed_messages"
RestartRunner = Callable[[str, Callable], StreamHarness]


@pytest.fixture
def rough_run(spark: SparkSession, tmp_path: Path, tiny_slices: None) -> RestartRunner:
    """Return a runner that feeds a job the edge-case data in three batches.

    The job fails once, immediately after writing the second batch.
    """

    def run(table_name: str, start_job: Callable) -> StreamHarness:
        stream = StreamHarness(spark, tmp_path, table_name, start_job)
        first, second, third = split_into_batches(odd_tables()[table_name], 3)
        stream.run(*first)
        stream.run_and_fail(*second)
        stream.run(*third)
        return stream

    return run


@pytest.fixture
def jumbled_run(
    spark: SparkSession, tmp_path: Path, tiny_slices: None
) -> RestartRunner:
    """Like `rough_run`, but with batches that overlap in time by up to the job's ``hold_sec``."""

    def run(table_name: str, start_job: Callable) -> StreamHarness:
        stream = StreamHarness(
            spark, tmp_path, table_name, partial(start_job, hold_sec=400)
        )
        first, second, third = split_into_batches(
            odd_tables()[table_name], 3, disorder_sec=400
        )
        stream.run(*first)
        stream.run_and_fail(*second)
        stream.run()
        stream.finish(*third)
        return stream

    return run


def test_sla_processor(spark: SparkSession, rough_run: RestartRunner, odd_city: str):
    actual_df = sla_processor.read_published_reactions(
        spark, rough_run(MESSAGE_LOG_TABLE, sla_processor.start).job.output
    )
    assert_results_equal(
        actual_df, run_reference_sql(sla_processor.sla_processor_job, odd_city)
    )


def test_dead_letters(spark: SparkSession, rough_run: RestartRunner, odd_city: str):
    output = rough_run(MESSAGE_LOG_TABLE, dead_letter.start).job.output
    actual_df = read_payloads(
        spark, output, dead_letter.DEAD_LETTER_TOPIC, dead_letter.ENVELOPE_SCHEMA
    )
    assert_results_equal(
        actual_df, run_reference_sql(dead_letter.dead_letter_job, odd_city)
    )


def test_route_enrichment(spark: SparkSession, rough_run: RestartRunner, odd_city: str):
    start_job = partial(
        route_enrichment.start, schedule=get_table_path(odd_city, "route_schedule")
    )
    actual_df = route_enrichment.read_enriched_positions(
        spark, rough_run(MESSAGE_LOG_TABLE, start_job).job.output
    )
    assert_results_equal(
        actual_df, run_reference_sql(route_enrichment.route_enrichment_job, odd_city)
    )


def test_signal_priority(spark: SparkSession, rough_run: RestartRunner, odd_city: str):
    output = rough_run(MESSAGE_LOG_TABLE, signal_priority.start).job.output
    actual_df = signal_priority.read_published_readings(spark, output)
    assert_results_equal(
        actual_df, run_reference_sql(signal_priority.signal_priority_job, odd_city)
    )


def test_air_delivery_is_idempotent_on_full_replay(
    spark: SparkSession, rough_run: RestartRunner, odd_city: str
):
    stream = rough_run("air_quality", air_delivery.start)
    stream.run(*odd_tables()["air_quality"])
    actual_df = air_delivery.read_delivered_readings(spark, stream.job.output)
    assert_results_equal(
        actual_df, run_reference_sql(air_delivery.air_delivery_job, odd_city)
    )
    assert (
        len(stream.published(air_delivery.FAULT_TOPIC))
        == actual_df.filter("faulty").count()
        > 0
    )
    assert all(
        key == payload["sensor_id"] for key, payload in stream.published("air_quality")
    )


def test_ordered_delivery(
    spark: SparkSession, jumbled_run: RestartRunner, odd_city: str
):
    stream = jumbled_run("bus_gps", ordered_delivery.start)
    actual_df = ordered_delivery.read_delivered_positions(spark, stream.job.output)
    assert_results_equal(
        actual_df,
        run_reference_sql(ordered_delivery.route_ordered_delivery_job, odd_city),
    )
    last_seq_no_by_key: dict[str | None, int] = {}
    for key, payload in stream.published("bus_gps"):
        assert payload["seq_no"] == last_seq_no_by_key.get(key, 0) + 1
        last_seq_no_by_key[key] = payload["seq_no"]


def test_alert_suppression(
    spark: SparkSession, jumbled_run: RestartRunner, odd_city: str
):
    stream = jumbled_run("air_quality", alert_suppression.start)
    stream.run(*odd_tables()["air_quality"])
    actual_df = alert_suppression.read_published_notices(spark, stream.job.output)
    assert_results_equal(
        actual_df, run_reference_sql(alert_suppression.smog_alert_suppression, odd_city)
    )


def test_fleet_map_ignores_replayed_stale_positions(
    spark: SparkSession, rough_run: RestartRunner, odd_city: str
):
    stream = rough_run("bus_gps", fleet_map.start)
    stream.run(*split_into_batches(odd_tables()["bus_gps"], 3)[0])
    actual_df = (
        fleet_map.fleet_table(spark, stream.job.output).read().drop("route_group")
    )
    assert_results_equal(
        actual_df, run_reference_sql(fleet_map.fleet_latest_upsert, odd_city)
    )


def test_outage_watch(spark: SparkSession, rough_run: RestartRunner, odd_city: str):
    output = rough_run(
        "air_quality", partial(outage_watch.start, lateness_sec=0)
    ).job.output
    actual_df = outage_watch.outages(
        spark, output, read_table(spark, odd_city, "air_quality")
    )
    assert_results_equal(
        actual_df, run_reference_sql(outage_watch.sensor_outages, odd_city)
    )


def test_active_devices(spark: SparkSession, rough_run: RestartRunner, odd_city: str):
    table = active_devices.devices_table(
        spark, rough_run(MESSAGE_LOG_TABLE, active_devices.start).job.output
    )
    assert_results_equal(
        table.read().drop("date"), active_devices.active_devices_approx(spark, odd_city)
    )


def test_landing(spark: SparkSession, rough_run: RestartRunner, odd_city: str):
    stream = rough_run(MESSAGE_LOG_TABLE, landing.start)
    actual_df = landing.count_landing_outcomes(spark, stream.job.output)
    assert_results_equal(actual_df, run_reference_sql(landing.feed_landing, odd_city))
    quarantined_df = (
        landing.get_quarantine_table(spark, stream.job.output).read().drop("outcome")
    )
    assert quarantined_df.exceptAll(
        read_table(spark, odd_city, MESSAGE_LOG_TABLE)
    ).isEmpty()


def test_relay(spark: SparkSession, tmp_path: Path, odd_city: str):
    stream = StreamHarness(
        spark,
        tmp_path,
        MESSAGE_LOG_TABLE,
        relay.start,
        output_names=relay.CONTROLLER_TOPICS,
    )
    first, second = split_into_batches(odd_tables()[MESSAGE_LOG_TABLE], 2)
    stream.run_and_fail(*first)
    stream.run(*second)
    actual_df = relay.read_relayed_messages(spark, stream.job)
    assert_results_equal(actual_df, run_reference_sql(relay.topic_relay_job, odd_city))


def test_backlog_resumes_without_rereading_processed_batches(
    spark: SparkSession, tmp_path: Path
):
    stream = StreamHarness(
        spark, tmp_path, BUS.name, trip_log.start, mode=Mode.BACKLOG, batch_limit=1
    )
    for offsets_sec in ((90_000, 0), (600,)):
        stream.add(map(position, offsets_sec))
    first_file, second_file = sorted(Path(stream.job.source).iterdir())
    original_bytes = second_file.read_bytes()
    # Simulate corruption: first in the file that is read last, then in the one already processed.
    second_file.write_bytes(bytes(len(original_bytes)))
    os.utime(first_file, (1, 1))
    with pytest.raises(StreamingQueryException):
        stream.run()
    second_file.write_bytes(original_bytes)
    first_file.write_bytes(b"no longer readable")
    stream.run()
    trips_df = trip_log.trip_table(spark, stream.job.output).read()
    assert rows(trips_df.select("positions")) == [(1,), (2,)]


def test_energy_window_closed_by_failed_batch_is_written_once(
    spark: SparkSession, tmp_path: Path
):
    stream = StreamHarness(spark, tmp_path, MESSAGE_LOG_TABLE, ward_energy.start)
    stream.run_and_fail(
        make_feed_message(METERS, make_meter_reading(0)),
        make_feed_message(METERS, make_meter_reading(3600)),
        batch=1,
    )
    stream.run(
        make_feed_message(METERS, make_meter_reading(3601)),
        make_feed_message(METERS, make_meter_reading(9000)),
    )
    history_df = energy_history(spark, stream.job.output).read()
    assert rows(history_df.select("total_kwh_consumed")) == [(1.0,), (2.0,)]


def test_trip_closed_by_failed_batch_is_written_once(
    spark: SparkSession, tmp_path: Path
):
    stream = StreamHarness(spark, tmp_path, BUS.name, trip_log.start)
    stream.run_and_fail(position(0), position(3600), batch=1)
    stream.run(position(3601), position(9000))
    trips_df = trip_log.trip_table(spark, stream.job.output).read()
    assert rows(trips_df.select("positions")) == [(1,), (2,)]


def test_congestion_window_closed_by_failed_batch_is_published_once(
    spark: SparkSession, tmp_path: Path
):
    stream = StreamHarness(spark, tmp_path, MESSAGE_LOG_TABLE, congestion_control.start)
    low_speed_messages = [
        make_feed_message(BUS, position(seconds, speed_kmh=1))
        for seconds in (0, 600, 601, 900)
    ]
    stream.run_and_fail(*low_speed_messages[:2], batch=1)
    stream.run(*low_speed_messages[2:])
    assert stream.values(congestion_control.COMMAND_TOPIC, "positions") == [(1,), (2,)]


def test_failed_batch_is_not_counted_twice(spark: SparkSession, tmp_path: Path):
    stream = StreamHarness(spark, tmp_path, METERS.name, energy_dashboard.start)
    stream.run_and_fail(make_meter_reading(0))
    stream.run(make_meter_reading(1))
    counts_df = energy_dashboard.count_dropped_readings(spark, stream.job.output)
    assert rows(counts_df.drop("date")) == [(2, 2, 0)]
