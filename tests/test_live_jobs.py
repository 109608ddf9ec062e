"""Test the output and timing of streaming jobs. Each `StreamHarness.run` restarts the job."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from civicflow.plans.energy.wards import ward_energy as ward_energy_report
from civicflow.sources.feeds import AIR, BUS, METERS, SIGNALS
from civicflow.sources.messages import get_topic_location
from civicflow.sources.tables import read_table, get_table_path
from civicflow.streaming import (
    air_delivery,
    congestion_control,
    dead_letter,
    energy_dashboard,
    health_advisory,
    incident_engine,
    landing,
    outage_watch,
    position_recovery,
    relay,
    route_enrichment,
    signal_priority,
    sla_processor,
    smog_context,
    traffic_dashboard,
    trip_log,
    ward_energy,
)
from civicflow.streaming.runtime import Job, Mode, count_dropped_rows, wait_for
from civicflow.thresholds import Thresholds
from civicflow.upkeep.energy_history import energy_history
from civicflow.upkeep.schedule import upsert_schedule_entries, schedule_table
from tests.compare import assert_results_equal, rows
from tests.records import (
    air,
    at,
    make_signal_cycle,
    entry,
    make_dataframe,
    make_meter_reading,
    position,
    raw,
    make_feed_message,
    write_tables,
)
from tests.streams import StreamHarness

MESSAGE_LOG_TABLE = "feed_messages"


def is_recent_timestamp(timestamp: str) -> bool:
    return abs(datetime.now(UTC) - datetime.fromisoformat(timestamp)) < timedelta(
        minutes=5
    )


def test_ward_energy_publishes_immediately_and_persists_after_ten_minute_watermark(
    spark: SparkSession, tmp_path: Path
):
    stream = StreamHarness(spark, tmp_path, MESSAGE_LOG_TABLE, ward_energy.start)

    def run_and_get_history(*readings: dict) -> list[tuple]:
        stream.run(*(make_feed_message(METERS, reading) for reading in readings))
        history_df = energy_history(spark, stream.job.output).read()
        return rows(history_df.select("window_start", "total_kwh_consumed"))

    closed_windows = [("2025-10-01 00:00:00", 3.0)]
    assert run_and_get_history(make_meter_reading(0), make_meter_reading(1499)) == []
    assert (
        run_and_get_history(
            make_meter_reading(899, kwh_reading=2.0), make_meter_reading(1500)
        )
        == closed_windows
    )
    assert (
        run_and_get_history(make_meter_reading(1, kwh_reading=100.0)) == closed_windows
    )

    updates = stream.published(ward_energy.SUMMARY_TOPIC)
    first_window = [
        update
        for _, update in updates
        if update["window_start"] == closed_windows[0][0]
    ]
    assert [update["total_kwh_consumed"] for update in first_window] == [1.0, 3.0]
    assert (
        first_window[-1]
        == energy_history(spark, stream.job.output).read().first().asDict()
    )
    assert {key for key, _ in updates} == {"W1"}
    assert list(tmp_path.glob("output/**/date=2025-10-01/ward_id=W1/*.parquet"))


def test_backlog_mode_rejects_new_input_after_windows_close(
    spark: SparkSession, tmp_path: Path
):
    stream = StreamHarness(
        spark, tmp_path, MESSAGE_LOG_TABLE, ward_energy.start, mode=Mode.BACKLOG
    )
    stream.run(make_feed_message(METERS, make_meter_reading(0)))
    with pytest.raises(StreamingQueryException, match="backlog has grown"):
        stream.run(make_feed_message(METERS, make_meter_reading(1)))
    assert energy_history(spark, stream.job.output).read().count() == 1


def test_energy_dashboard_drops_and_counts_late_readings(
    spark: SparkSession, tmp_path: Path
):
    stream = StreamHarness(spark, tmp_path, METERS.name, energy_dashboard.start)
    stream.run(make_meter_reading(0), make_meter_reading(1499))
    stream.run(make_meter_reading(10), make_meter_reading(7200))
    stream.run(make_meter_reading(7201))
    dashboard_query, _ = stream.run(
        make_meter_reading(20), make_meter_reading(30), make_meter_reading(7202)
    )

    assert dashboard_query.lastProgress.stateOperators[0].numRowsTotal == 1
    dashboard_df = energy_dashboard.dashboard_table(spark, stream.job.output).read()
    assert [row.readings for row in dashboard_df.orderBy("window_start").collect()] == [
        2,
        1,
        3,
    ]
    assert rows(
        energy_dashboard.count_dropped_readings(spark, stream.job.output).drop("date")
    ) == [(8, 6, 2)]


def test_advisory_is_published_once_after_five_minute_watermark(
    spark: SparkSession, tmp_path: Path
):
    profiles_path = tmp_path / "zones.csv"
    profiles_path.write_text(
        'zone_id,zone_name,population,number_schools\nZ1,"Docks, East",900,2\n'
    )
    stream = StreamHarness(
        spark,
        tmp_path,
        MESSAGE_LOG_TABLE,
        partial(health_advisory.start, profiles=str(profiles_path)),
    )

    def run_and_get_advisories(*readings: dict) -> list[tuple]:
        stream.run(*(make_feed_message(AIR, reading) for reading in readings))
        return stream.values(
            health_advisory.ADVISORY_TOPIC, "alert_time", "rolling_avg_aqi"
        )

    first = ("2025-10-01 00:05:00", 200.0)
    second = ("2025-10-01 00:10:00", 225.0)
    assert (
        run_and_get_advisories(
            air(0, aqi=300), air(0, zone_id="Z7", aqi=400), air(599, aqi=0)
        )
        == []
    )
    assert run_and_get_advisories(air(1, aqi=100), air(600, aqi=0)) == [first]
    assert run_and_get_advisories(air(2, aqi=500), air(9000)) == [first, second]
    assert stream.published(health_advisory.ADVISORY_TOPIC)[0] == (
        "Z1",
        {
            "alert_time": "2025-10-01 00:05:00",
            "zone": "Z1",
            "rolling_avg_aqi": 200.0,
            "zone_name": "Docks, East",
            "population": 900,
            "number_schools": 2,
            "health_advisory_text": (
                "WARNING: Restrict outdoor physical activity for vulnerable age groups"
            ),
        },
    )
    joined_views = f"{health_advisory.READINGS_VIEW} JOIN {health_advisory.PROFILES_VIEW} USING (zone_id)"
    assert spark.sql(f"SELECT aqi, population FROM {joined_views}").isStreaming


def test_sla_processor_publishes_expected_payloads(spark: SparkSession, tmp_path: Path):
    stream = StreamHarness(spark, tmp_path, MESSAGE_LOG_TABLE, sla_processor.start)
    stream.run(
        *(
            make_feed_message(AIR, air(0, aqi=aqi, pm10=None))
            for aqi in (None, 300, 301)
        ),
        *(
            make_feed_message(SIGNALS, make_signal_cycle(0, avg_wait_sec=wait))
            for wait in (None, 90, 91)
        ),
        make_feed_message(
            SIGNALS, make_signal_cycle(0, avg_wait_sec=200, signal_phase="red")
        ),
        make_feed_message(BUS, position(0, speed_kmh=None, occupancy_pct=None)),
    )
    topics = (
        sla_processor.ALERT_TOPIC,
        sla_processor.CONTROL_TOPIC,
        sla_processor.LOCATION_TOPIC,
    )
    keys, (alert, command, update) = zip(
        *(message for t in topics for message in stream.published(t))
    )

    assert keys == (None, None, None)
    assert is_recent_timestamp(alert.pop("timestamp")) and is_recent_timestamp(
        command.pop("timestamp")
    )
    assert alert == {
        "type": "SEVERE_SMOG_ALERT",
        "zone": "Z1",
        "sensor_id": "S1",
        "aqi_reading": 301,
        "pollutants": {"pm25": 20.0, "pm10": None},
    }
    assert command == {
        "junction_id": "J1",
        "zone": "Z1",
        "action": "FORCE_GREEN",
        "reason": "Wait time 91s exceeded SLA",
    }
    location = {"bus_id": "B1", "route_id": "R1", "lat": 18.5, "lon": 73.5}
    assert update == location | {"status": "IDLE", "occupancy": "0%"}


def test_job_accepts_custom_thresholds(spark: SparkSession, tmp_path: Path):
    stream = StreamHarness(
        spark,
        tmp_path,
        MESSAGE_LOG_TABLE,
        sla_processor.start,
        limits=Thresholds(emergency_aqi=99),
    )
    stream.run(
        make_feed_message(AIR, air(0, aqi=99)), make_feed_message(AIR, air(0, aqi=100))
    )
    assert stream.values(sla_processor.ALERT_TOPIC, "aqi_reading") == [(100,)]


def test_alerts_are_published_immediately_and_commands_on_window_close(
    spark: SparkSession, tmp_path: Path
):
    stream = StreamHarness(spark, tmp_path, MESSAGE_LOG_TABLE, congestion_control.start)
    stream.run(
        make_feed_message(AIR, air(0, pm25=150.5)),
        make_feed_message(BUS, position(5, lon=73.455, speed_kmh=3)),
    )
    assert stream.values(sla_processor.ALERT_TOPIC, "type", "reading") == [
        ("AQI_EMERGENCY", 150.5)
    ]
    assert stream.values(sla_processor.LOCATION_TOPIC, "speed") == [(3,)]
    assert stream.published(congestion_control.COMMAND_TOPIC) == []

    stream.run(
        make_feed_message(BUS, position(59, lon=73.465, speed_kmh=8)),
        make_feed_message(BUS, position(135)),
    )
    ((_, command),) = stream.published(congestion_control.COMMAND_TOPIC)
    assert is_recent_timestamp(command["timestamp"])
    assert (command["zone_id"], command["action"]) == (
        "ZONE-18.5-73.46",
        "EXTEND_GREEN_PHASE",
    )
    assert command["reason"] == "Congestion detected (Avg speed: 5.5 km/h)"


def test_clock_skew_does_not_drop_positions_from_other_buses(
    spark: SparkSession, tmp_path: Path, caplog: pytest.LogCaptureFixture
):
    stream = StreamHarness(spark, tmp_path, MESSAGE_LOG_TABLE, congestion_control.start)
    future_positions = [
        position(58 + skew_sec, arrived_at=at(58), lat=18.9)
        for skew_sec in (45, 70 * 365 * 86_400)
    ]
    _, command_query = stream.run(
        *(
            make_feed_message(BUS, record)
            for record in (position(5, speed_kmh=2), *future_positions)
        )
    )
    assert count_dropped_rows(command_query) == {0: {"timed_ahead": 1}}
    stream.run(
        make_feed_message(BUS, position(59, speed_kmh=12)),
        make_feed_message(BUS, position(600)),
    )
    assert stream.values(
        congestion_control.COMMAND_TOPIC, "positions", "avg_speed"
    ) == [(2, 7.0)]
    stream.run(make_feed_message(BUS, position(6, arrived_at=at(601))))
    assert (
        "dropped {'timed_ahead': 1}" in caplog.text
        and "dropped {'late': 1}" in caplog.text
    )


def test_congestion_control_reads_relayed_feeds(spark: SparkSession, tmp_path: Path):
    topic_names = relay.CONTROLLER_TOPICS
    stream = StreamHarness(
        spark, tmp_path, MESSAGE_LOG_TABLE, relay.start, output_names=topic_names
    )
    stream.run(
        make_feed_message(AIR, air(0, pm25=200.0)),
        make_feed_message(BUS, position(0)),
        make_feed_message(METERS, make_meter_reading(0)),
    )
    locations = (
        f"{stream.job.output}/*/*",
        str(tmp_path / "control"),
        stream.job.checkpoint,
    )
    control_job = Job(*locations, Mode.CATCH_UP, source_names=topic_names)
    wait_for(congestion_control.start(spark, control_job))
    controls_df = congestion_control.read_published_controls(spark, control_job.output)
    assert rows(controls_df.select("entity_id")) == [("B1",), ("S1",)]


def test_incidents_wait_for_late_events_but_emergencies_do_not(
    spark: SparkSession, tmp_path: Path
):
    stream = StreamHarness(spark, tmp_path, MESSAGE_LOG_TABLE, incident_engine.start)
    jam_messages = [
        make_feed_message(SIGNALS, make_signal_cycle(seconds, avg_wait_sec=200))
        for seconds in (0, 60, 120)
    ]
    stream.run(*jam_messages, make_feed_message(AIR, air(120, aqi=400)))
    assert stream.values(incident_engine.INCIDENT_TOPIC, "incident_type") == [
        ("AQI_EMERGENCY",)
    ]
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    stream.finish(
        make_feed_message(SIGNALS, make_signal_cycle(119)),
        make_feed_message(SIGNALS, make_signal_cycle(1, junction_id="J2")),
    )
    assert scheduler.numTotalJobs() - jobs_before <= 10
    assert stream.values(incident_engine.INCIDENT_TOPIC, "incident_type") == [
        ("AQI_EMERGENCY",)
    ]
    assert stream.values(incident_engine.LATE_TOPIC, "junction_id") == [("J2",)]


def test_swapped_coordinates_are_recovered_once_preserving_other_fields(
    spark: SparkSession, tmp_path: Path
):
    # Synthetic bad records: swapped coordinates, an out-of-bounds position, and invalid UTF-8.
    swapped = {
        "bus_id": "B1",
        "lat": 73.5,
        "lon": 18.0,
        "extra": {"lat": 1.0, "note": "é"},
    }
    payloads = (json.dumps(swapped).encode(), b'{"lat": 0, "lon": 0}', b"\xff", None)
    stream = StreamHarness(spark, tmp_path, MESSAGE_LOG_TABLE, dead_letter.start)
    stream.run(
        *(raw(BUS.name, payload) for payload in payloads),
        make_feed_message(AIR, air(0, aqi=501)),
    )
    assert all(
        is_recent_timestamp(failed_at)
        for (failed_at,) in stream.values("dlq", "failed_at")
    )

    output = stream.job.output
    recovery_job = Job(
        get_topic_location(output, "dlq"), output, stream.job.checkpoint, Mode.CATCH_UP
    )
    for _ in range(2):
        wait_for(position_recovery.start(spark, recovery_job))
    repaired = swapped | {"lat": 18.0, "lon": 73.5}
    assert stream.published(position_recovery.RECOVERED_TOPIC) == [("B1", repaired)]
    unrecovered = stream.published(position_recovery.UNRECOVERED_TOPIC)
    assert len(unrecovered) == 3 and all(
        message in stream.published("dlq") for message in unrecovered
    )


def test_running_enrichment_picks_up_schedule_updates(
    spark: SparkSession, tmp_path: Path
):
    schedule_path = get_table_path(
        write_tables(tmp_path / "in", route_schedule=[entry(0)]), "route_schedule"
    )
    stream = StreamHarness(
        spark,
        tmp_path,
        MESSAGE_LOG_TABLE,
        route_enrichment.start,
        mode=Mode.LIVE,
        interval_sec=0,
    )
    (query,) = route_enrichment.start(spark, stream.job, schedule_path)
    try:
        stream.add(
            [
                make_feed_message(BUS, position(0)),
                make_feed_message(BUS, position(0, route_id="R2")),
            ]
        )
        query.processAllAvailable()
        new_entries_df = make_dataframe(
            spark, "route_schedule", [entry(1, route_id="R2", terminal="South")]
        )
        upsert_schedule_entries(
            schedule_table(spark, stream.job.output), new_entries_df
        )
        stream.add([make_feed_message(BUS, position(9, route_id="R2"))])
        query.processAllAvailable()
    finally:
        query.stop()
    enriched = stream.published(route_enrichment.ENRICHED_TOPIC)
    assert [(key, value["terminal"]) for key, value in enriched] == [
        ("R1", "North"),
        ("R2", "South"),
    ]
    assert stream.values(route_enrichment.UNSCHEDULED_TOPIC, "route_id") == [("R2",)]


def test_enrichment_tolerates_mid_batch_schedule_upsert(
    spark: SparkSession, tmp_path: Path, monkeypatch: pytest.MonkeyPatch
):
    schedule_path = get_table_path(
        write_tables(tmp_path / "in", route_schedule=[entry(0)]), "route_schedule"
    )
    stream = StreamHarness(
        spark,
        tmp_path,
        MESSAGE_LOG_TABLE,
        partial(route_enrichment.start, schedule=schedule_path),
    )
    pending_updates = [
        make_dataframe(spark, "route_schedule", [entry(1, terminal="South")])
    ]
    original_publish = Job.publish

    def upsert_then_publish(job: Job, *args: object) -> None:
        if pending_updates:
            upsert_schedule_entries(
                schedule_table(spark, job.output), pending_updates.pop()
            )
        original_publish(job, *args)

    monkeypatch.setattr(Job, "publish", upsert_then_publish)
    stream.run(make_feed_message(BUS, position(0)))
    assert stream.values(route_enrichment.ENRICHED_TOPIC, "terminal") == [("South",)]


def test_enrichment_reads_schedule_from_csv(spark: SparkSession, tmp_path: Path):
    schedule_path = tmp_path / "routes.csv"
    schedule_path.write_text(
        "route_id,route_name,scheduled_arrival_time,terminal\nR1,Ring,,West\n"
    )
    stream = StreamHarness(
        spark,
        tmp_path,
        MESSAGE_LOG_TABLE,
        partial(route_enrichment.start, schedule=str(schedule_path)),
    )
    stream.run(make_feed_message(BUS, position(0)))
    assert stream.values(route_enrichment.ENRICHED_TOPIC, "terminal") == [("West",)]


def test_control_query_continues_while_analytics_is_stopped(
    spark: SparkSession, tmp_path: Path
):
    live_options = {"mode": Mode.LIVE, "interval_sec": 0, "from_end": True}
    stream = StreamHarness(
        spark, tmp_path, MESSAGE_LOG_TABLE, signal_priority.start, **live_options
    )

    def get_wait_times(consumer: str) -> list[tuple]:
        return stream.values(signal_priority.READER_TOPICS[consumer], "avg_wait_sec")

    stream.add([make_feed_message(SIGNALS, make_signal_cycle(0, avg_wait_sec=99))])
    control_query, analytics_query = signal_priority.start(spark, stream.job)
    try:
        analytics_query.processAllAvailable()
        analytics_query.stop()
        stream.add(
            make_feed_message(SIGNALS, make_signal_cycle(0, avg_wait_sec=wait))
            for wait in (75, 76)
        )
        control_query.processAllAvailable()
        assert (get_wait_times("control"), get_wait_times("analytics")) == ([(76,)], [])
        analytics_query = signal_priority.start_analytics(spark, stream.job)
        analytics_query.processAllAvailable()
        assert (get_wait_times("control"), get_wait_times("analytics")) == (
            [(76,)],
            [(75,), (76,)],
        )
    finally:
        control_query.stop()
        analytics_query.stop()


@pytest.mark.parametrize("independent", [False, True])
def test_failed_query_stops_other_queries_unless_independent(
    spark: SparkSession, tmp_path: Path, independent: bool
):
    def fail(*_: object) -> None:
        raise OSError("made-up fault")

    live_options = {"mode": Mode.LIVE, "interval_sec": 0}
    stream = StreamHarness(
        spark, tmp_path, MESSAGE_LOG_TABLE, signal_priority.start, **live_options
    )
    stream.add([make_feed_message(SIGNALS, make_signal_cycle(0))])
    control_query = signal_priority.start_control(spark, stream.job)
    failing_query = stream.job.write(
        "broken", stream.job.messages(spark, SIGNALS), fail
    )
    with pytest.raises(StreamingQueryException):
        failing_query.awaitTermination()
    with ThreadPoolExecutor() as pool:
        future = pool.submit(wait_for, [control_query, failing_query], independent)
        was_stopped = control_query.awaitTermination(3 if independent else 60)
        control_query.stop()
    assert was_stopped != independent
    assert "made-up fault" in str(future.exception())


def test_air_delivery_evicts_expired_deduplication_state(
    spark: SparkSession, tmp_path: Path
):
    stream = StreamHarness(
        spark, tmp_path, AIR.name, partial(air_delivery.start, forget_after_sec=600)
    )
    stream.run(air(0))
    (query,) = stream.run(air(0, arrived_at=at(599)), air(9000))
    assert len(stream.published(AIR.name)) == 2
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_outage_is_reported_while_sensor_is_still_offline(
    spark: SparkSession, tmp_path: Path
):
    stream = StreamHarness(
        spark, tmp_path, AIR.name, partial(outage_watch.start, lateness_sec=0)
    )

    def run_and_get_outages(*readings: dict) -> list[tuple]:
        stream.run(*readings)
        return stream.values(outage_watch.OUTAGE_TOPIC, "sensor_id", "back_at")

    assert run_and_get_outages(air(0), air(1200, sensor_id="S2")) == []
    assert run_and_get_outages(air(1200.000001, sensor_id=None)) == [("S1", None)]
    assert run_and_get_outages(air(1800)) == [
        ("S1", "2025-10-01T00:30:00.000000Z"),
        ("S1", None),
    ]


def test_trip_is_logged_once_when_its_session_closes(
    spark: SparkSession, tmp_path: Path
):
    stream = StreamHarness(
        spark, tmp_path, BUS.name, partial(trip_log.start, lateness_sec=60)
    )

    def run_and_get_trips(*seconds: float) -> list[tuple]:
        stream.run(*map(position, seconds))
        return rows(
            trip_log.trip_table(spark, stream.job.output).read().select("positions")
        )

    assert run_and_get_trips(0, 600) == []
    assert run_and_get_trips(1200, 1800.000001) == []
    assert run_and_get_trips(1900) == [(3,)]
    assert run_and_get_trips(9000) == [(2,), (3,)]


def test_traffic_dashboard_upserts_window_aggregates(
    spark: SparkSession, tmp_path: Path
):
    stream = StreamHarness(spark, tmp_path, SIGNALS.name, traffic_dashboard.start)
    stream.run(
        make_signal_cycle(-1),
        make_signal_cycle(0, zone_id=None, vehicle_count=1, avg_wait_sec=100),
    )
    stream.run(make_signal_cycle(899, zone_id=None, vehicle_count=3, avg_wait_sec=20))
    dashboard_df = traffic_dashboard.dashboard_table(spark, stream.job.output).read()
    metrics_df = dashboard_df.select("zone_id", "cycles", "wait_per_vehicle_sec")
    assert rows(metrics_df) == [("Z1", 1, 30.0), (None, 2, 40.0)]


def test_smog_alert_waits_for_lagging_feed(
    spark: SparkSession, tmp_path: Path, caplog: pytest.LogCaptureFixture
):
    signal_stream = StreamHarness(spark, tmp_path, SIGNALS.name, smog_context.start)
    start = partial(
        smog_context.start, signals=signal_stream.job.source, lateness_sec=60
    )
    stream = StreamHarness(spark, tmp_path, AIR.name, start)

    def run_and_get_alerts(cycles: list[dict], *readings: dict) -> list[tuple]:
        signal_stream.add(cycles)
        stream.run(*readings)
        return stream.values(
            smog_context.CONTEXT_TOPIC, "aqi", "overrides", "peak_wait_sec"
        )

    alert = air(600, aqi=301)
    too_early, first, last = (
        make_signal_cycle(time, avg_wait_sec=700 - time) for time in (-1, 0, 600)
    )
    assert run_and_get_alerts([too_early, first], alert, air(5000)) == []
    assert run_and_get_alerts([last, make_signal_cycle(5000)], alert, air(5001)) == [
        (301, 2, 700)
    ]
    assert run_and_get_alerts([], air(700, aqi=400)) == [(301, 2, 700)]
    assert "dropped {'late': 1}" in caplog.text


def test_reports_run_on_landed_tables(spark: SparkSession, tmp_path: Path):
    readings = [make_meter_reading(0), make_meter_reading(86_400, ward_id=None)]
    stream = StreamHarness(spark, tmp_path, MESSAGE_LOG_TABLE, landing.start)
    stream.run(
        *(
            make_feed_message(METERS, reading)
            for reading in (*readings, make_meter_reading(0, event_time="soon"))
        )
    )
    output = stream.job.output
    assert_results_equal(
        read_table(spark, output, METERS.name),
        make_dataframe(spark, METERS.name, readings),
    )
    assert ward_energy_report(spark, output).count() == 2
    assert Path(get_table_path(output, METERS.name), "event_date=2025-10-02").is_dir()
