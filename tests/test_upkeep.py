"""Tests for table maintenance jobs: which data they modify and whether they are idempotent."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from civicflow.sources.feeds import AIR, BUS, METERS
from civicflow.sources.files import Workspace
from civicflow.sources.messages import read_topic
from civicflow.sources.partitioned import ParquetTable
from civicflow.upkeep import (
    energy_history,
    gap_fill,
    meter_counts,
    retention,
    route_history,
    schedule,
    schedule_import,
)
from civicflow.upkeep.corrections import merge_meter_readings, summary_table
from civicflow.upkeep.republish import republish
from tests.compare import assert_results_equal, rows
from tests.records import (
    air,
    at,
    entry,
    make_dataframe,
    make_meter_reading,
    position,
    raw,
)

SECONDS_PER_DAY = 86_400


@contextmanager
def interrupted_at(table: str) -> Iterator[None]:
    """Simulate a crash right after the first new file of `table` is moved into place."""
    original_move = Workspace.move

    def move_and_interrupt(workspace: Workspace, name: str, new_name: str) -> None:
        original_move(workspace, name, new_name)
        if workspace.root.endswith(table) and not new_name.startswith("_"):
            raise InterruptedError(table)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Workspace, "move", move_and_interrupt)
        yield


def test_schedule_upsert_handles_repeated_and_out_of_order_batches(
    spark: SparkSession, tmp_path: Path
):
    older_batch = [entry(0), entry(0, route_id="R2"), entry(0, route_id=None)]
    newer_batch = [entry(9, terminal="South"), entry(9, terminal=None)]
    table = schedule.schedule_table(spark, str(tmp_path))
    for batch in (newer_batch, older_batch, older_batch):
        schedule.upsert_schedule_entries(
            table, make_dataframe(spark, "route_schedule", batch)
        )
    assert rows(table.read().select("route_id", "terminal")) == [
        ("R1", None),
        ("R2", "North"),
    ]


def test_rebuild_overwrites_only_affected_partitions(
    spark: SparkSession, tmp_path: Path
):
    history_table = energy_history.energy_history(spark, str(tmp_path))
    initial_batch = [
        make_meter_reading(0),
        make_meter_reading(900),
        make_meter_reading(0, ward_id=""),
        make_meter_reading(SECONDS_PER_DAY),
    ]
    rebuild_batch = [make_meter_reading(0), make_meter_reading(1)]
    for readings in (initial_batch, rebuild_batch, rebuild_batch):
        energy_history.rebuild_history_partitions(
            history_table, make_dataframe(spark, METERS.name, readings)
        )
    assert rows(
        history_table.read().select("date", "ward_id", "total_kwh_consumed")
    ) == [
        ("2025-10-01", "", 1.0),
        ("2025-10-01", "W1", 2.0),
        ("2025-10-02", "W1", 1.0),
    ]


def test_history_is_readable_as_plain_parquet_after_writes_and_compaction(
    spark: SparkSession, tmp_path: Path
):
    def open_history() -> ParquetTable:
        """Open a new table instance, as a subsequent job run would."""
        return energy_history.energy_history(spark, str(tmp_path))

    def read_parquet_rows() -> list[tuple]:
        return rows(
            spark.read.parquet(open_history().root).select(
                "ward_id", "total_kwh_consumed"
            )
        )

    readings_df = make_dataframe(
        spark,
        METERS.name,
        [
            make_meter_reading(0),
            make_meter_reading(0, ward_id=None),
            make_meter_reading(0, ward_id="W2"),
        ],
    )
    for _ in range(2):
        energy_history.rebuild_history_partitions(open_history(), readings_df)
    open_history().append(open_history().read().filter("ward_id IS DISTINCT FROM 'W1'"))
    expected = [("W1", 1.0), *[("W2", 1.0)] * 2, *[(None, 1.0)] * 2]
    assert read_parquet_rows() == expected
    report_df = energy_history.compact(open_history()).select(
        "ward_id", "files_before", "files_after"
    )
    assert rows(report_df) == [("W1", 1, 1), ("W2", 2, 1), (None, 2, 1)]
    assert read_parquet_rows() == expected

    open_history().append(open_history().read())
    for _ in range(2):
        with interrupted_at("ward_energy_history"):
            energy_history.compact(open_history())
    energy_history.compact(open_history())
    assert read_parquet_rows() == [row for row in expected for _ in range(2)]
    assert len(open_history().read().inputFiles()) == 3


def test_corrections_update_insert_and_delete_windows(
    spark: SparkSession, tmp_path: Path
):
    output_dir = str(tmp_path)
    table = summary_table(spark, str(tmp_path))
    initial_batch = [
        make_meter_reading(-SECONDS_PER_DAY),
        make_meter_reading(0, voltage=260.0),
        make_meter_reading(1, meter_id="M2"),
        make_meter_reading(900),
        make_meter_reading(1800),
    ]
    merge_meter_readings(make_dataframe(spark, METERS.name, initial_batch), output_dir)
    previous_day_files = table.read(["date=2025-09-30"]).inputFiles()

    late_arrival = {"arrived_at": at(SECONDS_PER_DAY)}
    value_correction = make_meter_reading(0, kwh_reading=None, **late_arrival)
    ward_correction = make_meter_reading(900, ward_id=None, **late_arrival)
    corrections_df = make_dataframe(
        spark,
        METERS.name,
        [value_correction, ward_correction, make_meter_reading(2700, **late_arrival)],
    )
    with interrupted_at("corrected_energy"):
        merge_meter_readings(corrections_df, output_dir)
    for _ in range(2):
        merge_meter_readings(corrections_df, output_dir)

    summaries_df = table.read().orderBy("window_start")
    assert summaries_df.select(
        "ward_id", "readings", "total_kwh_consumed"
    ).collect() == [
        ("W1", 1, 1.0),
        ("W1", 2, 1.0),
        (None, 1, 1.0),
        ("W1", 1, 1.0),
        ("W1", 1, 1.0),
    ]
    assert summaries_df.filter("peak_voltage > 230").isEmpty()
    assert table.read(["date=2025-09-30"]).inputFiles() == previous_day_files


def test_route_history_skips_replayed_batches_and_rejects_out_of_order_ones(
    spark: SparkSession, tmp_path: Path
):
    table = route_history.assignment_table(spark, str(tmp_path))
    first_batch = [position(0), position(0)]
    second_batch = [position(60), position(60, route_id="R2")]
    for batch in (first_batch, second_batch, second_batch[::-1], first_batch):
        route_history.merge_bus_positions(table, make_dataframe(spark, BUS.name, batch))
    with pytest.raises(ValueError, match="already holds later positions of bus B1"):
        route_history.merge_bus_positions(
            table, make_dataframe(spark, BUS.name, [position(30, route_id="R3")])
        )
    versions_df = table.read().selectExpr(
        "version_no", "route_id", "positions", "valid_to IS NULL"
    )
    assert rows(versions_df) == [(1, "R1", 3, False), (2, "R2", 1, True)]


def test_retention_deletes_only_expired_messages(spark: SparkSession, tmp_path: Path):
    retained = [
        raw("bus_gps", b"limit", 100),
        raw("dlq", None, -SECONDS_PER_DAY),
        raw("other", b"", -999 * SECONDS_PER_DAY),
    ]
    expired = [
        raw("bus_gps", b"just", 99.999999),
        raw("bus_gps", b"long ago", -5 * SECONDS_PER_DAY),
    ]
    archive_table = retention.get_message_archive(spark, str(tmp_path / "archive"))
    now = at(SECONDS_PER_DAY + 100)
    for _ in range(2):
        retention.archive(
            archive_table, make_dataframe(spark, "feed_messages", retained + expired)
        )
    for expected_totals in ((2, 12), (0, 0)):
        report_df = retention.expire(archive_table, now)
        assert (
            report_df.groupBy().sum("expired", "expired_bytes").first()
            == expected_totals
        )
        assert_results_equal(
            archive_table.read().drop("arrival_date"),
            make_dataframe(spark, "feed_messages", retained),
        )

    retention.archive(archive_table, make_dataframe(spark, "feed_messages", expired))
    with interrupted_at("archive"):
        retention.expire(archive_table, now)
    retention.expire(archive_table, now)
    assert_results_equal(
        archive_table.read().drop("arrival_date"),
        make_dataframe(spark, "feed_messages", retained),
    )
    assert sum(
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    ) == len(retained)


def test_sketch_upsert_merges_late_readings_idempotently(
    spark: SparkSession, tmp_path: Path
):
    table = meter_counts.sketch_table(spark, str(tmp_path))
    first_batch = [
        make_meter_reading(0),
        make_meter_reading(0, meter_id="M2", ward_id="W2"),
    ]
    second_batch = [
        make_meter_reading(900, arrived_at=at(SECONDS_PER_DAY)),
        make_meter_reading(SECONDS_PER_DAY, meter_id=""),
    ]
    for readings in (first_batch, second_batch, second_batch, first_batch):
        meter_counts.upsert_meter_sketches(
            table, make_dataframe(spark, METERS.name, readings)
        )
    city_totals = (
        meter_counts.estimate_meter_counts(table.read()).filter("grain = 'all'").first()
    )
    assert (city_totals.readings, city_totals.meters) == (4, 3)


def test_short_gaps_are_interpolated_and_long_gaps_recorded_as_outages(
    spark: SparkSession, tmp_path: Path
):
    kwh_by_offset = {
        0: 1.0,
        1800: 1.0,
        3600: 2.0,
        9000: 8.0,
        9900 + SECONDS_PER_DAY: 5.0,
    }
    readings = [
        make_meter_reading(seconds + 7, kwh_reading=kwh)
        for seconds, kwh in kwh_by_offset.items()
    ]
    gap_fill.fill_gaps(make_dataframe(spark, METERS.name, readings), str(tmp_path))
    filled_rows = (
        gap_fill.series_table(spark, str(tmp_path))
        .read()
        .orderBy("slot_start")
        .collect()
    )
    assert [row.kwh_reading for row in filled_rows] == pytest.approx(
        [1, 1, 2, 4, 6, 8, 5]
    )
    assert [row.estimated for row in filled_rows] == [False] * 3 + [True] * 2 + [
        False
    ] * 2
    outage_bounds = (
        at(seconds).replace(tzinfo=None) for seconds in (9000, 9900 + SECONDS_PER_DAY)
    )
    assert rows(gap_fill.outage_table(spark, str(tmp_path)).read()) == [
        ("M1", "W1", *outage_bounds)
    ]


def test_csv_import_is_idempotent_and_quarantines_invalid_rows(
    spark: SparkSession, tmp_path: Path
):
    # The malformed rows are synthetic test data.
    csv_files = {
        "full.csv": f"{','.join(schedule_import.FULL_COLUMNS)}\n"
        '1,R1,"Ring, ""inner""\nloop",,"",2020-01-01T00:00:00\n'
        "2,R2,Old,,,2020-01-01T00:00:00\n3,,Lost,,,2020-01-01T00:00:00\n4,R4\n5,R5,,,,soon\n",
        "short.csv": f"\ufeff{','.join(schedule_import.SHORT_COLUMNS)}\r\nR2,New,, East\r\n",
        "other.csv": "R6,no,header,here\n",
    }
    (tmp_path / "in").mkdir()
    for filename, content in csv_files.items():
        (tmp_path / "in" / filename).write_bytes(content.encode())
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        report_df = schedule_import.import_schedule(
            spark, str(tmp_path / "in"), output_dir
        )
        assert rows(report_df.select("route_id", "outcome")) == [
            ("R1", "INSERTED"),
            ("R2", "INSERTED"),
            ("R2", "UPDATED"),
            (None, "NO_ROUTE"),
        ]
    routes_df = (
        schedule.schedule_table(spark, output_dir)
        .read()
        .select("route_name", "terminal")
    )
    assert rows(routes_df) == [("New", " East"), ('Ring, "inner"\nloop', "")]
    reject_counts_df = (
        schedule_import.rejects_table(spark, output_dir)
        .read()
        .groupBy("reason")
        .count()
    )
    assert rows(reject_counts_df) == [("MALFORMED", 3), ("NO_ROUTE", 1)]


def test_republish_writes_compact_json_and_preserves_nulls(
    spark: SparkSession, tmp_path: Path
):
    reading = air(0, sensor_id='Ｓ"1\t', pm10=2e23, no2=None, event_time="noon")
    republish(make_dataframe(spark, AIR.name, [reading, reading]), AIR, str(tmp_path))
    (message,) = read_topic(spark, str(tmp_path), AIR.name).collect()
    assert message.msg_key == reading["sensor_id"]
    assert message.payload.decode() == (
        r'{"sensor_id":"Ｓ\"1\t","zone":"Z1","pm25":20.0,"pm10":2.0E23,"no2":null,"aqi":60,'
        '"timestamp":"noon"}'
    )
