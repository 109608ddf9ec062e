"""End-to-end CLI tests, from argument parsing to output files."""

from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from civicflow import catalog
from civicflow.cli import main
from civicflow.sources.feeds import AIR, BUS
from civicflow.sources.messages import read_topic
from civicflow.sources.tables import get_table_path
from civicflow.upkeep import corrections, retention
from tests.records import (
    air,
    entry,
    make_meter_reading,
    position,
    make_feed_message,
    write_tables,
)


@pytest.fixture
def data(tmp_path: Path) -> str:
    """Create a data directory with single-record typed tables and two raw log messages."""
    return write_tables(
        tmp_path / "data",
        feed_messages=[
            make_feed_message(AIR, air(0, aqi=250)),
            make_feed_message(BUS, position(0)),
        ],
        air_quality=[air(0)],
        bus_gps=[position(0)],
        smart_meters=[make_meter_reading(0)],
        route_schedule=[entry(0)],
    )


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")


def run(command: str, **options: object) -> None:
    main([*command.split(), *(f"--{name}={value}" for name, value in options.items())])


@pytest.mark.parametrize("job", catalog.discover_streaming_jobs())
def test_stream_requires_source_output_and_checkpoint(
    job: str, capsys: pytest.CaptureFixture
):
    with pytest.raises(SystemExit):
        run(f"stream {job}")
    assert "required: --source, --output, --checkpoint" in capsys.readouterr().err


def test_stream_accepts_threshold_overrides_and_job_options(
    spark: SparkSession, data: str, output: str
):
    paths = {"source": get_table_path(data, "feed_messages"), "output": output}
    common_options = paths | {"checkpoint": f"{output}-checkpoint", "mode": "catch-up"}
    topic_override = "--write-topic alerts.incidents=smog"
    run(
        f"stream sla_processor {topic_override}",
        limit="emergency_aqi=200",
        **common_options,
    )
    run(
        "stream route_enrichment",
        schedule=get_table_path(data, "route_schedule"),
        **common_options,
    )
    for topic in ("smog", "transit.enriched_gps"):
        assert read_topic(spark, output, topic).count() == 1


def test_report_prints_to_stdout_or_writes_parquet(
    spark: SparkSession, data: str, output: str, capsys: pytest.CaptureFixture
):
    run("report ward_energy", data=data)
    assert "2025-10-01 00:15:00" in capsys.readouterr().out
    run("report ward_energy", data=data, output=output)
    assert spark.read.parquet(output).first().ward_id == "W1"


@pytest.mark.parametrize(
    ("command", "source", "table"),
    [
        ("load-schedule", "route_schedule", "route_schedule"),
        ("rebuild-energy", "smart_meters", "ward_energy_history"),
        ("merge-corrections", "smart_meters", "corrected_energy"),
        ("fill-gaps", "smart_meters", "meter_series"),
        ("sketch-meters", "smart_meters", "meter_sketches"),
        ("merge-routes", "bus_gps", "bus_route_history"),
    ],
)
def test_repeated_load_exports_without_duplicates(
    spark: SparkSession, data: str, output: str, command: str, source: str, table: str
):
    for _ in range(2):
        run(command, source=get_table_path(data, source), output=output)
    run(f"export {table}", source=output, output=f"{output}-copy")
    assert spark.read.parquet(f"{output}-copy").count() == 1


def test_compact_merges_table_files(
    spark: SparkSession, data: str, output: str, capsys: pytest.CaptureFixture
):
    for _ in range(2):
        run(
            "merge-corrections",
            source=get_table_path(data, "smart_meters"),
            output=output,
        )
    run("compact meter_ledger", output=output)
    assert len(corrections.ledger_table(spark, output).read().inputFiles()) == 1
    assert "No space was freed yet" in capsys.readouterr().out
    assert len(list(Path(output, "meter_ledger/_replaced").glob("*.parquet"))) == 2


def test_expire_applies_retention_periods_as_of_given_time(
    spark: SparkSession, data: str, output: str, capsys: pytest.CaptureFixture
):
    run("archive", source=get_table_path(data, "feed_messages"), output=output)
    run(
        "expire --keep bus_gps=9 --keep air_quality=2",
        store=output,
        now="2025-10-05T00:00Z",
    )
    assert retention.get_message_archive(spark, output).read().select(
        "topic"
    ).collect() == [("bus_gps",)]
    assert spark.read.parquet(output).count() == 1
    assert (
        f"No space was freed yet: deleting {output}/_replaced"
        in capsys.readouterr().out
    )


def test_republish_writes_feed_to_topic(spark: SparkSession, data: str, output: str):
    run("republish bus_gps", source=get_table_path(data, "bus_gps"), output=output)
    assert read_topic(spark, output, "bus_gps").first().msg_key == "B1"
