"""Run the city telemetry jobs: streaming jobs, batch reports, and table maintenance."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from civicflow import catalog
from civicflow.session import create_local_session
from civicflow.sources.feeds import FEEDS
from civicflow.sources.loads import split_into_daily_loads
from civicflow.sources.partitioned import ParquetTable
from civicflow.sources.tables import read_parquet
from civicflow.streaming import (
    active_devices,
    energy_dashboard,
    fleet_map,
    traffic_dashboard,
    trip_log,
)
from civicflow.streaming.runtime import Job, Mode, wait_for
from civicflow.thresholds import Thresholds
from civicflow.upkeep import (
    corrections,
    energy_history,
    gap_fill,
    meter_counts,
    republish,
    retention,
    route_history,
    schedule,
    schedule_import,
)

Arguments = argparse.Namespace
Subparsers = argparse._SubParsersAction

# Maps each table that a job maintains in its output folder to the function that opens it.
STORED_TABLES: dict[str, Callable[[SparkSession, str], ParquetTable]] = {
    "active_devices": active_devices.devices_table,
    "bus_route_history": route_history.assignment_table,
    "bus_trips": trip_log.trip_table,
    "corrected_energy": corrections.summary_table,
    "fleet_latest": fleet_map.fleet_table,
    "meter_ledger": corrections.ledger_table,
    "meter_outages": gap_fill.outage_table,
    "meter_series": gap_fill.series_table,
    "meter_sketches": meter_counts.sketch_table,
    "route_schedule": schedule.schedule_table,
    "schedule_rejects": schedule_import.rejects_table,
    "ward_energy_history": energy_history.energy_history,
    "ward_energy_live": energy_dashboard.dashboard_table,
    "zone_traffic": traffic_dashboard.dashboard_table,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, either locally or on the cluster that ``spark-submit`` provides."""
    arguments = _build_parser().parse_args(argv)
    # With fair scheduling, an urgent query's tasks do not queue behind those of another pool.
    settings = {"spark.scheduler.mode": "FAIR"}
    if arguments.local:
        spark = create_local_session(arguments.local, settings=settings)
    else:
        spark = (
            SparkSession.builder.appName("civicflow").config(map=settings).getOrCreate()
        )
    arguments.run(spark, arguments)


def _run_stream(spark: SparkSession, arguments: Arguments) -> None:
    values = vars(arguments) | {"limits": Thresholds(**dict(arguments.limit))}
    values |= {name: dict(values[name]) for name in ("source_names", "output_names")}
    job = Job(**{field.name: values[field.name] for field in fields(Job)})
    start = arguments.module.start
    options = {option.name: values[option.name] for option in _get_job_options(start)}
    wait_for(
        start(spark, job, **options),
        getattr(arguments.module, "INDEPENDENT_QUERIES", False),
    )


def _run_report(spark: SparkSession, arguments: Arguments) -> None:
    _write_or_show(arguments.query(spark, arguments.data), arguments.output)


def _export_table(spark: SparkSession, arguments: Arguments) -> None:
    """Show a job's output table, or export its rows to a new folder."""
    _write_or_show(
        STORED_TABLES[arguments.table](spark, arguments.source).read(), arguments.output
    )


def _load_schedule(spark: SparkSession, entries: DataFrame, output: str) -> None:
    """Upsert schedule entries into the table that route enrichment reads."""
    schedule.upsert_schedule_entries(schedule.schedule_table(spark, output), entries)


def _import_schedule(spark: SparkSession, arguments: Arguments) -> None:
    """Import CSV files into the table that route enrichment reads, and count the outcomes."""
    report = schedule_import.import_schedule(spark, arguments.source, arguments.output)
    report.groupBy("outcome").count().show()


def _fill_gaps(spark: SparkSession, readings: DataFrame, output: str) -> None:
    """Write each meter's series with missing readings imputed, and the remaining outages."""
    gap_fill.fill_gaps(readings, output)


def _rebuild_energy(spark: SparkSession, readings: DataFrame, output: str) -> None:
    """Rebuild the energy history for the dates and wards that the readings cover."""
    energy_history.rebuild_history_partitions(
        energy_history.energy_history(spark, output), readings
    )


def _merge_corrections(spark: SparkSession, readings: DataFrame, output: str) -> None:
    """Merge a batch of late, duplicate and corrected readings into the ward summaries."""
    corrections.merge_meter_readings(readings, output)


def _update_meter_sketches(
    spark: SparkSession, readings: DataFrame, output: str
) -> None:
    """Merge a batch of readings into the daily meter sketches."""
    meter_counts.upsert_meter_sketches(
        meter_counts.sketch_table(spark, output), readings
    )


def _merge_routes(spark: SparkSession, positions: DataFrame, output: str) -> None:
    """Merge new positions into each bus's route history."""
    table = route_history.assignment_table(spark, output)
    for _, daily_df in split_into_daily_loads(positions, "arrived_at"):
        route_history.merge_bus_positions(table, daily_df)


def _archive_messages(spark: SparkSession, messages: DataFrame, output: str) -> None:
    """Add raw messages to an archive that supports retention-based expiry."""
    retention.archive(retention.get_message_archive(spark, output), messages)


def _expire_archive(spark: SparkSession, arguments: Arguments) -> None:
    """Expire archived messages according to each topic's retention period."""
    store = retention.get_message_archive(spark, arguments.store)
    report = retention.expire(
        store, arguments.now, retention.RETENTION_DAYS | dict(arguments.keep)
    )
    report.orderBy("expired", ascending=False).show(truncate=False)
    _print_reclaimable_space(store)


def _compact_table(spark: SparkSession, arguments: Arguments) -> None:
    """Compact the small files that appends have left in a table."""
    table = STORED_TABLES[arguments.table](spark, arguments.output)
    table.compact()
    _print_reclaimable_space(table)


def _republish_feed(spark: SparkSession, arguments: Arguments) -> None:
    """Republish a feed from its stored records."""
    feed = next(feed for feed in FEEDS if feed.name == arguments.feed)
    republish.republish(
        read_parquet(spark, arguments.source, feed.name), feed, arguments.output
    )


def _run_batch_load(spark: SparkSession, arguments: Arguments) -> None:
    arguments.apply(
        spark, read_parquet(spark, arguments.source, arguments.table), arguments.output
    )


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=False)


def _print_reclaimable_space(table: ParquetTable) -> None:
    folder, size = table.set_aside()
    if size:
        print(
            f"No space was freed yet: deleting {folder} frees {size} bytes of replaced files."
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="civicflow", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    _add_stream_commands(commands.add_parser("stream", help="Run a streaming job."))
    _add_report_commands(
        commands.add_parser("report", help="Run a query over a folder of tables.")
    )
    _add_maintenance_commands(commands)
    return parser


def _add_stream_commands(parser: argparse.ArgumentParser) -> None:
    jobs = parser.add_subparsers(required=True, metavar="JOB")
    for name, module in catalog.discover_streaming_jobs().items():
        job = _add_command(jobs, name, module, run=_run_stream, module=module)
        job.add_argument(
            "--source", required=True, help="a Parquet path or kafka://host:port"
        )
        job.add_argument(
            "--output", required=True, help="the folder for tables and messages"
        )
        job.add_argument(
            "--checkpoint", required=True, help="the folder to resume from"
        )
        job.add_argument(
            "--brokers", help="publish messages to kafka://host:port instead"
        )
        modes = "|".join(mode.value for mode in Mode)
        job.add_argument("--mode", type=Mode, default=Job.mode, metavar=modes)
        job.add_argument("--interval-sec", type=int, default=Job.interval_sec)
        job.add_argument(
            "--batch-limit", type=int, help="most files or Kafka records per batch"
        )
        job.add_argument(
            "--from-end", action="store_true", help="skip what the log already holds"
        )
        job.add_argument(
            "--limit",
            type=_parse_limit,
            action="append",
            default=[],
            metavar="NAME=VALUE",
        )
        for flag, dest in (
            ("--read-topic", "source_names"),
            ("--write-topic", "output_names"),
        ):
            job.add_argument(
                flag,
                dest=dest,
                type=_parse_topic_rename,
                action="append",
                default=[],
                metavar="TOPIC=NAME",
            )
        for option in _get_job_options(module.start):
            job.add_argument(
                f"--{option.name.replace('_', '-')}",
                type=option.annotation,
                required=option.default is option.empty,
                default=option.default,
            )


def _add_report_commands(parser: argparse.ArgumentParser) -> None:
    reports = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in sorted(catalog.discover_queries().items()):
        report = _add_command(reports, name, query, run=_run_report, query=query)
        report.add_argument(
            "--data", required=True, help="the folder with the <table>.parquet"
        )
        report.add_argument(
            "--output", help="a new folder for the result; else its top is shown"
        )


def _add_maintenance_commands(commands: Subparsers) -> None:
    for name, table, load_fn in (
        ("load-schedule", "route_schedule", _load_schedule),
        ("rebuild-energy", "smart_meters", _rebuild_energy),
        ("merge-corrections", "smart_meters", _merge_corrections),
        ("fill-gaps", "smart_meters", _fill_gaps),
        ("sketch-meters", "smart_meters", _update_meter_sketches),
        ("merge-routes", "bus_gps", _merge_routes),
        ("archive", "feed_messages", _archive_messages),
    ):
        load_cmd = _add_command(
            commands, name, load_fn, run=_run_batch_load, table=table, apply=load_fn
        )
        load_cmd.add_argument(
            "--source", required=True, help=f"Parquet with the columns of {table}"
        )
        load_cmd.add_argument(
            "--output", required=True, help="the folder that keeps the table"
        )

    import_cmd = _add_command(
        commands, "import-schedule", _import_schedule, run=_import_schedule
    )
    import_cmd.add_argument(
        "--source", required=True, help="a CSV file or a folder of them"
    )
    import_cmd.add_argument(
        "--output", required=True, help="the folder that keeps the table"
    )

    expire_cmd = _add_command(commands, "expire", _expire_archive, run=_expire_archive)
    expire_cmd.add_argument("--store", required=True, help="the archive's folder")
    expire_cmd.add_argument(
        "--now", type=datetime.fromisoformat, default=datetime.now(UTC)
    )
    expire_cmd.add_argument(
        "--keep",
        type=_parse_retention,
        action="append",
        default=[],
        metavar="TOPIC=DAYS",
    )

    compact_cmd = _add_command(commands, "compact", _compact_table, run=_compact_table)
    compact_cmd.add_argument("table", choices=STORED_TABLES)
    compact_cmd.add_argument(
        "--output", required=True, help="the output folder of the table's job"
    )

    export_cmd = _add_command(commands, "export", _export_table, run=_export_table)
    export_cmd.add_argument("table", choices=STORED_TABLES)
    export_cmd.add_argument(
        "--source", required=True, help="the output folder of the table's job"
    )
    export_cmd.add_argument(
        "--output", help="a new folder for the rows; else their top is shown"
    )

    republish_cmd = _add_command(
        commands, "republish", _republish_feed, run=_republish_feed
    )
    republish_cmd.add_argument("feed", choices=[feed.name for feed in FEEDS])
    republish_cmd.add_argument(
        "--source", required=True, help="Parquet with the feed's records"
    )
    republish_cmd.add_argument(
        "--output", required=True, help="a folder or kafka://host:port"
    )


def _add_command(
    commands: Subparsers, name: str, doc_source: object, **defaults: object
) -> argparse.ArgumentParser:
    docstring = inspect.getdoc(doc_source)
    command = commands.add_parser(
        name, help=docstring.splitlines()[0], description=docstring
    )
    command.set_defaults(**defaults)
    return command


def _get_job_options(start_fn: Callable) -> list[inspect.Parameter]:
    """Return the parameters of a job's ``start`` that follow the session and the `Job`."""
    return list(inspect.signature(start_fn).parameters.values())[2:]


def _parse_limit(text: str) -> tuple[str, float]:
    name, _, value = text.partition("=")
    field_types = {field.name: field.type for field in fields(Thresholds)}
    if name not in field_types:
        raise argparse.ArgumentTypeError(f"{name} is none of {', '.join(field_types)}")
    return name, field_types[name](value)


def _parse_topic_rename(text: str) -> tuple[str, str]:
    topic, name = text.split("=")
    return topic, name


def _parse_retention(text: str) -> tuple[str, float]:
    topic, _, days = text.rpartition("=")
    return topic, float(days)
