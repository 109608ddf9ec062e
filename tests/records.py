"""Builders for small test tables. All generated records are synthetic."""

import itertools
import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from civicflow.sources.feeds import Feed, get_payload_field_name
from civicflow.sources.tables import SCHEMAS, get_table_path

BASE_TIME = datetime(2025, 10, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_id_counter = itertools.count(1)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after `BASE_TIME`."""
    return BASE_TIME + timedelta(seconds=seconds)


def position(seconds: float, **values: object) -> dict:
    """Build a bus position record with event time and arrival time set to ``at(seconds)``."""
    defaults = {"bus_id": "B1", "route_id": "R1", "lat": 18.5, "lon": 73.5}
    return _make_record(
        seconds, defaults | {"speed_kmh": 20, "occupancy_pct": 50} | values
    )


def make_signal_cycle(seconds: float, **values: object) -> dict:
    """Build a traffic signal cycle record."""
    defaults = {
        "junction_id": "J1",
        "zone_id": "Z1",
        "vehicle_count": 10,
        "avg_wait_sec": 30,
    }
    return _make_record(seconds, defaults | {"signal_phase": "RED"} | values)


def air(seconds: float, **values: object) -> dict:
    """Build an air quality reading."""
    defaults = {
        "sensor_id": "S1",
        "zone_id": "Z1",
        "pm25": 20.0,
        "pm10": 40.5,
        "no2": 9.0,
        "aqi": 60,
    }
    return _make_record(seconds, defaults | values)


def make_meter_reading(seconds: float, **values: object) -> dict:
    """Build a smart meter reading."""
    defaults = {"meter_id": "M1", "ward_id": "W1", "kwh_reading": 1.0, "voltage": 230.0}
    return _make_record(seconds, defaults | {"power_factor": 0.9} | values)


def entry(seconds: float, **values: object) -> dict:
    """Build a route schedule entry with ``loaded_at`` set to ``at(seconds)``."""
    defaults = {
        "route_id": "R1",
        "route_name": "Ring",
        "scheduled_arrival_time": "00:30:00",
    }
    return (
        defaults
        | {"entry_id": next(_id_counter), "terminal": "North", "loaded_at": at(seconds)}
        | values
    )


def make_planned_trip(
    departure_sec: float, arrival_sec: float, **values: object
) -> dict:
    """Build a trip schedule record."""
    defaults = {
        "trip_id": next(_id_counter),
        "route_id": "R1",
        "bus_id": "B1",
        "terminal": "North",
    }
    timestamps = {
        "scheduled_departure": at(departure_sec),
        "scheduled_arrival": at(arrival_sec),
    }
    return defaults | timestamps | {"terminal_lat": 18.6, "terminal_lon": 73.5} | values


def raw(
    topic: str, payload: bytes | None, seconds: float = 0, **values: object
) -> dict:
    """Build a raw log message."""
    msg_id = next(_id_counter)
    metadata = {"msg_id": msg_id, "partition_no": msg_id % 3, "log_offset": msg_id}
    return (
        metadata
        | {"topic": topic, "payload": payload, "arrived_at": at(seconds)}
        | values
    )


def make_feed_message(feed: Feed, record: dict) -> dict:
    """Serialize a record as the raw message its device would have sent."""
    payload = json.dumps(
        {get_payload_field_name(name): record[name] for name in feed.columns}
    ).encode()
    metadata = {"msg_id": record["rec_id"], "arrived_at": record["arrived_at"]}
    return raw(feed.name, payload, msg_key=record[feed.device], **metadata)


def make_arrow_table(table_name: str, records: Iterable[dict]) -> pa.Table:
    """Convert records to an Arrow table using the named table's schema."""
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        list(records), pa.schema((n, _ARROW_TYPES[t]) for n, t in columns)
    )


def make_dataframe(
    spark: SparkSession, table_name: str, records: Iterable[dict]
) -> DataFrame:
    """Convert records to a DataFrame using the named table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, records))


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every table to ``data_dir`` as Parquet, leaving unspecified tables empty."""
    data_dir.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, ())),
            get_table_path(str(data_dir), table_name),
        )
    return str(data_dir)


def _make_record(seconds: float, values: dict) -> dict:
    timestamps = {"event_time": at(seconds).isoformat(), "arrived_at": at(seconds)}
    return {"rec_id": next(_id_counter)} | timestamps | values
