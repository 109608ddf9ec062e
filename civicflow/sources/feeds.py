"""The four telemetry feeds and conversion between their JSON messages and typed records.

A decoded message has the same columns as a row of the feed's stored table, so every operator
works on both streaming and historical data.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from civicflow.functions.payloads import to_payload, with_parsed_fields

# Sort keys that put records in arrival order.
ARRIVAL_ORDER = ("arrived_at", "rec_id")

# Maps table columns to payload fields where the names differ.
_PAYLOAD_FIELD_NAMES = {"zone_id": "zone", "event_time": "timestamp"}


def get_payload_field_name(column: str) -> str:
    """Return the payload field name for a table column."""
    return _PAYLOAD_FIELD_NAMES.get(column, column)


@dataclass(frozen=True)
class Feed:
    """The telemetry feed for one device type. ``name`` is both its topic and its table name."""

    name: str
    device: str
    area: str
    measures: Mapping[str, str]

    @property
    def columns(self) -> dict[str, str]:
        """The names and types of the columns a device sends, in payload order."""
        return {
            self.device: "string",
            self.area: "string",
            **self.measures,
            "event_time": "string",
        }

    @property
    def schema(self) -> str:
        """The DDL schema of the feed's records."""
        columns_ddl = ", ".join(
            f"{name} {dtype}" for name, dtype in self.columns.items()
        )
        return f"rec_id bigint, {columns_ddl}, arrived_at timestamp"

    @property
    def payload_schema(self) -> str:
        """The DDL schema of the feed's JSON payloads."""
        return ", ".join(
            f"{get_payload_field_name(name)} {dtype}"
            for name, dtype in self.columns.items()
        )

    def payload(self, *extra_cols: str) -> Column:
        """Serialize a record to its device's JSON payload format, appending any extra columns."""
        return to_payload(
            *(col(name).alias(get_payload_field_name(name)) for name in self.columns),
            *extra_cols,
        )


BUS = Feed(
    "bus_gps",
    device="bus_id",
    area="route_id",
    measures={
        "lat": "double",
        "lon": "double",
        "speed_kmh": "int",
        "occupancy_pct": "int",
    },
)
SIGNALS = Feed(
    "traffic_signals",
    device="junction_id",
    area="zone_id",
    measures={"vehicle_count": "int", "avg_wait_sec": "int", "signal_phase": "string"},
)
AIR = Feed(
    "air_quality",
    device="sensor_id",
    area="zone_id",
    measures={"pm25": "double", "pm10": "double", "no2": "double", "aqi": "int"},
)
METERS = Feed(
    "smart_meters",
    device="meter_id",
    area="ward_id",
    measures={"kwh_reading": "double", "voltage": "double", "power_factor": "double"},
)
FEEDS = (BUS, SIGNALS, AIR, METERS)


def is_topic(*feeds: Feed) -> Column:
    """Return a predicate matching messages or decoded records from any of the given feeds."""
    return col("topic").isin([feed.name for feed in feeds])


def with_feed_columns(messages: DataFrame, *feeds: Feed) -> DataFrame:
    """Parse each message once and add ``rec_id``, the feeds' columns and ``is_object``."""
    column_types = {
        name: dtype for feed in feeds for name, dtype in feed.columns.items()
    }
    parsed = with_parsed_fields(
        messages,
        {get_payload_field_name(name): dtype for name, dtype in column_types.items()},
    )
    return parsed.select(
        *messages.columns,
        col("msg_id").alias("rec_id"),
        *(
            col("fields")[get_payload_field_name(name)].alias(name)
            for name in column_types
        ),
        col("fields").isNotNull().alias("is_object"),
    )


def decode(messages: DataFrame, *feeds: Feed) -> DataFrame:
    """Decode the feeds' messages into records with a ``topic``, dropping any that aren't JSON objects."""
    columns = dict.fromkeys(name for feed in feeds for name in feed.columns)
    return (
        with_feed_columns(messages.filter(is_topic(*feeds)), *feeds)
        .filter("is_object")
        .select("topic", "rec_id", *columns, "arrived_at")
    )


def device_id() -> Column:
    """Return the device ID of a decoded record from any feed."""
    return coalesce(*(when(is_topic(feed), col(feed.device)) for feed in FEEDS))


def area_id() -> Column:
    """Return the route, zone or ward ID of a decoded record from any feed."""
    return coalesce(*(when(is_topic(feed), col(feed.area)) for feed in FEEDS))
