"""Generate a small synthetic city dataset full of edge cases.

Timestamps fall on a ten-second grid around midnight and values sit at the rule thresholds, so ties
and exact boundaries are common. All corrupt values and payloads are synthetic test data.
"""

import random
from collections.abc import Callable, Iterator
from datetime import timedelta, timezone
from functools import cache

from civicflow.sources.feeds import AIR, BUS, METERS, SIGNALS, Feed
from tests.records import (
    air,
    make_signal_cycle,
    entry,
    make_meter_reading,
    make_planned_trip,
    position,
    raw,
    make_feed_message,
)

EDGE_CASE_STRINGS = (
    *(
        None,
        "",
        " ",
        "r1",
        "Z1 ",
        "Ｗ１",
        "x" * 2000,
        "12",
        "true",
        "null",
        "a/b=c%",
        "..",
    ),
    *(
        "__HIVE_DEFAULT_PARTITION__",
        'say "hi", \\',
        "two\nlines",
        "{brace}",
        "～",
        "🚌",
    ),
)
EDGE_CASE_TIMESTAMPS = (
    *(
        None,
        "",
        "soon",
        "2025",
        "10:30",
        "2025-10-01",
        "2025-10-01 00:00:00",
        "1759276800",
    ),
    *(
        "2025-02-30T00:00:00",
        "2025-10-01T24:00:00",
        "2025-10-01T00:00:60",
        "2025-10-01T00:00",
    ),
    *(
        "2025-10-01T00:00:00.1234567",
        "2025-10-01T00:00:00+0530",
        "2025-10-01T00:00:00Z\n",
    ),
    *("2000-01-01T00:00:00", "1969-12-31T23:59:59.5Z", "1500-03-01T12:00:00"),
    *("2999-01-01T00:00:00", "2025-10-01T20:00:00+20:00"),
)
_EDGE_CASE_VALUES = {
    "string": EDGE_CASE_STRINGS,
    "int": (None, None, 0, -1, 2**31 - 1, -(2**31)),
    "double": (
        None,
        None,
        0.0,
        -0.004,
        -18.5,
        18.0,
        19.0,
        73.0,
        74.0,
        90.0,
        378.5,
        4000.25,
    ),
}
_PAYLOAD_CORRUPTIONS: tuple[Callable[[bytes], bytes | None], ...] = (
    lambda payload: None,
    lambda payload: b"",
    lambda payload: payload[:-9],
    lambda payload: payload + b" tail",
    lambda payload: payload * 2,
    lambda payload: b"[" + payload + b"]",
    lambda payload: b" \n" + payload + b"\t",
    lambda payload: b"{}",
    lambda payload: payload.replace(b'": "', b'": "\xff', 1),
    lambda payload: payload.replace(b'"timestamp"', b'"Timestamp"'),
    lambda payload: payload.replace(b', "timestamp"', b'.5, "timestamp"'),
    lambda payload: b'{"diag": {"aqi": 900, "lat": [1, true]}, "ok": false, '
    + payload[1:],
)
_SECONDS_PER_DAY = 86_400


@cache
def odd_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate edge-case records for every table, keyed by table name."""
    rng = random.Random(seed)
    generators = (
        (BUS, _generate_bus_positions),
        (SIGNALS, _generate_signal_cycles),
        (AIR, _generate_air_readings),
        (METERS, _generate_meter_readings),
    )
    ids = iter(rng.sample([*range(-2000, 2000), *range(2**62, 2**62 + 500)], 4500))
    tables, messages = {}, []
    for feed, generate in generators:
        records = [
            record | {"rec_id": next(ids)}
            for record in _inject_data_quality_issues(rng, feed, generate(rng))
        ]
        tables[feed.name] = rng.sample(records, len(records))
        messages += [make_feed_message(feed, record) for record in records]
    tables[AIR.name] += rng.choices(tables[AIR.name], k=30)
    return tables | {
        "feed_messages": _generate_message_log(rng, messages, ids),
        "route_schedule": _generate_schedule_entries(rng),
        "trip_schedule": _generate_planned_trips(rng, tables[BUS.name]),
        "zone_profile": _generate_profiles(),
    }


def _generate_bus_positions(chance: random.Random) -> Iterator[dict]:
    for bus_index in range(9):
        route_id = f"R{bus_index % 3}"
        lat_steps = chance.randrange(3)
        for seconds in range(-900, 1500, chance.choice((20, 30, 60))):
            if 300 < seconds < 300 + 120 * bus_index:
                continue
            is_stopped = seconds % 600 < 200
            lat_steps += (
                0 if is_stopped else chance.choice((0, 1, 1, 2)) * (bus_index % 3)
            )
            coords = {
                "lat": round(18.505 + lat_steps / 1000, 5),
                "lon": round(73.495 + bus_index / 20000, 5),
            }
            if chance.random() < 0.01:
                coords = {"lat": coords["lon"], "lon": coords["lat"]}
            yield position(
                seconds,
                bus_id=f"B{bus_index}",
                route_id="R9" if bus_index == 4 and seconds > 0 else route_id,
                speed_kmh=0 if is_stopped else chance.choice((5, 10, 15, 40)),
                occupancy_pct=chance.choice((10, 79, 80, 118)),
                **coords,
            )


def _generate_signal_cycles(chance: random.Random) -> Iterator[dict]:
    for junction_index in range(8):
        for seconds in range(
            -1800, 1800 + junction_index * 1800, 120 if junction_index < 3 else 300
        ):
            wait_times = (
                (181, 181, 200, 250, 180)
                if seconds % 1800 < 1200
                else (20, 75, 76, 90, 91)
            )
            yield make_signal_cycle(
                seconds,
                junction_id=f"J{junction_index}",
                zone_id=f"Z{junction_index // 7 + 1}",
                vehicle_count=chance.randrange(4),
                avg_wait_sec=chance.choice(wait_times),
                signal_phase=chance.choice(("RED", "RED", "GREEN", "red")),
            )


def _generate_air_readings(chance: random.Random) -> Iterator[dict]:
    for sensor_index in range(8):
        seconds = -1800
        while seconds < 7200 + sensor_index * 600:
            seconds += chance.choice((60, 60, 60, 300, 300, 1200, 1210))
            yield air(
                seconds,
                sensor_id=f"S{sensor_index}",
                zone_id=f"Z{sensor_index % 3}",
                pm25=chance.choice((12.0, 150.0, 150.25, 240.5)),
                aqi=chance.choice((None, 0, 100, 150, 200, 300, 301, 400, 500, 501)),
            )


def _generate_meter_readings(chance: random.Random) -> Iterator[dict]:
    for _ in range(400):
        meter_index = chance.randrange(14)
        yield make_meter_reading(
            chance.choice((-8, -1, 0, 0)) * _SECONDS_PER_DAY
            + chance.randrange(12) * 300,
            meter_id=f"M{meter_index}",
            ward_id=chance.choice(("W1", "W1", "W1", "W2")),
            kwh_reading=chance.choice((0.25, 0.25, 0.5, 1.25, 0.0625, 30.0)),
            voltage=chance.choice((228.5, 230.0, 251.0)),
        )


def _inject_data_quality_issues(
    chance: random.Random, feed: Feed, records: Iterator[dict]
) -> Iterator[dict]:
    """Yield the records with mixed timestamp formats, edge-case values, delays and duplicates."""
    for record in records:
        timestamp = record["arrived_at"]
        tz = timezone(timedelta(minutes=chance.choice((0, 330, -480))))
        formatted_times = (
            timestamp.astimezone(tz).isoformat(),
            f"{timestamp:%FT%T}",
            f"{timestamp:%FT%T.0Z}",
        )
        record["event_time"] = chance.choice(
            formatted_times if chance.random() < 0.95 else EDGE_CASE_TIMESTAMPS
        )
        if chance.random() < 0.12:
            column, data_type = chance.choice(list(feed.columns.items()))
            record[column] = chance.choice(_EDGE_CASE_VALUES[data_type])
        for _ in range(chance.choice((1,) * 12 + (2, 4))):
            delay = chance.choice(
                (0,) * 20 + (-10, 0.000001, 10, 60, 90, 120, 310, 600, 900)
            )
            yield record | {"arrived_at": timestamp + timedelta(seconds=delay)}


def _generate_message_log(
    chance: random.Random, messages: list[dict], ids: Iterator[int]
) -> list[dict]:
    for topic in (
        *(text for text in EDGE_CASE_STRINGS if text is not None),
        "dlq",
        "BUS_GPS",
    ):
        messages.append(raw(topic, b'{"up": true}', msg_id=next(ids), msg_key=None))
    for message in messages:
        if chance.random() < 0.08:
            message["payload"] = chance.choice(_PAYLOAD_CORRUPTIONS)(message["payload"])
        if chance.random() < 0.03:
            message["arrived_at"] -= timedelta(
                days=chance.choice((0.85, 1, 7, 91, 400))
            )
    return chance.sample(messages, len(messages))


def _generate_schedule_entries(chance: random.Random) -> list[dict]:
    arrival_times = ("00:05:00", "23:50:00", "24:25:00", "late", None)
    return [
        entry(
            chance.choice((-_SECONDS_PER_DAY, -_SECONDS_PER_DAY, -900, 0, 600)),
            route_id=chance.choice(
                ("R0", "R0", "R1", "R1", "R7", chance.choice(EDGE_CASE_STRINGS))
            ),
            route_name=chance.choice(EDGE_CASE_STRINGS),
            scheduled_arrival_time=chance.choice(arrival_times),
        )
        for _ in range(40)
    ]


def _generate_planned_trips(chance: random.Random, positions: list[dict]) -> list[dict]:
    trips = []
    for destination in chance.sample(positions, 80):
        departure_sec = chance.choice((-900, -900, -600, 0))
        terminal_coords = {
            "terminal_lat": destination["lat"],
            "terminal_lon": destination["lon"],
        }
        keys = {column: destination[column] for column in ("bus_id", "route_id")}
        trips.append(
            make_planned_trip(
                departure_sec,
                departure_sec + chance.choice((-60, 600, 1800)),
                **terminal_coords,
                **keys,
            )
        )
    return [
        *trips,
        trips[0] | {"trip_id": -1},
        make_planned_trip(0, 600, scheduled_arrival=None),
    ]


def _generate_profiles() -> list[dict]:
    columns = ("zone_id", "zone_name", "population", "number_schools")
    profiles = [
        ("Z1", 'Old "Town", Süd', 2**31 - 1, 3),
        ("Z1", 'Old "Town", Süd', 2**31 - 1, 3),
        ("Z1", "", None, 9),
        ("Z2", None, None, None),
        ("Z8", "Far\nend", 10, 0),
        *((text, text, 5, 1) for text in EDGE_CASE_STRINGS),
    ]
    return [dict(zip(columns, profile)) for profile in profiles]
