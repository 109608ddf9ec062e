"""Reference implementations of the queries in DuckDB SQL, written for clarity instead of scale.

The tests compare each query's result with its reference SQL. Each statement is stored in a
``.sql`` file next to the query's module and may use the CTEs defined here, in which times are
UTC timestamps without a time zone and ``ts`` is the parsed event time.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_EVENT_TIME_SQL = r"""
CASE WHEN regexp_full_match(event_time,
         '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
         || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
     THEN make_timestamp(epoch_us(try_cast(
         event_time || if(regexp_matches(event_time, '(Z|[+-]\d\d:\d\d)$'), '', 'Z')
         AS timestamptz)))
END"""

_RECORDS_SQL = f"""
SELECT * REPLACE (make_timestamp(epoch_us(arrived_at)) AS arrived_at), {_EVENT_TIME_SQL} AS ts FROM """

_MESSAGES_SQL = r"""
SELECT * REPLACE (make_timestamp(epoch_us(arrived_at)) AS arrived_at),
       try(decode(payload)) AS text,
       CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS body
FROM feed_messages"""

_VALIDATION_SQL = """
SELECT *, CASE WHEN body IS NULL THEN 'INVALID_JSON_FORMAT'
               WHEN topic = 'bus_gps' AND lat BETWEEN 18 AND 19 AND lon BETWEEN 73 AND 74 THEN NULL
               WHEN topic = 'bus_gps' THEN 'IMPOSSIBLE_GEO_COORDINATES'
               WHEN aqi IS NULL OR pm25 IS NULL THEN 'NULL_METRIC_VALUE'
               WHEN aqi NOT BETWEEN 0 AND 500 THEN 'OUT_OF_RANGE_AQI'
          END AS error_reason
FROM (SELECT *, {numbers} FROM messages WHERE topic IN ('air_quality', 'bus_gps'))"""

_JAM_RUNS_SQL = """
SELECT *, count(*) FILTER (avg_wait_sec > 180)
          OVER (PARTITION BY junction_id, run ORDER BY arrived_at, rec_id) AS cycles
FROM (SELECT *, count(*) FILTER (avg_wait_sec IS NULL OR avg_wait_sec <= 180)
                OVER (PARTITION BY junction_id ORDER BY arrived_at, rec_id) AS run
      FROM {signals} WHERE junction_id IS NOT NULL)"""

_BUNCHING_RUNS_SQL = """
WITH placed AS (
    SELECT *, row_number() OVER (ORDER BY arrived_at, rec_id) AS n FROM {positions}
    WHERE bus_id IS NOT NULL AND route_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
), seen AS (
    SELECT *, min(n) OVER one_bus AS first_n, lead(n) OVER one_bus AS next_n
    FROM placed WINDOW one_bus AS (PARTITION BY route_id, bus_id ORDER BY n)
), pairs AS (
    SELECT a.n, b.bus_id, b.first_n,
           2 * 6371000 * asin(sqrt(least(1, abs(
               pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat))
               * pow(sin(radians(b.lon - a.lon) / 2), 2))))) AS metres
    FROM placed a JOIN seen b ON a.route_id = b.route_id
    WHERE a.bus_id <> b.bus_id AND b.n < a.n AND coalesce(b.next_n > a.n, true)
      AND a.arrived_at < b.arrived_at + INTERVAL 120 SECOND
), nearby AS (
    SELECT n, arg_min(bus_id, first_n) AS other_bus_id, arg_min(metres, first_n) AS distance_m,
           count(*) AS close_buses
    FROM pairs WHERE metres <= 200 GROUP BY n
), marked AS (
    SELECT *, count(*) FILTER (close_buses IS NULL) OVER (PARTITION BY route_id ORDER BY n) AS run
    FROM placed LEFT JOIN nearby USING (n)
)
SELECT *, arrived_at >= min(arrived_at) OVER (PARTITION BY route_id, run) + INTERVAL 300 SECOND
          AS bunched
FROM marked WHERE close_buses IS NOT NULL"""

_AIR_WINDOWS_SQL = """
SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(back) AS window_start,
       window_start + INTERVAL 10 MINUTE AS window_end
FROM (SELECT *, unnest([0, 5]) AS back FROM {readings} WHERE ts IS NOT NULL)"""

_BUS_CELLS_SQL = """
SELECT *, 'ZONE-' || ({lat} / 100)::varchar || '-' || ({lon} / 100)::varchar AS cell_name,
       {lat} AS cell_lat, {lon} AS cell_lon, {fine_lat} AS fine_lat, {fine_lon} AS fine_lon,
       lat BETWEEN 18 AND 19 AND lon BETWEEN 73 AND 74 AS in_city
FROM ({positions})"""

_JSON_TYPES = {
    "varchar": "'VARCHAR'",
    "int": "'BIGINT', 'UBIGINT'",
    "double": "'BIGINT', 'UBIGINT', 'DOUBLE'",
}


def has_sql(query: Callable) -> bool:
    """Return whether the query has reference SQL. Approximate queries and ML models have none."""
    return _get_sql_path(query).exists()


def load_sql(query: Callable) -> str:
    """Load a query's SQL with the CTEs it needs. Expects views named after the source tables."""
    return prepend_ctes(_get_sql_path(query).read_text())


def prepend_ctes(statement: str) -> str:
    """Prepend the shared CTEs that a statement depends on, directly or transitively."""
    required_ctes: list[str] = []
    for name, sql in reversed(_build_ctes().items()):
        if any(
            re.search(rf"(FROM|JOIN) {name}\b", text)
            for text in (statement, *required_ctes)
        ):
            required_ctes.insert(0, f"{name} AS ({sql})")
    cte_sql = ",\n".join(required_ctes)
    return (
        f"WITH {cte_sql}\nSELECT * FROM (\n{statement})" if required_ctes else statement
    )


def _get_sql_path(query: Callable) -> Path:
    return Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")


def _build_json_fields_sql(sql_type: str, *names: str, **aliases: str) -> str:
    return ", ".join(
        f"CASE WHEN json_type(body, '$.{field}') IN ({_JSON_TYPES[sql_type]}) "
        f"THEN try_cast(json_extract_string(body, '$.{field}') AS {sql_type}) END AS {column}"
        for column, field in ({name: name for name in names} | aliases).items()
    )


def _build_decode_sql(topic: str, *fields: str) -> str:
    columns = ", ".join(
        [*fields, _build_json_fields_sql("varchar", event_time="timestamp")]
    )
    return (
        f"{_RECORDS_SQL}(SELECT msg_id AS rec_id, arrived_at, {columns} "
        f"FROM messages WHERE topic = '{topic}' AND body IS NOT NULL)"
    )


def _build_cells_sql(positions_sql: str) -> str:
    def build_cell_index_sql(axis: str, scale: int) -> str:
        scaled = f"({axis}::varchar::decimal(30, 18) * {scale})"
        is_tie = f"abs({scaled} % 1) = 0.5"
        return f"if({is_tie}, 2 * round({scaled} * 0.5), round({scaled}))::bigint"

    coarse_indices = {axis: build_cell_index_sql(axis, 100) for axis in ("lat", "lon")}
    fine_indices = {
        f"fine_{axis}": build_cell_index_sql(axis, 10_000) for axis in ("lat", "lon")
    }
    return _BUS_CELLS_SQL.format(
        positions=positions_sql, **coarse_indices, **fine_indices
    )


def _build_ctes() -> dict[str, str]:
    return {
        "bus": _build_cells_sql(_RECORDS_SQL + "bus_gps"),
        "signals": _RECORDS_SQL + "traffic_signals",
        "air_rows": _RECORDS_SQL + "air_quality",
        "air": "SELECT DISTINCT * FROM air_rows",
        "meters": _RECORDS_SQL + "smart_meters",
        "entries": (
            "SELECT * REPLACE (make_timestamp(epoch_us(loaded_at)) AS loaded_at) "
            "FROM route_schedule WHERE route_id IS NOT NULL"
        ),
        "schedule": (
            "SELECT * FROM entries QUALIFY row_number() "
            "OVER (PARTITION BY route_id ORDER BY loaded_at DESC, entry_id DESC) = 1"
        ),
        "messages": _MESSAGES_SQL,
        "verdicts": _VALIDATION_SQL.format(
            numbers=_build_json_fields_sql("double", "aqi", "pm25", "lat", "lon")
        ),
        "bus_messages": _build_cells_sql(
            _build_decode_sql(
                "bus_gps",
                _build_json_fields_sql("varchar", "bus_id", "route_id"),
                _build_json_fields_sql("double", "lat", "lon"),
                _build_json_fields_sql("int", "speed_kmh", "occupancy_pct"),
            )
        ),
        "signal_messages": _build_decode_sql(
            "traffic_signals",
            _build_json_fields_sql(
                "varchar", "junction_id", "signal_phase", zone_id="zone"
            ),
            _build_json_fields_sql("int", "vehicle_count", "avg_wait_sec"),
        ),
        "air_messages": _build_decode_sql(
            "air_quality",
            _build_json_fields_sql("varchar", "sensor_id", zone_id="zone"),
            _build_json_fields_sql("double", "pm25", "pm10", "no2"),
            _build_json_fields_sql("int", "aqi"),
        ),
        "meter_messages": _build_decode_sql(
            "smart_meters",
            _build_json_fields_sql("varchar", "meter_id", "ward_id"),
            _build_json_fields_sql("double", "kwh_reading", "voltage", "power_factor"),
        ),
        "jam_runs": _JAM_RUNS_SQL.format(signals="signals"),
        "message_jam_runs": _JAM_RUNS_SQL.format(signals="signal_messages"),
        "bunch_runs": _BUNCHING_RUNS_SQL.format(positions="bus"),
        "message_bunch_runs": _BUNCHING_RUNS_SQL.format(positions="bus_messages"),
        "air_in_windows": _AIR_WINDOWS_SQL.format(readings="air"),
        "air_rows_in_windows": _AIR_WINDOWS_SQL.format(readings="air_rows"),
        "air_messages_in_windows": _AIR_WINDOWS_SQL.format(readings="air_messages"),
    }
