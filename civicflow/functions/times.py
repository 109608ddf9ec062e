"""UTC time arithmetic, independent of the session time zone. Durations are in seconds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_from_unix_date,
    format_string,
    lit,
    pmod,
    replace,
    substring,
    timestamp_micros,
    unix_micros,
    when,
)

from civicflow.functions.columns import (
    ColumnOrName,
    as_column,
    floor_div,
    with_column_evaluated_once,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_ISO_DATE_TIME = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"


def parse_event_time(text: ColumnOrName) -> Column:
    """Parse a device's ISO-8601 timestamp, assuming UTC if it has no offset; null if invalid.

    The format is validated first because a plain cast also accepts ``2025`` or ``10:30``.
    """
    text = as_column(text)
    has_offset = text.endswith("Z") | substring(text, -6, 1).isin("+", "-")
    parsed_ts = (
        when(has_offset, text).otherwise(concat(text, lit("Z"))).try_cast("timestamp")
    )
    # The cast rejects offsets beyond 18 hours, so parse those as UTC and subtract the offset.
    offset = substring(text, -6, 6)
    unadjusted_ts = replace(text, offset, lit("Z")).try_cast("timestamp")
    adjusted_ts = unadjusted_ts - offset.try_cast("interval hour to minute")
    return when(text.rlike(_ISO_DATE_TIME), coalesce(parsed_ts, adjusted_ts))


def with_reading_time(df: DataFrame) -> DataFrame:
    """Add ``reading_time``, the parsed ``event_time``, which is null where parsing fails."""
    return with_column_evaluated_once(
        df, "reading_time", parse_event_time("event_time")
    )


def filter_valid_event_time(df: DataFrame) -> DataFrame:
    """Keep the records with a parseable ``event_time``, and add it as ``reading_time``."""
    return with_reading_time(df).filter(col("reading_time").isNotNull())


def min_timestamp() -> Column:
    """Return a sentinel timestamp before any arrival, for rows that represent all prior history."""
    return lit("0001-01-01T00:00:00Z").cast("timestamp")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional seconds from ``start`` to ``end``."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def add_seconds(timestamp: ColumnOrName, seconds: Column | int) -> Column:
    """Add a whole number of seconds to the timestamp."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def period_index(timestamp: ColumnOrName, period_sec: int) -> Column:
    """Return the index of the period containing the timestamp, counted from the epoch."""
    return floor_div(unix_micros(timestamp), period_sec * MICROS_PER_SECOND)


def micros_into_period(timestamp: ColumnOrName, period_sec: int) -> Column:
    """Return the microseconds since the start of the period containing the timestamp."""
    return pmod(unix_micros(timestamp), lit(period_sec * MICROS_PER_SECOND))


def period_start(timestamp: ColumnOrName, period_sec: int) -> Column:
    """Truncate the timestamp to the start of its period."""
    return timestamp_micros(
        unix_micros(timestamp) - micros_into_period(timestamp, period_sec)
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the timestamp's UTC date."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def hour_of_day(timestamp: ColumnOrName) -> Column:
    """Return the timestamp's UTC hour, from 0 to 23."""
    return pmod(period_index(timestamp, HOUR), lit(24)).cast("int")


def format_utc(timestamp: ColumnOrName) -> Column:
    """Format the timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    minute, second = (
        pmod(period_index(timestamp, period_sec), lit(60)) for period_sec in (MINUTE, 1)
    )
    time_of_day = format_string(
        " %02d:%02d:%02d", hour_of_day(timestamp), minute, second
    )
    return concat(utc_date(timestamp).cast("string"), time_of_day)
