"""Validation of air and bus messages, the two feeds that drive alerts and the public map."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from civicflow.functions.columns import (
    ColumnOrName,
    as_column,
    null_as_false,
    with_column_evaluated_once,
)
from civicflow.functions.payloads import with_parsed_fields
from civicflow.sources.feeds import AIR, BUS, is_topic
from civicflow.thresholds import DEFAULTS, Thresholds

VALIDATED_FEEDS = (AIR, BUS)

# Dead-letter error reasons, in the order they are checked.
INVALID_JSON = "INVALID_JSON_FORMAT"
NULL_METRIC = "NULL_METRIC_VALUE"
AQI_OUT_OF_RANGE = "OUT_OF_RANGE_AQI"
IMPOSSIBLE_GEO = "IMPOSSIBLE_GEO_COORDINATES"


def is_valid_aqi(limits: Thresholds = DEFAULTS, aqi: ColumnOrName = "aqi") -> Column:
    """Check whether an AQI value is within the valid range."""
    return as_column(aqi).between(limits.min_aqi, limits.max_aqi)


def is_in_city(
    limits: Thresholds = DEFAULTS, lat: ColumnOrName = "lat", lon: ColumnOrName = "lon"
) -> Column:
    """Check whether a position is within the city's bounding box."""
    return as_column(lat).between(limits.min_lat, limits.max_lat) & as_column(
        lon
    ).between(limits.min_lon, limits.max_lon)


def validate_messages(
    messages_df: DataFrame, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Return the air and bus messages with an ``error_reason`` column, which is null if valid.

    Also adds the payload ``text`` and a ``fields`` struct of the validated values. Any JSON number
    is accepted here, including a fractional AQI that the typed feed schema would reject.
    """
    field_types = dict.fromkeys(("aqi", "pm25", "lat", "lon"), "double")
    parsed_df = with_parsed_fields(
        messages_df.filter(is_topic(*VALIDATED_FEEDS)), field_types
    )
    fields = col("fields")
    in_city = null_as_false(is_in_city(limits, fields["lat"], fields["lon"]))
    error_reason = (
        when(fields.isNull(), INVALID_JSON)
        .when(
            is_topic(AIR) & (fields["aqi"].isNull() | fields["pm25"].isNull()),
            NULL_METRIC,
        )
        .when(is_topic(AIR) & ~is_valid_aqi(limits, fields["aqi"]), AQI_OUT_OF_RANGE)
        .when(is_topic(BUS) & ~in_city, IMPOSSIBLE_GEO)
    )
    return with_column_evaluated_once(parsed_df, "error_reason", error_reason)


def dead_letters(messages_df: DataFrame, limits: Thresholds = DEFAULTS) -> DataFrame:
    """Return invalid messages with their raw payload and the first validation rule they fail."""
    return (
        validate_messages(messages_df, limits)
        .filter(col("error_reason").isNotNull())
        .select(
            "msg_id",
            col("topic").alias("original_topic"),
            "error_reason",
            col("text").alias("raw_payload"),
        )
    )


def filter_valid_messages(
    messages_df: DataFrame, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Return the air and bus messages that pass validation, the complement of `dead_letters`."""
    return (
        validate_messages(messages_df, limits)
        .filter(col("error_reason").isNull())
        .select(
            "msg_id",
            "topic",
            "msg_key",
            col("text").alias("payload_text"),
            "arrived_at",
        )
    )
