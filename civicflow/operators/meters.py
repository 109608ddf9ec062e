"""Deduplication of meter readings, which can be resent or corrected."""

from pyspark.sql import DataFrame

from civicflow.functions.columns import all_not_null
from civicflow.functions.times import filter_valid_event_time
from civicflow.operators.rows import get_last_per_key
from civicflow.sources.feeds import ARRIVAL_ORDER

# Records with the same key are versions of the same reading.
READING_KEY = ("meter_id", "reading_time")


def get_reading_versions(records: DataFrame, *columns: str) -> DataFrame:
    """Select the key, arrival order and ``columns`` of records with a meter id and a valid time."""
    return filter_valid_event_time(records.filter(all_not_null("meter_id"))).select(
        *READING_KEY, *ARRIVAL_ORDER, *columns
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each reading in `get_reading_versions`, by arrival order."""
    return get_last_per_key(versions, READING_KEY, ARRIVAL_ORDER)
