"""Aggregation over a time range join without materializing the joined pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when, zeroifnull

from civicflow.functions.times import micros_into_period, period_index
from civicflow.operators.rows import union_by_name
from civicflow.operators.sequences import Timelines


def with_lookback_stats(
    df: DataFrame, events: DataFrame, key: str, time: str, value: str, span: int
) -> DataFrame:
    """Add ``recent_count`` and ``recent_max`` over the key's events in the last ``span`` seconds.

    Both window bounds are inclusive. Time is bucketed into periods of length ``span``, so each
    window is a prefix of one period plus a suffix of the previous one: two running aggregates,
    one of them in reverse order. Rows in ``df`` must be distinct, and both inputs need a
    ``rec_id``.
    """
    event_stats = events.select(
        key,
        time,
        "rec_id",
        lit(1).alias("recent_count"),
        col(value).alias("recent_max"),
    )
    is_reverse = col("_backwards")
    offset = micros_into_period(time, span)
    period_shift = when(is_reverse & col("_is_row"), 1).otherwise(0)
    bucketed = (
        union_by_name(df.withColumn("_is_row", lit(True)), event_stats)
        .withColumn("_backwards", explode(lit([False, True])))
        .withColumn("_period", period_index(time, span) - period_shift)
        .withColumn("_offset", when(is_reverse, -offset).otherwise(offset))
    )
    return (
        Timelines(
            bucketed, [key, "_period", "_backwards"], ["_offset", "_is_row", "rec_id"]
        )
        .with_running(bucketed, sums=["recent_count"], maxima=["recent_max"])
        .filter("_is_row")
        .groupBy(*df.columns)
        .agg(
            zeroifnull(F.sum("recent_count")).alias("recent_count"),
            F.max("recent_max").alias("recent_max"),
        )
    )
