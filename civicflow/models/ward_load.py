"""Forecast each ward's hourly energy consumption for the next day."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lit,
    median,
    percentile,
    pmod,
    sequence,
    timestamp_seconds,
)

from civicflow.functions.columns import floor_div, all_not_null
from civicflow.functions.times import HOUR, period_index, filter_valid_event_time
from civicflow.models.fitting import DEFAULT_CUTOFF
from civicflow.sources.scratch import materialize
from civicflow.sources.tables import read_table


def next_day_load(
    readings: DataFrame, cutoff: datetime, recent_weeks: int = 8
) -> DataFrame:
    """Return each ward's predicted and actual hourly load for the 24 hours from ``cutoff``.

    Load has strong daily seasonality but individual readings spike, so the prediction is the
    weighted median of the same hour on all earlier days. The latest week has weight
    ``recent_weeks``, decreasing by one per week to a minimum of one. Hours with no history fall
    back to the median of all the ward's hours.
    """
    hourly_df = materialize(
        filter_valid_event_time(readings.filter(all_not_null("ward_id", "kwh_reading")))
        .groupBy("ward_id", period_index("reading_time", HOUR).alias("hour"))
        .agg(F.sum("kwh_reading").alias("actual_kwh"))
    )
    hour = col("hour")
    cutoff_hour = period_index(lit(cutoff), HOUR)
    history_df = hourly_df.filter(hour < cutoff_hour)
    recency_weight = greatest(
        recent_weeks - floor_div(cutoff_hour - 1 - hour, 7 * 24), lit(1)
    )
    forecast_hour = cutoff_hour + pmod(hour - cutoff_hour, lit(24))
    hourly_medians_df = history_df.groupBy("ward_id", forecast_hour.alias("hour")).agg(
        percentile("actual_kwh", 0.5, recency_weight).alias("at_this_hour")
    )
    prediction = greatest(F.round(coalesce("at_this_hour", "at_any_hour"), 6), lit(0.0))
    return (
        history_df.groupBy("ward_id")
        .agg(median("actual_kwh").alias("at_any_hour"))
        .withColumn("hour", explode(sequence(cutoff_hour, cutoff_hour + 23)))
        .join(hourly_medians_df, ["ward_id", "hour"], "left")
        .join(hourly_df, ["ward_id", "hour"], "left")
        .select(
            "ward_id",
            timestamp_seconds(hour * HOUR).alias("hour_start"),
            "actual_kwh",
            prediction.alias("predicted_kwh"),
        )
    )


def ward_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast ward load from the stored readings for the day starting at the default cutoff."""
    return next_day_load(read_table(spark, data_dir, "smart_meters"), DEFAULT_CUTOFF)
