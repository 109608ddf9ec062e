"""Air quality models: AQI imputation from pollutant levels and hour-ahead forecasts per zone."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, sqrt, timestamp_seconds, when

from civicflow.functions.columns import clamp, all_not_null
from civicflow.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    micros_into_period,
    period_index,
    filter_valid_event_time,
)
from civicflow.models.fitting import DEFAULT_CUTOFF, daily_fourier_features, fit_linear
from civicflow.operators.rows import deduplicate_records
from civicflow.operators.validation import is_valid_aqi
from civicflow.sources.scratch import materialize
from civicflow.sources.tables import read_table
from civicflow.thresholds import DEFAULTS, Thresholds


def imputed_indices(
    readings: DataFrame,
    cutoff: datetime,
    limits: Thresholds = DEFAULTS,
    top_level: float = 2000.0,
) -> DataFrame:
    """Predict the AQI where it is missing (``fill``) and from ``cutoff`` onward (``test``).

    Pollutant levels are capped at ``top_level``, the most that any sensor can measure.
    """
    deduplicated_df = deduplicate_records(
        readings.filter(all_not_null("pm25")),
        "pm25",
        "pm10",
        "no2",
        "aqi",
        "arrived_at",
    )
    is_holdout = col("arrived_at") >= lit(cutoff)
    training_df = deduplicated_df.filter(is_valid_aqi(limits) & ~is_holdout)
    prediction = fit_linear(training_df, _pollutant_features(top_level), col("aqi"))
    return deduplicated_df.filter(
        col("aqi").isNull() | (is_valid_aqi(limits) & is_holdout)
    ).select(
        "rec_id",
        when(col("aqi").isNull(), "fill").otherwise("test").alias("usage"),
        "aqi",
        clamp(prediction, limits.min_aqi, limits.max_aqi).alias("predicted_aqi"),
    )


def aqi_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the AQI for stored readings that are dead-lettered only because it is missing."""
    return imputed_indices(read_table(spark, data_dir, "air_quality"), DEFAULT_CUTOFF)


def next_hour_aqi(
    readings: DataFrame, cutoff: datetime, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Return the predicted and actual mean AQI per zone and hour from ``cutoff`` onward.

    The model predicts the change from the previous hour, using that hour's trend and the time of
    day. Strong regularization keeps it close to a persistence forecast when the signal is weak.
    """
    valid_df = readings.filter(all_not_null("zone_id") & is_valid_aqi(limits))
    # Weight later readings more heavily to estimate the AQI near the end of the hour.
    weight = (micros_into_period("reading_time", HOUR) / MICROS_PER_SECOND).cast(
        "long"
    ) + 1
    previous_hour_window = (
        Window.partitionBy("zone_id").orderBy("hour").rangeBetween(-1, -1)
    )
    hourly_df = materialize(
        filter_valid_event_time(
            deduplicate_records(valid_df, "zone_id", "aqi", "event_time")
        )
        .groupBy("zone_id", period_index("reading_time", HOUR).alias("hour"))
        .agg(
            avg("aqi").alias("actual_aqi"),
            (F.sum(weight * col("aqi")) / F.sum(weight)).alias("late_aqi"),
        )
        .select(
            *("zone_id", "hour", "actual_aqi"),
            F.max("actual_aqi").over(previous_hour_window).alias("previous_aqi"),
            F.max("late_aqi").over(previous_hour_window).alias("previous_late_aqi"),
        )
        .filter(all_not_null("previous_aqi"))
    )
    previous_aqi = col("previous_aqi")
    hour_start = timestamp_seconds(col("hour") * HOUR)
    features = [
        col("previous_late_aqi") - previous_aqi,
        *(previous_aqi * term for term in daily_fourier_features(col("hour") % 24)),
    ]
    training_df = hourly_df.filter(col("hour") < period_index(lit(cutoff), HOUR))
    predicted_delta = fit_linear(
        training_df, features, col("actual_aqi") - previous_aqi, ridge=0.03
    )
    return hourly_df.filter(hour_start >= lit(cutoff)).select(
        "zone_id",
        hour_start.alias("hour_start"),
        *("actual_aqi", "previous_aqi"),
        clamp(previous_aqi + predicted_delta, limits.min_aqi, limits.max_aqi).alias(
            "predicted_aqi"
        ),
    )


def zone_aqi_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hour-ahead AQI from the stored readings, so that advisories can be issued early."""
    return next_hour_aqi(read_table(spark, data_dir, "air_quality"), DEFAULT_CUTOFF)


def _pollutant_features(top_level: float) -> list[Column]:
    """Build pollutant features, including square roots because AQI is concave in each level.

    Where another pollutant is missing, PM2.5 serves as a proxy with separate coefficients.
    """
    pm25, *other_levels = (
        clamp(name, 0.0, top_level) for name in ("pm25", "pm10", "no2")
    )
    levels = [
        pm25,
        *other_levels,
        *(when(level.isNull(), pm25) for level in other_levels),
    ]
    return [*levels, *map(sqrt, levels)]
