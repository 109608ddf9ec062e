"""Energy consumption per ward over time. Null ward IDs form their own group.

Readings are pre-aggregated before the shuffle, so window functions only process a ward's daily
or 15-minute totals.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, min_by, struct, try_divide, unix_date, when

from civicflow.functions.columns import all_not_null
from civicflow.functions.times import (
    DAY,
    period_start,
    filter_valid_event_time,
    utc_date,
)
from civicflow.operators.windows import QUARTER_HOUR, energy_summaries
from civicflow.sources.tables import read_table

_QUARTERS_PER_DAY = DAY // QUARTER_HOUR


def ward_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 15-minute summaries of the stored readings without writing a history table."""
    return energy_summaries(
        filter_valid_event_time(read_table(spark, data_dir, "smart_meters"))
    )


def compute_daily_trend(readings: DataFrame) -> DataFrame:
    """Compute each ward's daily kWh, day-over-day ratio, 7-day rolling mean and city share."""
    ward_window = Window.partitionBy("ward_id").orderBy(unix_date("reading_date"))
    total_kwh = col("total_kwh")
    previous_day_kwh = F.sum(total_kwh).over(ward_window.rangeBetween(-1, -1))
    city_kwh = F.sum(total_kwh).over(Window.partitionBy("reading_date"))
    return (
        filter_valid_event_time(readings.filter(all_not_null("kwh_reading")))
        .groupBy("ward_id", utc_date("reading_time").alias("reading_date"))
        .agg(F.sum("kwh_reading").alias("total_kwh"))
        .withColumns(
            {
                "ratio_to_previous_day": try_divide(total_kwh, previous_day_kwh),
                "mean_kwh_7d": avg(total_kwh).over(ward_window.rangeBetween(-6, 0)),
                "city_share": try_divide(total_kwh, city_kwh),
            }
        )
    )


def ward_energy_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ward's daily consumption trend from the stored readings."""
    return compute_daily_trend(read_table(spark, data_dir, "smart_meters"))


def compute_peak_demand(readings: DataFrame) -> DataFrame:
    """Compute each ward's daily 15-minute peak, load factor and consumption at the city's peak."""
    interval_totals = (
        filter_valid_event_time(readings.filter(all_not_null("kwh_reading")))
        .groupBy(
            "ward_id",
            utc_date("reading_time").alias("reading_date"),
            period_start("reading_time", QUARTER_HOUR).alias("start"),
        )
        .agg(F.sum("kwh_reading").alias("kwh"))
    )
    city_peaks = (
        interval_totals.groupBy("reading_date", "start")
        .agg(F.sum("kwh").alias("kwh"))
        .groupBy("reading_date")
        .agg(_value_at_peak("start").alias("city_peak_start"))
    )
    kwh_at_city_peak = when(
        col("start") == col("city_peak_start"), col("kwh")
    ).otherwise(0.0)
    return (
        interval_totals.join(city_peaks, "reading_date")
        .groupBy("ward_id", "reading_date")
        .agg(
            _value_at_peak("start").alias("peak_start"),
            _value_at_peak("kwh").alias("peak_kwh"),
            try_divide(F.sum("kwh"), _value_at_peak("kwh") * _QUARTERS_PER_DAY).alias(
                "load_factor"
            ),
            F.max("city_peak_start").alias("city_peak_start"),
            F.sum(kwh_at_city_peak).alias("kwh_at_city_peak"),
        )
    )


def ward_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ward's daily peak demand from the stored readings."""
    return compute_peak_demand(read_table(spark, data_dir, "smart_meters"))


def _value_at_peak(column: str) -> Column:
    """Return the value of ``column`` in the peak interval, choosing the earliest on a tie.

    Sums are rounded so that floating-point summation order cannot affect tie-breaking.
    """
    return min_by(column, struct(-F.round("kwh", 4), col("start")))
