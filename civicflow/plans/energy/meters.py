"""Meter-level reports: top consumers and outlier readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, rint, try_divide

from civicflow.functions.columns import all_not_null
from civicflow.functions.times import hour_of_day, filter_valid_event_time
from civicflow.operators.meters import get_latest_versions, get_reading_versions
from civicflow.operators.quantiles import compute_medians
from civicflow.operators.rows import join_lookup, get_top_n_per_key
from civicflow.sources.tables import read_table


def rank_top_consumers(readings: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each ward's ``top_n`` meters by consumption, using each reading's latest version."""
    meter_totals = (
        get_latest_versions(get_reading_versions(readings, "ward_id", "kwh_reading"))
        .filter(all_not_null("ward_id", "kwh_reading"))
        .groupBy("ward_id", "meter_id")
        .agg(F.sum("kwh_reading").alias("total_kwh"), count("*").alias("readings"))
    )
    ward_totals = meter_totals.groupBy("ward_id").agg(
        F.sum("total_kwh").alias("ward_kwh")
    )
    # Round the totals so that floating-point summation order cannot affect tie-breaking.
    order_by = [F.round("total_kwh", 4).desc(), col("meter_id")]
    return (
        get_top_n_per_key(meter_totals, ["ward_id"], order_by, top_n)
        .join(ward_totals, "ward_id")
        .select(
            *("ward_id", "place", "meter_id", "total_kwh", "readings"),
            try_divide("total_kwh", "ward_kwh").alias("ward_share"),
        )
    )


def top_meters_per_ward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ward's top ten consumers from the stored readings."""
    return rank_top_consumers(read_table(spark, data_dir, "smart_meters"))


def detect_spikes(readings: DataFrame, factor: float = 5) -> DataFrame:
    """Return readings above ``factor`` times their meter's median for that hour of the day.

    Meters vary too much for a single fixed threshold. Energy is compared in whole watt-hours.
    """
    baseline_keys = ["meter_id", "hour_of_day"]
    readings_with_hour = filter_valid_event_time(
        readings.filter(all_not_null("meter_id", "kwh_reading"))
    ).select(
        "rec_id",
        "meter_id",
        hour_of_day("reading_time").alias("hour_of_day"),
        rint(col("kwh_reading") * 1000).alias("reading_wh"),
    )
    baselines = compute_medians(readings_with_hour, baseline_keys, "reading_wh").filter(
        col("median") > 0
    )
    return (
        join_lookup(readings_with_hour, baselines, baseline_keys)
        .filter(col("reading_wh") > factor * col("median"))
        .select(*readings_with_hour.columns, col("median").alias("median_wh"))
    )


def meter_reading_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumption spikes in the stored readings."""
    return detect_spikes(read_table(spark, data_dir, "smart_meters"))
