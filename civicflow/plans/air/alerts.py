"""Backfills of per-reading air quality alerts, and a comparison of the alert rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, explode, lit, sequence

from civicflow.functions.columns import null_as_false, named, all_not_null
from civicflow.functions.times import period_index, filter_valid_event_time
from civicflow.operators import rules
from civicflow.operators.incidents import detect_aqi_emergencies
from civicflow.operators.rows import join_lookup, deduplicate_records
from civicflow.operators.windows import ADVISORY_SLIDE_DURATION, aggregate_zone_aqi
from civicflow.sources.tables import read_table
from civicflow.thresholds import DEFAULTS, Thresholds


def aqi_emergency_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill AQI emergency incidents from the stored readings."""
    readings = read_table(spark, data_dir, "air_quality")
    return detect_aqi_emergencies(
        deduplicate_records(readings, "sensor_id", "zone_id", "aqi", "event_time")
    )


def smog_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate smog alerts from the stored readings."""
    readings = read_table(spark, data_dir, "air_quality").filter(
        rules.is_aqi_emergency()
    )
    alerts = readings.select("rec_id", *rules.smog_alert_fields())
    return alerts.select("*", "pollutants.*").drop("pollutants").distinct()


def pm25_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate PM2.5 alerts from the stored readings."""
    readings = read_table(spark, data_dir, "air_quality").filter(
        rules.is_particulate_alert()
    )
    return readings.select("rec_id", *rules.particulate_alert_fields()).distinct()


def compute_rule_agreement(
    readings: DataFrame, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Count each zone's readings by which of the AQI, PM2.5 and advisory rules they match."""
    readings_with_zone = readings.filter(all_not_null("zone_id"))
    deduplicated = filter_valid_event_time(
        deduplicate_records(
            readings_with_zone, "sensor_id", "zone_id", "aqi", "pm25", "event_time"
        )
    )
    flags = {
        "aqi_alert": null_as_false(rules.is_aqi_emergency(thresholds)),
        "pm25_alert": null_as_false(rules.is_particulate_alert(thresholds)),
        "under_advisory": all_not_null("advised"),
    }
    start_bucket, end_bucket = (
        period_index(bound, ADVISORY_SLIDE_DURATION)
        for bound in ("window_start", "window_end")
    )
    advisory_buckets = (
        aggregate_zone_aqi(deduplicated)
        .filter(col("avg_aqi") > thresholds.advisory_aqi)
        .select(
            "zone_id", explode(sequence(start_bucket, end_bucket - 1)).alias("step")
        )
        .distinct()
        .withColumn("advised", lit(True))
    )
    bucketed_readings = deduplicated.withColumn(
        "step", period_index("reading_time", ADVISORY_SLIDE_DURATION)
    )
    return (
        join_lookup(bucketed_readings, advisory_buckets, ["zone_id", "step"], "left")
        .groupBy("zone_id", *named(flags))
        .agg(count("*").alias("readings"), count_distinct("sensor_id").alias("sensors"))
    )


def air_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where the air quality alert rules agree and disagree on the stored readings."""
    return compute_rule_agreement(read_table(spark, data_dir, "air_quality"))
