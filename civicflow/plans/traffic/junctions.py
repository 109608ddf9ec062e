"""Reports on junction wait times and the effect of signal overrides."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_if,
    desc,
    percentile_approx,
    when,
)

from civicflow.functions.columns import all_not_null
from civicflow.functions.times import MINUTE, filter_valid_event_time, utc_date
from civicflow.operators import rules
from civicflow.operators.rows import get_first_per_key, get_top_n_per_key
from civicflow.operators.sequences import Timelines
from civicflow.sources.tables import read_table
from civicflow.thresholds import DEFAULTS, Thresholds


def signal_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build force-green commands for the stored signal records that need an override."""
    overrides = read_table(spark, data_dir, "traffic_signals").filter(
        rules.needs_override()
    )
    return overrides.select("rec_id", *rules.force_green_fields())


def signal_critical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored signal records with a critical wait requiring control room action."""
    critical = read_table(spark, data_dir, "traffic_signals").filter(
        rules.is_critical_wait()
    )
    return critical.select("rec_id", *rules.critical_wait_fields())


def compute_override_effect(
    signals: DataFrame, follow_up_sec: int = 5 * MINUTE, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Compare the wait at each override with the wait in the next cycle, per junction."""
    records = _deduplicate_cycles(signals).withColumn(
        "forced", rules.needs_override(limits)
    )
    timelines = Timelines(records, ["junction_id"], ["reading_time", "rec_id"])
    cycles = timelines.with_previous(
        timelines.first_per_instant(records), "forced", "avg_wait_sec"
    )
    follows_override = col("previous.forced") & (col("gap_sec") <= follow_up_sec)
    wait_after = when(follows_override, col("avg_wait_sec"))
    wait_before = when(wait_after.isNotNull(), col("previous.avg_wait_sec"))
    return (
        cycles.groupBy("junction_id")
        .agg(
            count_if("forced").alias("overrides"),
            count(wait_after).alias("followed_up"),
            count_if(wait_after <= limits.override_wait_sec).alias("relieved"),
            avg(wait_before).alias("avg_wait_before"),
            avg(wait_after).alias("avg_wait_after"),
        )
        .filter(col("overrides") > 0)
    )


def signal_override_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of overrides on wait times in the stored signal records."""
    return compute_override_effect(read_table(spark, data_dir, "traffic_signals"))


def rank_junctions_by_total_wait(signals: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` junctions by total vehicle wait time for each zone and day."""
    vehicles = col("vehicle_count")
    wait = col("avg_wait_sec")
    cycle_keys = ["junction_id", "reading_time"]
    records = _deduplicate_cycles(signals).select(
        *cycle_keys, "rec_id", "zone_id", vehicles, wait
    )
    daily_totals = (
        get_first_per_key(records, cycle_keys, ["rec_id"])
        .filter(all_not_null("zone_id") & (vehicles >= 0) & (wait >= 0))
        .groupBy(
            "zone_id", utc_date("reading_time").alias("traffic_date"), "junction_id"
        )
        .agg(
            F.sum(vehicles.cast("long") * wait).alias("delay_vehicle_sec"),
            count("*").alias("cycles"),
        )
    )
    order_by = [desc("delay_vehicle_sec"), asc("junction_id")]
    return get_top_n_per_key(
        daily_totals, ["zone_id", "traffic_date"], order_by, top_n
    ).select(
        "zone_id", "traffic_date", "place", "junction_id", "delay_vehicle_sec", "cycles"
    )


def worst_junctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five junctions by total wait per zone and day in the stored signal records."""
    return rank_junctions_by_total_wait(read_table(spark, data_dir, "traffic_signals"))


def compute_wait_percentiles(signals: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p90 and p99 waits per zone and phase, within ``1 / accuracy`` rank error."""
    percentiles = (50, 90, 99)
    wait_quantiles = percentile_approx(
        "avg_wait_sec", [pct / 100 for pct in percentiles], accuracy
    )
    return (
        signals.filter(all_not_null("avg_wait_sec"))
        .groupBy("zone_id", "signal_phase")
        .agg(
            count("*").alias("cycles"),
            *(
                wait_quantiles[i].alias(f"p{pct}_sec")
                for i, pct in enumerate(percentiles)
            ),
        )
    )


def wait_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the stored waits, for tuning the override and gridlock thresholds."""
    return compute_wait_percentiles(read_table(spark, data_dir, "traffic_signals"))


def _deduplicate_cycles(signals: DataFrame) -> DataFrame:
    """Keep records with a junction ID and a valid event time.

    Callers deduplicate on these two keys, keeping the lowest ``rec_id``.
    """
    return filter_valid_event_time(signals.filter(all_not_null("junction_id")))
