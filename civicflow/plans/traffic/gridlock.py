"""Gridlock detection on historical traffic signal records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from civicflow.functions.columns import all_not_null
from civicflow.operators.incidents import detect_gridlock_incidents, jam_runs
from civicflow.operators.rows import join_lookup
from civicflow.operators.sequences import Timelines
from civicflow.sources.scratch import materialize
from civicflow.sources.tables import read_table
from civicflow.thresholds import DEFAULTS, Thresholds


def gridlock_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill gridlock incidents from the stored signal records."""
    return detect_gridlock_incidents(
        jam_runs(read_table(spark, data_dir, "traffic_signals"))
    )


def detect_gridlock_episodes(
    signals: DataFrame, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Return one row per gridlock episode, with its zone's active episode count at its start."""
    episodes = materialize(
        jam_runs(signals, limits)
        .filter("jammed")
        .groupBy(
            col("run_first.rec_id").alias("first_rec_id"),
            "junction_id",
            col("run_first.zone_id").alias("zone_id"),
        )
        .agg(
            F.min("arrived_at").alias("started_at"),
            F.max("arrived_at").alias("ended_at"),
            count("*").alias("cycles"),
            F.max("avg_wait_sec").alias("peak_wait_sec"),
        )
        .filter(col("cycles") >= limits.gridlock_cycles)
    )
    concurrency = _count_concurrent_episodes(episodes).withColumnRenamed(
        "instant", "started_at"
    )
    joined = join_lookup(episodes, concurrency, ["zone_id", "started_at"], "left")
    return joined.select(*episodes.columns, "concurrent")


def gridlock_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gridlock episodes in the stored signal records."""
    return detect_gridlock_episodes(read_table(spark, data_dir, "traffic_signals"))


def _count_concurrent_episodes(episodes: DataFrame) -> DataFrame:
    """Count the ``concurrent`` episodes per zone at each ``instant`` where one starts or ends.

    A running sum of +1 at each start and -1 just after each end avoids a self-join.
    """
    exclusive_end = timestamp_micros(unix_micros("ended_at") + 1)
    change_time = when(col("change") == 1, col("started_at")).otherwise(exclusive_end)
    deltas = (
        episodes.filter(all_not_null("zone_id"))
        .withColumn("change", explode(lit([1, -1])))
        .groupBy("zone_id", change_time.alias("instant"))
        .agg(F.sum("change").alias("concurrent"))
    )
    return Timelines(deltas, ["zone_id"], ["instant"]).with_running(
        deltas, sums=["concurrent"]
    )
