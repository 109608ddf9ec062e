"""Predict gridlock a few signal cycles ahead, while a junction's wait is below the threshold."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, greatest, lit, log1p

from civicflow.functions.columns import clamp, all_not_null
from civicflow.functions.times import hour_of_day
from civicflow.models.fitting import (
    DEFAULT_CUTOFF,
    daily_fourier_features,
    fit_logistic,
)
from civicflow.operators.rules import is_jammed
from civicflow.operators.sequences import Timelines
from civicflow.sources.feeds import ARRIVAL_ORDER
from civicflow.sources.scratch import materialize
from civicflow.sources.tables import read_table
from civicflow.thresholds import DEFAULTS, Thresholds

_WAIT_LAGS = {f"wait_{lag}_back": ("avg_wait_sec", -lag) for lag in (1, 2, 3)}


def gridlock_chances(
    signals: DataFrame,
    cutoff: datetime,
    horizon: int = 5,
    limits: Thresholds = DEFAULTS,
    top_wait_sec: int = 360,
) -> DataFrame:
    """Predict gridlock risk within ``horizon`` cycles for each unjammed cycle from ``cutoff`` on.

    A cycle is used for training only if its entire horizon also arrived before the cutoff. Wait
    features are capped at ``top_wait_sec``, since longer waits most likely indicate a fault.
    """
    jam_leads = {
        f"jammed_in_{step}": ("jammed", step) for step in range(1, horizon + 1)
    }
    cycles_df = (
        signals.filter(all_not_null("junction_id"))
        .select("junction_id", *ARRIVAL_ORDER, "avg_wait_sec", "vehicle_count")
        .withColumn("jammed", is_jammed(limits))
    )
    lags_and_leads = {**_WAIT_LAGS, **jam_leads, "known_at": ("arrived_at", horizon)}
    jam_pattern = concat(*(col(name).cast("int").cast("string") for name in jam_leads))
    examples_df = materialize(
        Timelines(cycles_df, ["junction_id"], ARRIVAL_ORDER)
        .with_neighbours(cycles_df, lags_and_leads)
        .filter(all_not_null("avg_wait_sec", "known_at") & ~col("jammed"))
        .withColumn(
            "gridlock_ahead", jam_pattern.contains("1" * limits.gridlock_cycles)
        )
        .drop(*jam_leads)
    )
    training_df = examples_df.filter(col("known_at") < lit(cutoff))
    risk = fit_logistic(
        training_df, _build_features(top_wait_sec), col("gridlock_ahead")
    )
    return examples_df.filter(col("arrived_at") >= lit(cutoff)).select(
        "rec_id", "junction_id", "gridlock_ahead", risk.alias("risk")
    )


def gridlock_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict gridlock risk for the stored signal records from the default cutoff onward."""
    return gridlock_chances(
        read_table(spark, data_dir, "traffic_signals"), DEFAULT_CUTOFF
    )


def _build_features(top_wait_sec: int) -> list[Column]:
    """Build features for the current wait, its recent growth, vehicle count and time of day."""

    def log_wait(col_name: str) -> Column:
        return log1p(clamp(col_name, 0, top_wait_sec))

    current_log_wait = log_wait("avg_wait_sec")
    return [
        current_log_wait,
        *(current_log_wait - log_wait(lag_col) for lag_col in _WAIT_LAGS),
        log1p(greatest("vehicle_count", lit(0))),
        *daily_fourier_features(hour_of_day("arrived_at")),
    ]
