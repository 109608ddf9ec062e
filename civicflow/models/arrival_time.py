"""Predict a bus's remaining trip time at each GPS position."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, rint, try_divide, when

from civicflow.functions.columns import clamp, named
from civicflow.functions.geo import haversine_m
from civicflow.functions.times import (
    hour_of_day,
    seconds_between,
    filter_valid_event_time,
)
from civicflow.models.fitting import DEFAULT_CUTOFF, daily_fourier_features, fit_linear
from civicflow.operators.rows import join_lookup
from civicflow.operators.trips import TRIP_KEYS, with_trip_start
from civicflow.operators.validation import is_in_city
from civicflow.sources.scratch import materialize
from civicflow.sources.tables import read_table
from civicflow.thresholds import DEFAULTS, Thresholds

_TRIP_INSTANCE_KEYS = (*TRIP_KEYS, "started_at")


def remaining_times(
    positions: DataFrame, cutoff: datetime, limits: Thresholds = DEFAULTS
) -> DataFrame:
    """Return actual and predicted remaining seconds per position, for trips from ``cutoff`` onward.

    Each prediction uses only the current position, the trip's first position, and trips that ended
    before the cutoff.
    """
    valid_coords = {
        axis: when(is_in_city(limits), col(axis)) for axis in ("lat", "lon")
    }
    base_cols = (*TRIP_KEYS, "rec_id", "reading_time", "speed_kmh")
    progress_df = materialize(
        with_trip_start(
            filter_valid_event_time(positions).select(*base_cols, *named(valid_coords)),
            *valid_coords,
        ).select(
            *base_cols,
            col("departure.reading_time").alias("started_at"),
            haversine_m("departure.lat", "departure.lon", "lat", "lon").alias(
                "covered_m"
            ),
        )
    )
    trips_df = progress_df.groupBy(*_TRIP_INSTANCE_KEYS).agg(
        F.max("reading_time").alias("ended_at"),
        F.max("covered_m").alias("span_m"),
        count("*").alias("positions"),
    )
    is_training = col("ended_at") < lit(cutoff)
    enriched_trips_df = join_lookup(
        trips_df,
        _compute_route_baselines(trips_df.filter(is_training)),
        ["route_id"],
        "left",
    )
    examples_df = progress_df.join(
        materialize(enriched_trips_df), list(_TRIP_INSTANCE_KEYS)
    )

    remaining_sec = seconds_between("reading_time", "ended_at")
    prediction = fit_linear(
        examples_df.filter(is_training), _build_features(limits), remaining_sec
    )
    return examples_df.filter(col("started_at") >= lit(cutoff)).select(
        "rec_id",
        remaining_sec.alias("remaining_sec"),
        greatest(prediction, lit(0.0)).alias("predicted_sec"),
    )


def bus_eta_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict remaining trip times for the stored positions from the default cutoff onward."""
    return remaining_times(read_table(spark, data_dir, "bus_gps"), DEFAULT_CUTOFF)


def _compute_route_baselines(trips_df: DataFrame) -> DataFrame:
    """Compute the mean trip duration and distance per route.

    Trips are weighted by their position count, so trip fragments have little influence.
    """

    def weighted_mean(value: Column) -> Column:
        weight = when(value.isNotNull(), col("positions"))
        return F.sum(rint(value) * weight) / F.sum(weight)

    return trips_df.groupBy("route_id").agg(
        weighted_mean(seconds_between("started_at", "ended_at")).alias("usual_sec"),
        weighted_mean(col("span_m")).alias("usual_m"),
    )


def _build_features(limits: Thresholds) -> list[Column]:
    """Build baseline ETA features from distance and elapsed time, plus terms that model delays."""
    elapsed_sec = seconds_between("started_at", "reading_time")
    remaining_fraction = 1 - clamp(try_divide("covered_m", "usual_m"), 0.0, 1.0)
    eta_by_distance = col("usual_sec") * remaining_fraction
    eta_by_time = greatest(col("usual_sec") - elapsed_sec, lit(0.0))
    is_crawling = (col("speed_kmh") > 0) & (col("speed_kmh") < limits.crawl_speed_kmh)
    return [
        eta_by_distance,
        eta_by_time,
        remaining_fraction,
        remaining_fraction * elapsed_sec,
        when(is_crawling, eta_by_distance),
        *(
            eta_by_distance * term
            for term in daily_fourier_features(hour_of_day("reading_time"))
        ),
        when(remaining_fraction.isNull(), eta_by_time),
        remaining_fraction.isNull().cast("int"),
        col("usual_sec").isNull().cast("int"),
    ]
