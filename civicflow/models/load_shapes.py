"""Cluster meters by their daily load profile, normalized by total consumption."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    array_sort,
    avg,
    col,
    collect_list,
    count,
    lit,
    size,
    sqrt,
    struct,
    transform,
    zip_with,
)

from civicflow.functions.columns import all_not_null
from civicflow.functions.times import hour_of_day, filter_valid_event_time
from civicflow.sources.partitioned import ParquetTable
from civicflow.sources.scratch import cached, materialize, create_scratch_folder
from civicflow.sources.tables import read_table

_CENTROID_SCHEMA = "cluster_no int, hour_of_day int, share double"
_HOURS = range(24)
_METERS_PER_TASK = 100_000

# K-means can converge to a poor local optimum, so fit once per seed and keep the lowest-cost model.
_SEEDS = (1, 2, 3)


def compute_load_profiles(readings_df: DataFrame) -> DataFrame:
    """Compute hourly consumption shares for each meter with readings in all 24 hours of the day."""
    shares = transform(array_sort("hours"), lambda hour: hour["kwh"] / col("total"))
    return (
        filter_valid_event_time(
            readings_df.filter(all_not_null("meter_id", "kwh_reading"))
        )
        .groupBy("meter_id", hour_of_day("reading_time").alias("hour"))
        .agg(avg("kwh_reading").alias("kwh"), count("*").alias("readings"))
        .groupBy("meter_id")
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("kwh").alias("total"),
            collect_list(struct("hour", "kwh")).alias("hours"),
        )
        .filter((size("hours") == len(_HOURS)) & (col("total") > 0))
        .select("meter_id", "readings", shares.alias("profile"))
    )


def fit_centroids(profiles: DataFrame, num_clusters: int = 4) -> list[list[float]]:
    """Fit at most ``num_clusters`` centroids, reproducibly across runs and Spark clusters."""
    distinct_rows = profiles.select("profile").distinct().take(num_clusters + 1)
    if len(distinct_rows) <= num_clusters:
        return sorted(row.profile for row in distinct_rows)
    # K-means initialization samples per partition, so partitioning must depend only on the data.
    features_df = (
        profiles.repartition(math.ceil(profiles.count() / _METERS_PER_TASK), "meter_id")
        .sortWithinPartitions("meter_id")
        .select(array_to_vector(col("profile")).alias("features"))
    )
    with cached(features_df) as cached_df:
        models = [KMeans(k=num_clusters, seed=seed).fit(cached_df) for seed in _SEEDS]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(
        centroid.round(12).tolist() for centroid in best_model.clusterCenters()
    )


def centroid_table(spark: SparkSession, output_dir: str) -> ParquetTable:
    """Return the centroid table under ``output_dir``, with one row per cluster and hour."""
    return ParquetTable(spark, f"{output_dir}/load_shape_centres", _CENTROID_SCHEMA)


def cluster_meters(
    readings_df: DataFrame, output_table: ParquetTable, num_clusters: int = 4
) -> DataFrame:
    """Fit and save the centroids, then return each meter's nearest cluster and distance to it."""
    profiles_df = materialize(compute_load_profiles(readings_df))
    centroids = fit_centroids(profiles_df, num_clusters)
    rows = [
        (i, hour, centroid[hour])
        for i, centroid in enumerate(centroids)
        for hour in _HOURS
    ]
    output_table.replace(
        None, readings_df.sparkSession.createDataFrame(rows, _CENTROID_SCHEMA)
    )

    distances = array(*(_distance_to(centroid) for centroid in centroids)).cast(
        "array<double>"
    )
    min_distance = array_min("distances")
    return profiles_df.withColumn("distances", distances).select(
        "meter_id",
        "readings",
        (array_position("distances", min_distance) - 1).cast("int").alias("cluster_no"),
        min_distance.alias("distance"),
    )


def meter_load_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stored meters into four clusters by load profile."""
    output_table = centroid_table(spark, create_scratch_folder(spark, "load-shapes"))
    return cluster_meters(read_table(spark, data_dir, "smart_meters"), output_table)


def _distance_to(centroid: list[float]) -> Column:
    squared_diffs = zip_with("profile", lit(centroid), lambda x, y: (x - y) ** 2)
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
