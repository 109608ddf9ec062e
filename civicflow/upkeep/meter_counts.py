"""Estimate distinct reporting meters per ward, per day and citywide from HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from civicflow.functions.columns import all_not_null, map_lookup
from civicflow.functions.times import filter_valid_event_time, utc_date
from civicflow.sources.loads import Load
from civicflow.sources.partitioned import ParquetTable
from civicflow.sources.scratch import cached, create_scratch_folder
from civicflow.sources.tables import read_table

# A sketch has at most 2 ** 14 registers (about 16 KB) and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def sketch_table(spark: SparkSession, output: str) -> ParquetTable:
    """Return the table of daily sketches in the output directory."""
    schema = "ward_id string, reading_date date, readings bigint, meters binary"
    return ParquetTable(spark, f"{output}/meter_sketches", schema, ["reading_date"])


def upsert_meter_sketches(table: ParquetTable, readings: DataFrame) -> None:
    """Merge a load of readings into the HyperLogLog sketches for their wards and dates.

    Reapplying an identical load is a no-op. Partially overlapping loads double-count the readings
    they share.
    """
    valid_readings = readings.filter(all_not_null("meter_id", "ward_id"))
    load = Load.of(valid_readings)
    if table.has_applied(load):
        return
    # Hash the ids because sketches ignore empty strings, and an empty id still counts as a meter.
    meter_sketch = hll_sketch_agg(xxhash64("meter_id"), _HLL_LG_CONFIG_K)
    with cached(
        filter_valid_event_time(valid_readings)
        .groupBy("ward_id", utc_date("reading_time").alias("reading_date"))
        .agg(count("*").alias("readings"), meter_sketch.alias("meters"))
    ) as new_sketches:
        partitions = table.partitions_of(new_sketches)
        merged = (
            new_sketches.unionByName(table.read(partitions))
            .groupBy("ward_id", "reading_date")
            .agg(
                F.sum("readings").alias("readings"),
                hll_union_agg("meters").alias("meters"),
            )
        )
        table.replace(partitions, merged, load)


def estimate_meter_counts(sketches: DataFrame) -> DataFrame:
    """Roll up the sketches into reading counts and distinct meter estimates at all four grains."""
    grain = map_lookup(grouping_id(), {0: "ward_day", 1: "ward", 2: "day", 3: "all"})
    return (
        sketches.cube("ward_id", "reading_date")
        .agg(
            grain.alias("grain"),
            F.sum("readings").alias("readings"),
            hll_sketch_estimate(hll_union_agg("meters")).alias("meters"),
        )
        .select("grain", *sketches.columns)
    )


def ward_meter_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sketches from the stored readings and return the estimated counts."""
    table = sketch_table(spark, create_scratch_folder(spark, "sketches"))
    upsert_meter_sketches(table, read_table(spark, data_dir, "smart_meters"))
    return estimate_meter_counts(table.read())
