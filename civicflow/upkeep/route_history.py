"""Maintain the history of bus route assignments as a slowly changing dimension (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from civicflow.functions.columns import all_not_null
from civicflow.functions.times import utc_date
from civicflow.operators.rows import union_by_name
from civicflow.operators.sequences import Timelines
from civicflow.sources.feeds import ARRIVAL_ORDER
from civicflow.sources.loads import Load, split_into_daily_loads
from civicflow.sources.partitioned import ParquetTable
from civicflow.sources.scratch import materialize, create_scratch_folder
from civicflow.sources.tables import read_table

_OPEN = "open"
_OPEN_PARTITION_PATHS = [f"closed_on={_OPEN}"]
_VERSION_ORDER_COLUMNS = ("valid_from", "rec_id")


def assignment_table(spark: SparkSession, output: str) -> ParquetTable:
    """Return the history table. Closed versions are partitioned separately and never rewritten."""
    schema = (
        "bus_id string, version_no int, route_id string, valid_from timestamp, "
        "valid_to timestamp, positions bigint, last struct<arrived_at timestamp, rec_id bigint>, "
        "closed_on string"
    )
    return ParquetTable(spark, f"{output}/bus_route_history", schema, ["closed_on"])


def merge_bus_positions(table: ParquetTable, positions: DataFrame) -> None:
    """Merge a load of positions, such as a full or partial day. Reapplying a load is a no-op.

    Each bus's positions must have arrived after those already merged for that bus.
    """
    valid_positions = positions.filter(all_not_null("bus_id", "route_id"))
    load = Load.of(valid_positions.select("bus_id", "route_id", *ARRIVAL_ORDER))
    if table.has_applied(load):
        return
    current_versions = table.read(_OPEN_PARTITION_PATHS)
    first_arrivals = valid_positions.groupBy("bus_id").agg(
        F.min(struct(*ARRIVAL_ORDER)).alias("first")
    )
    if (
        out_of_order := first_arrivals.join(current_versions, "bus_id")
        .filter(col("first") <= col("last"))
        .first()
    ):
        raise ValueError(
            f"the history already holds later positions of bus {out_of_order.bus_id}"
        )
    versions = build_route_versions(current_versions, valid_positions)
    closed_on = coalesce(utc_date("valid_to").cast("string"), lit(_OPEN))
    table.replace(
        _OPEN_PARTITION_PATHS, versions.withColumn("closed_on", closed_on), load
    )


def build_route_versions(
    current_versions: DataFrame, positions: DataFrame
) -> DataFrame:
    """Extend or close each bus's current version and add a new version for each route change."""
    valid_positions = positions.filter(all_not_null("bus_id", "route_id")).select(
        *("bus_id", "route_id", "rec_id"),
        col("arrived_at").alias("valid_from"),
        lit(1).alias("positions"),
        struct(*ARRIVAL_ORDER).alias("last"),
    )
    timeline = union_by_name(
        valid_positions, current_versions.drop("valid_to", "closed_on")
    )
    bus_timelines = Timelines(timeline, ["bus_id"], _VERSION_ORDER_COLUMNS)
    runs = (
        bus_timelines.with_runs(
            timeline, ["route_id"], lambda a, b: a["route_id"] == b["route_id"]
        )
        .groupBy(
            "bus_id",
            "route_id",
            *(col("run_first")[name].alias(name) for name in _VERSION_ORDER_COLUMNS),
        )
        .agg(
            F.sum("positions").alias("positions"),
            F.max("last").alias("last"),
            # A current version keeps its number; each later run adds 1 in the running sum below.
            coalesce(F.max("version_no"), lit(1)).alias("version_no"),
        )
    )
    versions = bus_timelines.with_running(
        materialize(runs) if bus_timelines.is_cut else runs, sums=["version_no"]
    )
    return bus_timelines.with_neighbours(
        versions, {"valid_to": ("valid_from", 1)}
    ).drop("rec_id")


def bus_route_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stored positions in daily loads by arrival time and return the final history."""
    table = assignment_table(spark, create_scratch_folder(spark, "assignments"))
    positions = read_table(spark, data_dir, "bus_gps")
    route_records = positions.select("rec_id", "bus_id", "route_id", "arrived_at")
    for _, daily_records in split_into_daily_loads(route_records, "arrived_at"):
        merge_bus_positions(table, daily_records)
    return table.read().drop("last", "closed_on")
