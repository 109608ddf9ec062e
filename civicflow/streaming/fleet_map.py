"""Maintain a table of the latest position per route and bus for the live map."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from civicflow.functions.columns import all_not_null
from civicflow.operators.rows import get_last_per_key
from civicflow.operators.rules import passenger_update_fields
from civicflow.sources.feeds import ARRIVAL_ORDER, BUS
from civicflow.sources.loads import Load
from civicflow.sources.partitioned import ParquetTable
from civicflow.streaming.runtime import Job, wait_for

_BUS_KEYS = ("route_id", "bus_id")
_NUM_ROUTE_BUCKETS = 32


def fleet_table(spark: SparkSession, output: str) -> ParquetTable:
    """Return the latest-position table in the output folder, partitioned by route hash bucket."""
    schema = (
        "route_id string, bus_id string, rec_id bigint, lat double, lon double, speed_kmh int, "
        "status string, occupancy string, updated_at string, arrived_at timestamp, route_group int"
    )
    return ParquetTable(spark, f"{output}/fleet_latest", schema, ["route_group"])


def start(spark: SparkSession, job: Job) -> list[StreamingQuery]:
    """Upsert each micro-batch, rewriting only the partitions that have new positions.

    The latest arrival per key is always kept, so batches can safely be replayed or reordered.
    """
    table = fleet_table(spark, job.output)

    def upsert_batch(positions: DataFrame, _: Load) -> None:
        latest = get_last_per_key(positions, _BUS_KEYS, ARRIVAL_ORDER).select(
            *passenger_update_fields(),
            *ARRIVAL_ORDER,
            "speed_kmh",
            col("event_time").alias("updated_at"),
            pmod(F.hash("route_id"), lit(_NUM_ROUTE_BUCKETS)).alias("route_group"),
        )
        table.upsert(latest, _BUS_KEYS, ARRIVAL_ORDER)

    positions = job.records(spark, BUS).filter(all_not_null(*_BUS_KEYS, "lat", "lon"))
    return [job.write("fleet", positions, upsert_batch)]


def fleet_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job over the stored bus positions and return the final table."""
    job = Job.over_table(spark, data_dir, BUS.name)
    wait_for(start(spark, job))
    return fleet_table(spark, job.output).read().drop("route_group")
