"""Expire stored messages according to their topic's retention period."""

from collections.abc import Mapping
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, unix_micros, zeroifnull

from civicflow.functions.times import utc_date
from civicflow.operators.rows import union_by_name
from civicflow.sources.loads import Load
from civicflow.sources.partitioned import ParquetTable
from civicflow.sources.scratch import materialize, create_scratch_folder
from civicflow.sources.tables import SCHEMAS, read_table

# Retention period in days per topic. Unlisted topics never expire.
RETENTION_DAYS = {
    "bus_gps": 1,
    "traffic_signals": 7,
    "air_quality": 90,
    "smart_meters": 365,
    "incidents": 7,
    "transit.enriched_gps": 1,
    "health_advisories": 7,
    "ward_energy_summary": 7,
    "dlq": 30,
}


def get_message_archive(spark: SparkSession, path: str) -> ParquetTable:
    """Return the raw message archive, partitioned so that expiry mostly drops whole partitions."""
    schema = f"{SCHEMAS['feed_messages']}, arrival_date date"
    return ParquetTable(
        spark, path, schema, ["topic", "arrival_date"], free_text=["topic"]
    )


def archive(table: ParquetTable, messages: DataFrame) -> None:
    """Append raw messages to the archive, unless an identical load was already applied."""
    load = Load.of(messages.select("topic", "msg_id", "arrived_at"))
    if not table.has_applied(load):
        table.append(messages.withColumn("arrival_date", utc_date("arrived_at")), load)


def expire(
    table: ParquetTable,
    now: datetime,
    retention_days: Mapping[str, float] = RETENTION_DAYS,
) -> DataFrame:
    """Delete messages past retention and return kept and expired counts per topic and date.

    For each topic, only the partition containing the cutoff is rewritten. An interrupted run is
    safe to retry. Files from earlier runs are removed from the table but remain on disk; see
    `ParquetTable.set_aside`.
    """
    is_expired = _is_expired(now, retention_days)
    report = materialize(_build_expiry_report(table.read(), is_expired))
    affected = report.filter(col("expired") > 0)
    boundary_partitions = table.partitions_of(affected.filter(col("kept") > 0))
    table.replace(
        table.partitions_of(affected),
        table.read(boundary_partitions).filter(~is_expired),
    )
    return report


def topic_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the stored log, apply retention as of the latest arrival and return the report."""
    messages = read_table(spark, data_dir, "feed_messages")
    table = get_message_archive(spark, create_scratch_folder(spark, "archive"))
    archive(table, messages)
    max_arrival_micros = messages.agg(unix_micros(F.max("arrived_at"))).first()[0]
    return expire(
        table,
        datetime.fromtimestamp(0, UTC)
        + timedelta(microseconds=max_arrival_micros or 0),
    )


def _is_expired(now: datetime, retention_days: Mapping[str, float]) -> Column:
    if now.tzinfo is None:
        raise ValueError("now must have a time zone")
    is_expired = lit(False)
    for topic, days in retention_days.items():
        cutoff = now.astimezone(UTC) - timedelta(days=days)
        is_expired |= (col("topic") == topic) & (col("arrived_at") < lit(cutoff))
    return is_expired


def _build_expiry_report(messages: DataFrame, is_expired: Column) -> DataFrame:
    """Summarise the retained and expired messages per partition.

    Uses two scans so that payloads are read only from files that contain expired messages.
    """
    partition_cols = ["topic", "arrival_date"]
    payload_size = zeroifnull(length("payload"))
    retained = messages.filter(~is_expired).select(*partition_cols, "arrived_at")
    expired = messages.filter(is_expired).select(
        *partition_cols, payload_size.alias("bytes")
    )
    return (
        union_by_name(retained, expired)
        .groupBy(*partition_cols)
        .agg(
            count("arrived_at").alias("kept"),
            count("bytes").alias("expired"),
            zeroifnull(F.sum("bytes")).alias("expired_bytes"),
            F.min("arrived_at").alias("oldest_kept"),
        )
    )
