"""Enrich each smog alert with recent red-light congestion in its zone.

A stream-stream join would pair every alert with every recent signal override in its zone. Instead,
Spark's window state only buffers the records until the watermarks of both feeds pass the end of a
period. That period's alerts are then emitted together with the overrides in their lookback range,
and running totals over the combined timeline give each alert's statistics.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from civicflow.functions.columns import column_names, all_not_null
from civicflow.functions.payloads import to_payload
from civicflow.functions.times import MINUTE, seconds_between, filter_valid_event_time
from civicflow.operators.lookback import with_lookback_stats
from civicflow.operators.rules import is_aqi_emergency, needs_override
from civicflow.sources.feeds import AIR, SIGNALS, Feed
from civicflow.sources.loads import Load
from civicflow.sources.messages import (
    build_message,
    to_outgoing_messages,
    read_payloads,
)
from civicflow.sources.scratch import short_lived_tables
from civicflow.sources.tables import get_table_path
from civicflow.streaming.runtime import ROCKSDB_STATE_CONF, Job, wait_for

CONTEXT_TOPIC = "alerts.smog_context"
CONTEXT_SCHEMA = "zone_id string, aqi int, reading_time timestamp, overrides bigint, peak_wait_sec int"
LOOKBACK = 10 * MINUTE
PERIOD = 5 * MINUTE


def start(
    spark: SparkSession, job: Job, signals: str, lateness_sec: int = 5 * MINUTE
) -> list[StreamingQuery]:
    """Join the air readings at ``job.source`` with the signal records at ``signals``.

    An alert is emitted once both feeds are ``lateness_sec`` past the end of its period. After a
    restart, Spark needs a record from each feed before the watermark can advance.
    """

    def read_matching_events(
        source: str, feed: Feed, condition: Column, value_col: str
    ) -> DataFrame:
        records = filter_valid_event_time(
            replace(job, source=source).records(spark, feed)
        )
        return (
            job.allowing(records, lateness_sec, name=feed.name)
            .filter(condition)
            .withColumns({"is_alert": lit(feed is AIR), "value": col(value_col)})
            .select("is_alert", "rec_id", "zone_id", "reading_time", "value")
        )

    def publish_enriched_alerts(finalized_events: DataFrame, load: Load) -> None:
        with short_lived_tables(spark) as materialize_temp:
            job.publish(
                _build_context_messages(materialize_temp(finalized_events.distinct())),
                load,
            )

    alerts = read_matching_events(job.source, AIR, is_aqi_emergency(job.limits), "aqi")
    is_congested = needs_override(job.limits) & all_not_null("zone_id")
    events = job.spooled(
        "events",
        alerts.union(
            read_matching_events(signals, SIGNALS, is_congested, "avg_wait_sec")
        ),
    )
    return [
        job.write_windows(
            "smog_context",
            events,
            _assign_periods,
            publish_enriched_alerts,
            ROCKSDB_STATE_CONF,
        )
    ]


def read_published_context(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the enriched alerts from the output directory."""
    enriched_alerts = read_payloads(spark, output_dir, CONTEXT_TOPIC, CONTEXT_SCHEMA)
    return enriched_alerts.withColumnRenamed("msg_id", "rec_id")


def smog_congestion_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job over the stored air and signal records and return the enriched alerts."""
    job = Job.over_table(spark, data_dir, AIR.name)
    wait_for(start(spark, job, get_table_path(data_dir, SIGNALS.name)))
    return read_published_context(spark, job.output)


def _assign_periods(events: DataFrame) -> DataFrame:
    """Assign alerts to their own period, and overrides to every period whose lookback has them."""
    window = F.window(
        "reading_time", f"{LOOKBACK + PERIOD} seconds", f"{PERIOD} seconds"
    )
    in_last_period = seconds_between("reading_time", "window.end") <= PERIOD
    event_cols = ["is_alert", "rec_id", "zone_id", "value"]
    return (
        events.select("*", window)
        .filter(~col("is_alert") | in_last_period)
        .groupBy("window", *event_cols, unix_micros("reading_time").alias("micros"))
        .count()
        .select(*event_cols, timestamp_micros("micros").alias("reading_time"))
    )


def _build_context_messages(events: DataFrame) -> DataFrame:
    alerts = (
        events.filter("is_alert").withColumnRenamed("value", "aqi").drop("is_alert")
    )
    overrides = events.filter(~col("is_alert"))
    enriched_alerts = with_lookback_stats(
        alerts, overrides, "zone_id", time="reading_time", value="value", span=LOOKBACK
    )
    return to_outgoing_messages(
        enriched_alerts.withColumnsRenamed(
            {"recent_count": "overrides", "recent_max": "peak_wait_sec"}
        ),
        build_message(
            CONTEXT_TOPIC, to_payload(*column_names(CONTEXT_SCHEMA)), key="zone_id"
        ),
    )
