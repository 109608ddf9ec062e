"""Throttle smog alerts to one notice per zone per cool-down period."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, when
from pyspark.sql.streaming import StreamingQuery

from civicflow.functions.columns import column_names, null_as_false, all_not_null
from civicflow.functions.payloads import to_payload
from civicflow.functions.times import MINUTE, seconds_between
from civicflow.operators.rows import join_lookup, union_by_name, deduplicate_records
from civicflow.operators.rules import is_aqi_emergency
from civicflow.operators.sequences import Timelines
from civicflow.operators.spacing import throttle_arrivals
from civicflow.sources.feeds import AIR, ARRIVAL_ORDER
from civicflow.sources.messages import (
    build_message,
    to_outgoing_messages,
    read_payloads,
)
from civicflow.sources.scratch import Materialize
from civicflow.streaming.arrival_order import HOLD_SEC, ArrivalOrderProcessor
from civicflow.streaming.runtime import Job, wait_for
from civicflow.thresholds import Thresholds

NOTICE_TOPIC = "alerts.smog_notices"
NOTICE_SCHEMA = "zone_id string, sensor_id string, aqi int, arrived_at timestamp, suppressed_before bigint"
LATE_TOPIC = "air_quality.out_of_order"

_REPORTED_COLUMNS = ("zone_id", "sensor_id", "aqi")

# Per-zone state: the running alert count, and the time and alert number of the latest notice.
_STATE_SCHEMA = "zone_id string, last_alert_no bigint, last_notice_at timestamp, last_notice_no bigint"


def start(
    spark: SparkSession,
    job: Job,
    cool_down_sec: int = 30 * MINUTE,
    hold_sec: int = HOLD_SEC,
) -> list[StreamingQuery]:
    """Publish an alert if its zone's cool-down has elapsed, with the suppressed alert count.

    Suppressed alerts do not extend the cool-down. Readings more than ``hold_sec`` out of order,
    such as late replays, are routed to ``LATE_TOPIC``.
    """
    step = partial(_suppress_alerts, job.limits, cool_down_sec)
    processor = ArrivalOrderProcessor(step, _STATE_SCHEMA, LATE_TOPIC, hold_sec)
    readings = job.unsplit().records(spark, AIR)
    return [
        processor.start(
            job, "notices", readings.select(*ARRIVAL_ORDER, *_REPORTED_COLUMNS)
        )
    ]


def read_published_notices(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the published notices, each with the ``rec_id`` of the record that triggered it."""
    notices = read_payloads(spark, output_dir, NOTICE_TOPIC, NOTICE_SCHEMA)
    return notices.withColumnRenamed("msg_id", "rec_id")


def smog_alert_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job over the stored air readings and return the published notices."""
    job = Job.over_table(spark, data_dir, AIR.name)
    wait_for(start(spark, job))
    return read_published_notices(spark, job.output)


def _suppress_alerts(
    limits: Thresholds,
    cool_down: int,
    batch: DataFrame,
    zones: DataFrame,
    keep: Materialize,
) -> tuple[DataFrame, DataFrame]:
    hazardous_df = batch.filter(is_aqi_emergency(limits) & all_not_null("zone_id"))
    deduplicated_df = deduplicate_records(
        hazardous_df, *_REPORTED_COLUMNS, "arrived_at"
    )
    alerts = keep(join_lookup(deduplicated_df, zones, ["zone_id"], "left"))
    eligible_df = alerts.filter(
        ~null_as_false(seconds_between("last_notice_at", "arrived_at") < cool_down)
    )
    throttled_df = throttle_arrivals(eligible_df, ["zone_id"], cool_down)
    numbered_df = keep(
        Timelines(alerts, ["zone_id"], ARRIVAL_ORDER)
        .with_sequence_no(alerts)
        .withColumn("alert_no", col("seq_no") + coalesce("last_alert_no", lit(0)))
        .drop("seq_no")
        .join(
            throttled_df.select("rec_id", lit(True).alias("is_notice")),
            "rec_id",
            "left",
        )
    )

    # A zone has at most one notice per cool-down, so each window partition stays small.
    prev_notice_no = lag("alert_no").over(
        Window.partitionBy("zone_id").orderBy("alert_no")
    )
    num_suppressed = (
        col("alert_no") - coalesce(prev_notice_no, "last_notice_no", lit(0)) - 1
    )
    notices = numbered_df.filter("is_notice").withColumn(
        "suppressed_before", num_suppressed
    )
    message = build_message(
        NOTICE_TOPIC, to_payload(*column_names(NOTICE_SCHEMA)), key="zone_id"
    )
    return to_outgoing_messages(notices, message), _update_zone_state(
        numbered_df, zones
    )


def _update_zone_state(alerts: DataFrame, zones: DataFrame) -> DataFrame:
    updates_df = alerts.select(
        "zone_id",
        col("alert_no").alias("last_alert_no"),
        when(col("is_notice"), col("arrived_at")).alias("last_notice_at"),
        when(col("is_notice"), col("alert_no")).alias("last_notice_no"),
    )
    max_exprs = [F.max(name).alias(name) for name in updates_df.columns[1:]]
    return union_by_name(updates_df, zones).groupBy("zone_id").agg(*max_exprs)
