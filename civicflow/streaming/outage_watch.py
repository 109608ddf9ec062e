"""Detect air sensor outages so that missing data is not mistaken for clean air.

Event time is broker time, advanced by the latest arrival from any sensor. A per-sensor timeout
reports the outage while the sensor is still offline, and a second notification follows on recovery.
"""

import itertools
import sys
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from civicflow.functions.columns import clamp
from civicflow.functions.payloads import to_payload
from civicflow.functions.times import MICROS_PER_SECOND, MINUTE, period_index
from civicflow.sources.feeds import AIR
from civicflow.sources.messages import (
    build_message,
    to_outgoing_messages,
    read_payloads,
)
from civicflow.sources.tables import read_table
from civicflow.streaming.runtime import ROCKSDB_STATE_CONF, Job, Mode, wait_for

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTAGE_TOPIC = "air_quality.outages"
OUTAGE_THRESHOLD = 20 * MINUTE
_SENSOR_PERIOD_KEYS = ["sensor_id", "period"]
_BATCHES_PER_MERGE = 50
_MICROS_PER_MILLI = 1000

# Timestamp range supported by both watermarks and pandas, in epoch microseconds: 1970 to 2255.
_CLOCK_RANGE = (_MICROS_PER_MILLI, 2**53)


def start(
    spark: SparkSession, job: Job, lateness_sec: int = 10
) -> list[StreamingQuery]:
    """Publish a notification, keyed by sensor, when an outage begins and when it ends."""
    lateness_sec = 0 if job.mode is Mode.BACKLOG else lateness_sec
    # Timeouts have millisecond precision; round event time up so they do not miss an outage.
    event_time_micros = clamp(col("last") + _MICROS_PER_MILLI - 1, *_CLOCK_RANGE)
    notifications = (
        _aggregate_activity_spans(job.unsplit().records(spark, AIR))
        .withColumn("clock", timestamp_micros(event_time_micros))
        .withWatermark("clock", f"{lateness_sec} seconds")
        .groupBy("sensor_id")
        .applyInPandasWithState(
            partial(_detect_outages, OUTAGE_THRESHOLD * MICROS_PER_SECOND),
            outputStructType="sensor_id string, last_seen long, back_at long",
            stateStructType="last_seen long",
            outputMode="append",
            timeoutConf=GroupStateTimeout.EventTimeTimeout,
        )
        .withColumns(
            {name: timestamp_micros(name) for name in ("last_seen", "back_at")}
        )
    )
    messages = to_outgoing_messages(
        notifications, build_message(OUTAGE_TOPIC, to_payload("*"), key="sensor_id")
    )
    return [job.write("outages", messages, job.publish, settings=ROCKSDB_STATE_CONF)]


def outages(spark: SparkSession, output: str, readings: DataFrame) -> DataFrame:
    """Return one row per outage in the output folder.

    Ongoing outages are measured up to the latest arrival in ``readings``.
    """
    latest_arrival = readings.agg(F.max("arrived_at")).scalar()
    schema = "sensor_id string, last_seen timestamp, back_at timestamp"
    duration_micros = unix_micros(coalesce("back_at", latest_arrival)) - unix_micros(
        "last_seen"
    )
    return (
        read_payloads(spark, output, OUTAGE_TOPIC, schema)
        .groupBy("sensor_id", "last_seen")
        .agg(F.max("back_at").alias("back_at"))
        .withColumn("silent_sec", duration_micros / MICROS_PER_SECOND)
        .where(col("silent_sec") > OUTAGE_THRESHOLD)
    )


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job over the stored air readings and return the detected outages."""
    job = Job.over_table(spark, data_dir, AIR.name)
    wait_for(start(spark, job))
    return outages(spark, job.output, read_table(spark, data_dir, AIR.name))


def _aggregate_activity_spans(readings: DataFrame) -> DataFrame:
    """Reduce readings to each sensor's ``first`` and ``last`` arrival per period.

    A period is too short to contain an outage. Spark does not allow a streaming aggregation before
    `applyInPandasWithState`, so this aggregates manually, before and after a shuffle. The state
    function then receives few rows per period, even for a high-volume sensor.
    """
    arrival_micros = unix_micros("arrived_at")
    spans = readings.select(
        "sensor_id",
        period_index("arrived_at", OUTAGE_THRESHOLD).alias("period"),
        arrival_micros.alias("first"),
        arrival_micros.alias("last"),
    )
    return (
        spans.mapInArrow(_merge_spans, spans.schema)
        .repartition(*_SENSOR_PERIOD_KEYS)
        .mapInArrow(_merge_spans, spans.schema)
    )


def _merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(itertools.islice(batches, _BATCHES_PER_MERGE)):
        spans = pa.Table.from_batches(chunk)
        grouped = spans.group_by(_SENSOR_PERIOD_KEYS, use_threads=False)
        merged = grouped.aggregate([("first", "min"), ("last", "max")])
        bounds = merged.select([*_SENSOR_PERIOD_KEYS, "first_min", "last_max"])
        yield from bounds.rename_columns(spans.column_names).to_batches()


def _detect_outages(
    longest: int,
    key: tuple[str | None],
    spans: Iterable[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    (sensor_id,) = key
    if sensor_id is None:
        return
    if state.hasTimedOut:
        yield pd.DataFrame(
            {"sensor_id": sensor_id, "last_seen": state.get, "back_at": None}
        )
        return

    intervals = np.concatenate(
        [pdf[["first", "last"]].to_numpy("int64") for pdf in spans]
    )
    if state.exists:
        intervals = np.vstack([np.maximum(intervals, state.get[0]), state.get * 2])
    starts, ends = intervals[np.argsort(intervals[:, 0])].T
    ends = np.maximum.accumulate(ends)
    state.update((int(ends[-1]),))
    timeout_ms = int(ends[-1] + longest) // _MICROS_PER_MILLI
    state.setTimeoutTimestamp(max(timeout_ms, state.getCurrentWatermarkMs(), 1))

    gap_indices = np.flatnonzero(starts[1:] - ends[:-1] > longest)
    if len(gap_indices):
        yield pd.DataFrame(
            {
                "sensor_id": sensor_id,
                "last_seen": ends[gap_indices],
                "back_at": starts[gap_indices + 1],
            }
        )
