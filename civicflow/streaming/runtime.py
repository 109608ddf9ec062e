"""Shared runtime for streaming jobs: sources, sinks, checkpoints and triggers."""

import logging
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from enum import Enum

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from civicflow.functions.columns import map_lookup
from civicflow.functions.times import seconds_between
from civicflow.session import default_settings, is_local_mode
from civicflow.sources.feeds import Feed, decode
from civicflow.sources.loads import Load
from civicflow.sources.messages import Brokers, publish, read_log_stream
from civicflow.sources.partitioned import ParquetTable
from civicflow.sources.scratch import create_scratch_folder
from civicflow.sources.tables import (
    UNLIMITED_FILE_AGE_OPTIONS,
    read_parquet_stream,
    get_table_path,
)
from civicflow.thresholds import DEFAULTS, Thresholds

_log = logging.getLogger(__name__)

# Maximum number of files per micro-batch when reading a stored table.
BACKLOG_FILES = 2000

# For state that grows with the number of devices or records and must be kept off the JVM heap.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Without Hadoop's native library, the default checkpoint manager forks a process per local file.
_LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    )
}

BatchWriter = Callable[[DataFrame, Load], None]


class Mode(Enum):
    """Execution mode, which determines how a job handles the end of its input.

    ``LIVE`` runs until it is stopped. ``CATCH_UP`` processes the available data and stops, leaving
    open windows in the checkpoint. ``BACKLOG`` treats the input as complete and unordered:
    no record is late, and every window closes.
    """

    LIVE = "live"
    CATCH_UP = "catch-up"
    BACKLOG = "backlog"


@dataclass(frozen=True)
class Job:
    """Source, output and checkpoint configuration for a streaming job.

    Tables are written to the ``output`` folder, as are messages unless ``brokers`` specifies a
    Kafka location. ``batch_limit`` caps the files or Kafka records per micro-batch.
    ``source_names`` and ``output_names`` map the library's topic names to the external names used
    for reading and writing, where they differ.
    """

    source: str
    output: str
    checkpoint: str
    mode: Mode = Mode.LIVE
    brokers: str | None = None
    interval_sec: int = 10
    batch_limit: int | None = None
    from_end: bool = False
    limits: Thresholds = DEFAULTS
    source_names: Mapping[str, str] = field(default_factory=dict)
    output_names: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def over_table(cls, spark: SparkSession, data_dir: str, table: str) -> "Job":
        """Create a backlog job that reads a stored table and writes to a scratch folder."""
        folder = create_scratch_folder(spark, "job")
        locations = (
            get_table_path(data_dir, table),
            f"{folder}/output",
            f"{folder}/checkpoint",
        )
        return cls(*locations, Mode.BACKLOG, batch_limit=BACKLOG_FILES)

    def unsplit(self) -> "Job":
        """Return the job with no batch limit in backlog mode, or unchanged in other modes.

        A backlog is unordered, so steps that depend on arrival order must read it in one batch.
        """
        return replace(self, batch_limit=None) if self.mode is Mode.BACKLOG else self

    @property
    def message_location(self) -> str:
        """The Kafka location or folder that the job publishes messages to."""
        return self.brokers or self.output

    def messages(
        self, spark: SparkSession, *topics: Feed | str, reader: str = ""
    ) -> DataFrame:
        """Read the source as a stream of raw messages.

        ``reader`` distinguishes multiple readers within the same job.
        """
        topic_names = [
            topic.name if isinstance(topic, Feed) else topic for topic in topics
        ]
        start_offsets_path = (
            f"{self.checkpoint}/start/{reader}" if self.from_end else None
        )
        external_names = [self.source_names.get(name, name) for name in topic_names]
        stream = read_log_stream(
            spark, self.source, external_names, self.batch_limit, start_offsets_path
        )
        external_to_internal = {
            external: internal for internal, external in self.source_names.items()
        }
        if conflicting_topics := sorted(
            self.source_names.keys() - external_to_internal.keys()
        ):
            stream = stream.filter(~col("topic").isin(conflicting_topics))
        return _rename_topics(stream, external_to_internal)

    def records(self, spark: SparkSession, feed: Feed) -> DataFrame:
        """Read a stream of records from the source, either the feed's typed table or its topic."""
        if Brokers.at(self.source):
            return decode(self.messages(spark, feed), feed).drop("topic")
        if self.from_end:
            raise ValueError("only a message log can be read from its end")
        return read_parquet_stream(spark, self.source, feed.name, self.batch_limit)

    def allowing(
        self,
        records: DataFrame,
        lateness_sec: int,
        event_time_col: str = "reading_time",
        most_ahead: float | None = None,
        name: str = "records",
    ) -> DataFrame:
        """Apply a watermark with a delay of ``lateness_sec``, except in backlog mode.

        One device with a fast clock would advance the watermark for all keys, so records whose
        event time is more than ``most_ahead`` seconds after their arrival are dropped. The default
        is half of ``lateness_sec``. `count_dropped_rows` reports both late and future-dated rows.
        Each input of a query needs a unique ``name``.
        """
        if self.mode is Mode.BACKLOG:
            return records
        max_clock_skew_sec = lateness_sec / 2 if most_ahead is None else most_ahead
        is_future_dated = (
            seconds_between("arrived_at", event_time_col) > max_clock_skew_sec
        )
        return (
            records.observe(
                f"{name} received", count_if(is_future_dated).alias("timed_ahead")
            )
            .filter(~is_future_dated)
            .withWatermark(event_time_col, f"{lateness_sec} seconds")
            # observe() blocks predicate pushdown, so every record counts towards the watermark.
            .observe(f"{name} accepted", count("*").alias("rows"))
        )

    def spooled(self, name: str, records: DataFrame) -> DataFrame:
        """Return the input for `write_windows`, first staging all of it to Parquet in backlog mode.

        Reading and decoding, which is most of the work, then runs in bounded micro-batches and can
        resume from a checkpoint.
        """
        if self.mode is not Mode.BACKLOG:
            return records
        spark = records.sparkSession
        path = f"{self.checkpoint}/spooled/{name}"
        sink = records.writeStream.format("parquet").option("path", path)
        wait_for([self._start(spark, f"spooling/{name}", sink, {})])
        return (
            spark.readStream.schema(records.schema)
            .options(**UNLIMITED_FILE_AGE_OPTIONS)
            .parquet(path)
        )

    def publish(self, messages: DataFrame, load: Load) -> None:
        """Publish a batch of outgoing messages. Can be used as a `BatchWriter`."""
        publish(
            _rename_topics(messages, self.output_names), self.message_location, load
        )

    def write(
        self,
        name: str,
        rows: DataFrame,
        writer: BatchWriter,
        output_mode: str = "append",
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start a query with its own checkpoint that passes each micro-batch to ``writer``."""
        spark = rows.sparkSession

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            writer(batch, Load(query_id, batch_id))

        sink = rows.writeStream.foreachBatch(write_batch).outputMode(output_mode)
        return self._start(spark, name, sink, settings or {})

    def write_windows(
        self,
        name: str,
        records: DataFrame,
        aggregate_fn: Callable[[DataFrame], DataFrame],
        writer: BatchWriter,
        settings: Mapping[str, str] | None = None,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Apply the windowed aggregation ``aggregate_fn`` to `spooled` records and `write` it.

        In backlog mode no window can close until all input is read, so the aggregation runs as a
        single batch, which can spill to disk and needs no state store.
        """
        if self.mode is not Mode.BACKLOG:
            return self.write(
                name, aggregate_fn(records), writer, output_mode, settings
            )

        def write_backlog(batch: DataFrame, load: Load) -> None:
            if load.number > 0:
                raise RuntimeError(
                    "the backlog has grown since its windows were closed"
                )
            writer(aggregate_fn(batch), load)

        return self.write(name, records, write_backlog, settings=settings)

    def upsert(
        self, name: str, aggregates: DataFrame, table: ParquetTable, keys: Sequence[str]
    ) -> StreamingQuery:
        """Start an update-mode query that upserts changed aggregate rows into ``table``."""
        # No-data micro-batches change no rows; the next batch with data evicts closed windows.
        settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
        if self.mode is Mode.BACKLOG:
            settings |= ROCKSDB_STATE_CONF
        return self.write(
            name,
            aggregates,
            lambda updates, _: table.upsert(updates, keys),
            "update",
            settings,
        )

    def _start(
        self,
        spark: SparkSession,
        name: str,
        sink: DataStreamWriter,
        settings: Mapping[str, str],
    ) -> StreamingQuery:
        if is_local_mode(spark):
            # AQE never coalesces state partitions, and the default 200 is too many for one machine.
            num_cores = str(spark.sparkContext.defaultParallelism)
            settings = {
                **settings,
                **_LOCAL_CHECKPOINT_CONF,
                "spark.sql.shuffle.partitions": num_cores,
            }
        live_trigger = {"processingTime": f"{self.interval_sec} seconds"}
        sink = sink.trigger(
            **(live_trigger if self.mode is Mode.LIVE else {"availableNow": True})
        )
        with default_settings(spark, settings):
            return sink.start(checkpointLocation=f"{self.checkpoint}/{name}")


def count_dropped_rows(query: StreamingQuery) -> dict[int, Counter]:
    """Return the ``late`` and ``timed_ahead`` counts for each recent batch that dropped rows.

    Spark counts late rows after partial aggregation, so ``late`` is a lower bound on the number of
    late input records.
    """
    dropped_by_batch = {}
    for progress in query.recentProgress:
        observed_metrics = [
            metrics.asDict() for metrics in progress.observedMetrics.values()
        ]
        if dropped := +Counter(
            late=sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            ),
            timed_ahead=sum(
                metrics.get("timed_ahead", 0) for metrics in observed_metrics
            ),
        ):
            dropped_by_batch[progress.batchId] = dropped
    return dropped_by_batch


def wait_for(queries: Sequence[StreamingQuery], independent: bool = False) -> None:
    """Wait for all queries to terminate and raise the first failure, if any.

    A failure stops the other queries, so that it is noticed and the job is restarted from its
    checkpoints. If ``independent`` is true, they keep running instead. Dropped rows reported by
    `count_dropped_rows` are logged as warnings.
    """
    running = list(queries)
    failures = []
    last_logged_batch = {query.id: -1 for query in queries}
    try:
        while running and (independent or not failures):
            query = running.pop(0)
            try:
                if not query.awaitTermination(timeout=1):
                    running.append(query)
            except StreamingQueryException as exc:
                failures.append(exc)
            if (
                progress := query.lastProgress
            ) and progress.batchId > last_logged_batch[query.id]:
                for batch_id, dropped in count_dropped_rows(query).items():
                    if last_logged_batch[query.id] < batch_id <= progress.batchId:
                        _log.warning(
                            "batch %d of query %s dropped %s",
                            batch_id,
                            query.id,
                            dict(dropped),
                        )
                last_logged_batch[query.id] = progress.batchId
    finally:
        for query in queries:
            query.stop()
    if failures:
        raise failures[0]


def _rename_topics(messages: DataFrame, topic_mapping: Mapping[str, str]) -> DataFrame:
    if not topic_mapping:
        return messages
    return messages.withColumn(
        "topic", coalesce(map_lookup(col("topic"), topic_mapping), "topic")
    )
