"""Read and write message logs stored in Kafka topics or equivalent Parquet directories.

A location starting with ``kafka://`` specifies brokers, as in ``kafka://a:9092,b:9092/city.``,
where the optional last part is a common topic prefix. Any other location is a file system path.
Published directories use the raw log schema, so one job can consume another job's output.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    current_timestamp,
    from_json,
    inline,
    lit,
    shiftleft,
    struct,
    substr,
    zeroifnull,
)

from civicflow.functions.columns import ColumnOrName, as_column
from civicflow.operators.rows import join_lookup
from civicflow.sources.files import Folder, Workspace
from civicflow.sources.loads import Load
from civicflow.sources.scratch import short_lived_tables
from civicflow.sources.tables import (
    SCHEMAS,
    create_empty_df,
    read_parquet,
    read_parquet_stream,
)

CONNECTOR = "kafka"

# Maximum number of messages a task sends for a single key when publishing in order.
MESSAGES_PER_ROUND = 5_000_000

_KAFKA_SCHEME = "kafka://"
_PARTITION_BITS = 16


@dataclass(frozen=True)
class Brokers:
    """Kafka cluster connection settings. Requires Spark's ``spark-sql-kafka`` connector."""

    servers: str
    prefix: str = ""

    @classmethod
    def at(cls, location: str) -> "Brokers | None":
        """Parse a ``kafka://`` location, or return ``None`` for a file system path."""
        if not location.startswith(_KAFKA_SCHEME):
            return None
        servers, _, prefix = location.removeprefix(_KAFKA_SCHEME).partition("/")
        return cls(servers, prefix)

    def read_options(
        self, topics: Sequence[str], batch_limit: int | None, from_end: bool
    ) -> dict[str, str]:
        """Return Kafka source options for ``topics``, or for all prefixed topics if empty."""
        subscription = {"subscribe": ",".join(self.prefix + topic for topic in topics)}
        return {
            "kafka.bootstrap.servers": self.servers,
            **(
                subscription
                if topics
                else {"subscribePattern": f"{re.escape(self.prefix)}.*"}
            ),
            "startingOffsets": "latest" if from_end else "earliest",
            **({"maxOffsetsPerTrigger": str(batch_limit)} if batch_limit else {}),
        }

    def write_options(self) -> dict[str, str]:
        """Return Kafka sink options that prevent loss or duplication on producer retries."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
        }

    def to_log(self, records: DataFrame) -> DataFrame:
        """Convert Kafka source rows to the raw log schema. IDs are unique within a topic."""
        return records.select(
            (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("msg_id"),
            substr("topic", lit(len(self.prefix) + 1)).alias("topic"),
            col("partition").alias("partition_no"),
            col("offset").alias("log_offset"),
            col("key").cast("string").alias("msg_key"),
            col("value").alias("payload"),
            col("timestamp").alias("arrived_at"),
        )

    def to_records(self, messages: DataFrame, load: Load) -> DataFrame:
        """Convert outgoing messages to the Kafka sink schema.

        The ``msg_id`` and ``load`` headers are stable across batch retries, so consumers can use
        them to deduplicate.
        """
        header_values = {
            "msg_id": col("msg_id"),
            "load": lit(f"{load.writer}/{load.number}"),
        }
        headers = (
            struct(
                lit(key).alias("key"),
                value.cast("string").cast("binary").alias("value"),
            )
            for key, value in header_values.items()
        )
        return messages.select(
            concat(lit(self.prefix), "topic").alias("topic"),
            col("msg_key").alias("key"),
            col("payload").alias("value"),
            array(*headers).alias("headers"),
        )


def read_log_stream(
    spark: SparkSession,
    location: str,
    topics: Sequence[str],
    batch_limit: int | None = None,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Stream a raw log in micro-batches of at most ``batch_limit`` Kafka records or files.

    A Kafka source subscribes only to ``topics``, if any are given; a file source returns all
    topics. If ``snapshot_dir`` is set, messages that predate the reader's first start are skipped.
    """
    if brokers := Brokers.at(location):
        options = brokers.read_options(
            topics, batch_limit, from_end=snapshot_dir is not None
        )
        return brokers.to_log(
            spark.readStream.format(CONNECTOR).options(**options).load()
        )
    log_df = read_parquet_stream(spark, location, "feed_messages", batch_limit)
    if snapshot_dir is None:
        return log_df
    existing_files = _get_file_snapshot(spark, location, snapshot_dir)
    with_file_df = log_df.withColumn(
        "file", log_df.metadataColumn("_metadata")["file_path"]
    )
    return with_file_df.join(existing_files, "file", "anti").drop("file")


def _get_file_snapshot(
    spark: SparkSession, location: str, snapshot_dir: str
) -> DataFrame:
    """Return the log's file paths as of the first call.

    A timestamp cutoff would not work because timestamps can tie and overlap across files.
    """
    workspace = Workspace(spark, snapshot_dir)
    if not workspace.exists("files"):
        log = read_parquet(spark, location, "feed_messages")
        files = log.select(
            log.metadataColumn("_metadata")["file_path"].alias("file")
        ).distinct()
        with workspace.draft() as staging_dir:
            files.write.parquet(workspace.path(staging_dir))
            workspace.move(staging_dir, "files")
    return spark.read.schema("file string").parquet(workspace.path("files"))


def build_message(
    topic: str,
    payload: Column,
    key: ColumnOrName | None = None,
    when: Column | None = None,
) -> Column:
    """Build an outgoing message struct for every row, or only where ``when`` is true."""
    key = lit(None).cast("string") if key is None else as_column(key)
    message = struct(
        lit(topic).alias("topic"), key.alias("msg_key"), payload.alias("payload")
    )
    return message if when is None else F.when(when, message)


def to_outgoing_messages(df: DataFrame, *messages: Column) -> DataFrame:
    """Explode rows into messages in one pass, with the source ``rec_id`` as ``msg_id``."""
    source_id = col("rec_id") if "rec_id" in df.columns else lit(None).cast("long")
    seq_cols = ["seq_no"] if "seq_no" in df.columns else []
    return df.select(
        source_id.alias("msg_id"), inline(array(*messages)), *seq_cols
    ).filter(col("topic").isNotNull())


def publish(messages: DataFrame, location: str, load: Load) -> None:
    """Publish one load of messages produced by `to_outgoing_messages`.

    Delivery is exactly-once for a directory and at-least-once for Kafka, where a retry resends the
    load. Messages with a ``seq_no`` are published in that order per key; if a key spans several
    partitions, its sequence numbers must increase from one partition to the next.
    """
    is_ordered = "seq_no" in messages.columns
    if brokers := Brokers.at(location):
        options = brokers.write_options()
        with short_lived_tables(messages.sparkSession) as materialize:
            for chunk in (
                _split_into_publish_rounds(materialize(messages))
                if is_ordered
                else [messages]
            ):
                records = brokers.to_records(chunk, load)
                records.write.save(format=CONNECTOR, mode="append", **options)
        return
    if "arrived_at" not in messages.columns:
        messages = messages.withColumn("arrived_at", current_timestamp())
    messages = messages.withColumn("folder", col("topic"))
    if is_ordered:
        messages = messages.sortWithinPartitions("folder", "msg_key", "seq_no")
    workspace = Workspace(messages.sparkSession, location)
    with workspace.draft() as staging_dir:
        messages.write.partitionBy("folder").parquet(workspace.path(staging_dir))
        for topic_dir in workspace.find(f"{staging_dir}/folder=*"):
            target_dir = (
                f"{topic_dir.partition('=')[2]}/{load.number:010d}-{load.writer}"
            )
            if not workspace.exists(target_dir):
                workspace.move(topic_dir, target_dir)


def _split_into_publish_rounds(messages: DataFrame) -> Iterator[DataFrame]:
    """Split messages into sequential chunks of at most ``MESSAGES_PER_ROUND`` per key.

    Kafka preserves per-key order only within a single producer, so a hot key cannot be published
    in parallel.
    """
    key = struct("msg_key").alias("key")
    bounds = messages.groupBy(key).agg(
        F.min("seq_no").alias("first"), F.max("seq_no").alias("last")
    )
    max_offset = bounds.agg(F.max(col("last") - col("first"))).first()[0] or 0
    with_bounds_df = join_lookup(messages.select("*", key), bounds, ["key"])
    offset = zeroifnull(col("seq_no") - col("first"))
    for start in range(0, max_offset + 1, MESSAGES_PER_ROUND):
        chunk = with_bounds_df.filter(
            offset.between(start, start + MESSAGES_PER_ROUND - 1)
        )
        yield chunk.repartition("msg_key").sortWithinPartitions("msg_key", "seq_no")


def get_topic_location(location: str, topic: str) -> str:
    """Return the read location of a topic that was published to ``location``."""
    return location if Brokers.at(location) else f"{location}/{topic}/*"


def read_topic(spark: SparkSession, output_dir: str, topic: str) -> DataFrame:
    """Read the messages published to a topic in an output directory."""
    if not Folder(spark, output_dir).exists(topic):
        return create_empty_df(spark, SCHEMAS["feed_messages"])
    return read_parquet(spark, get_topic_location(output_dir, topic), "feed_messages")


def read_payloads(
    spark: SparkSession, output_dir: str, topic: str, schema: str
) -> DataFrame:
    """Read a published topic and return ``msg_id`` and the parsed JSON payload fields."""
    payload = from_json(col("payload").cast("string"), schema)
    return read_topic(spark, output_dir, topic).select("msg_id", inline(array(payload)))
