"""Republish a feed from its stored table."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from civicflow.functions.payloads import to_compact_payload
from civicflow.operators.rows import deduplicate_records
from civicflow.sources.feeds import AIR, Feed, get_payload_field_name
from civicflow.sources.loads import Load
from civicflow.sources.messages import (
    build_message,
    to_outgoing_messages,
    publish,
    read_topic,
)
from civicflow.sources.scratch import create_scratch_folder
from civicflow.sources.tables import read_table


def republish(records: DataFrame, feed: Feed, destination: str) -> None:
    """Deduplicate the records and publish them in the device's JSON format, keyed by device id."""
    deduplicated = deduplicate_records(records, *feed.columns)
    payload = to_compact_payload(
        {get_payload_field_name(name): col(name) for name in feed.columns},
        doubles=[name for name, dtype in feed.columns.items() if dtype == "double"],
    )
    messages = to_outgoing_messages(
        deduplicated, build_message(feed.name, payload, key=feed.device)
    )
    publish(messages, destination, Load(writer=uuid.uuid4().hex, number=0))


def keyed_json_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the stored air readings to a scratch directory and return the written messages."""
    output_dir = create_scratch_folder(spark, "republished")
    republish(read_table(spark, data_dir, AIR.name), AIR, output_dir)
    return read_topic(spark, output_dir, AIR.name).select(
        col("msg_id").alias("rec_id"),
        "msg_key",
        col("payload").cast("string").alias("msg_value"),
    )
