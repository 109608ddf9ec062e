"""Land the raw message log in one typed table per feed and quarantine invalid messages.

The output folder has the standard data folder layout, so reports can run on it directly.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from civicflow.functions.columns import all_not_null
from civicflow.functions.times import utc_date, with_reading_time
from civicflow.operators.rows import union_by_name
from civicflow.operators.validation import INVALID_JSON
from civicflow.session import default_settings
from civicflow.sources.feeds import FEEDS, Feed, is_topic, with_feed_columns
from civicflow.sources.loads import Load
from civicflow.sources.partitioned import ParquetTable
from civicflow.sources.scratch import cached, materialize
from civicflow.sources.tables import SCHEMAS, get_table_path
from civicflow.streaming.runtime import Job, wait_for

LANDED = "LANDED"
QUARANTINE = "quarantine"

# Only the DataSource V2 Parquet reader can compute counts from file footers.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.sources.useV1SourceList": "avro,csv,json,kafka,orc,text",
}


def with_outcome(messages: DataFrame) -> DataFrame:
    """Decode messages and add ``outcome`` and ``event_date`` (from the device timestamp)."""
    outcome = (
        when(~is_topic(*FEEDS), "UNKNOWN_TOPIC")
        .when(~col("is_object"), INVALID_JSON)
        .when(col("reading_time").isNull(), "UNREADABLE_TIME")
        .otherwise(LANDED)
    )
    return with_reading_time(with_feed_columns(messages, *FEEDS)).withColumns(
        {"outcome": outcome, "event_date": utc_date("reading_time")}
    )


def get_landing_table(spark: SparkSession, output: str, feed: Feed) -> ParquetTable:
    """Return a feed's landing table in the output folder, partitioned by ``event_date``."""
    schema = f"{feed.schema}, event_date date"
    return ParquetTable(
        spark, get_table_path(output, feed.name), schema, ["event_date"]
    )


def get_quarantine_table(spark: SparkSession, output: str) -> ParquetTable:
    """Return the table of rejected messages, stored unmodified with their rejection reason."""
    schema = f"{SCHEMAS['feed_messages']}, outcome string"
    return ParquetTable(spark, get_table_path(output, QUARANTINE), schema, ["outcome"])


def start(spark: SparkSession, job: Job) -> list[StreamingQuery]:
    """Decode all topics in one pass and append each batch exactly once to the five tables."""
    is_landed = col("outcome") == LANDED
    tables = {feed.name: get_landing_table(spark, job.output, feed) for feed in FEEDS}
    tables[QUARANTINE] = get_quarantine_table(spark, job.output)
    predicates = {feed.name: is_landed & is_topic(feed) for feed in FEEDS} | {
        QUARANTINE: ~is_landed
    }
    # One struct column per table, so only output data is cached and each write scans one column.
    struct_cols = [
        when(predicates[name], struct(*tables[name].columns)).alias(name)
        for name in tables
    ]

    def append_batch(batch: DataFrame, load: Load) -> None:
        with cached(batch) as decoded:
            for name, table in tables.items():
                table.append(
                    decoded.filter(all_not_null(name)).select(f"{name}.*"), load
                )

    return [
        job.write(
            "landing",
            with_outcome(job.messages(spark)).select(struct_cols),
            append_batch,
        )
    ]


def count_landing_outcomes(spark: SparkSession, output: str) -> DataFrame:
    """Count the messages currently in the output tables by topic, outcome and date."""
    message_count = count("*").alias("messages")
    with default_settings(spark, _AGGREGATE_PUSHDOWN_CONF):
        landed_counts = [
            get_landing_table(spark, output, feed)
            .read()
            .groupBy("event_date")
            .agg(message_count)
            .select(lit(feed.name).alias("topic"), lit(LANDED).alias("outcome"), "*")
            for feed in FEEDS
        ]
        rejected_counts = (
            get_quarantine_table(spark, output)
            .read()
            .groupBy("topic", "outcome")
            .agg(message_count)
        )
        # Materialize the counts while the pushdown settings are still in effect.
        return materialize(union_by_name(*landed_counts, rejected_counts))


def feed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job over the stored message log and return counts of the rows written."""
    job = Job.over_table(spark, data_dir, "feed_messages")
    wait_for(start(spark, job))
    return count_landing_outcomes(spark, job.output)
