"""Write 15-minute energy summaries per ward to a live keyed topic and a partitioned history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from civicflow.functions.payloads import to_payload
from civicflow.functions.times import filter_valid_event_time
from civicflow.operators.windows import ENERGY_LATENESS, energy_summaries
from civicflow.sources.feeds import METERS, decode
from civicflow.sources.messages import build_message, to_outgoing_messages
from civicflow.streaming.runtime import Job, wait_for
from civicflow.upkeep.energy_history import energy_history

SUMMARY_TOPIC = "ward_energy_summary"


def start(spark: SparkSession, job: Job) -> list[StreamingQuery]:
    """Publish a ward's summary on every update and append it to the history on window close."""
    decoded = job.allowing(
        filter_valid_event_time(decode(job.messages(spark, METERS), METERS)),
        ENERGY_LATENESS,
    )
    readings = job.spooled(
        "meters", decoded.select("reading_time", "ward_id", *METERS.measures)
    )

    def build_summary_messages(records: DataFrame) -> DataFrame:
        message = build_message(SUMMARY_TOPIC, to_payload("*"), key="ward_id")
        return to_outgoing_messages(energy_summaries(records), message)

    history = energy_history(spark, job.output)
    return [
        job.write_windows(
            "summary_feed",
            readings,
            build_summary_messages,
            job.publish,
            output_mode="update",
        ),
        job.write_windows("history", readings, energy_summaries, history.append),
    ]


def ward_energy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job over the stored message log and return the resulting history."""
    job = Job.over_table(spark, data_dir, "feed_messages")
    wait_for(start(spark, job))
    return energy_history(spark, job.output).read()
