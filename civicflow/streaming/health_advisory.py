"""Publish health advisories from each zone's rolling AQI, with population and school counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from civicflow.functions.payloads import to_payload
from civicflow.functions.times import filter_valid_event_time
from civicflow.operators.windows import ADVISORY_LATENESS, health_advisories
from civicflow.sources.feeds import AIR, decode
from civicflow.sources.messages import (
    build_message,
    to_outgoing_messages,
    read_payloads,
)
from civicflow.sources.tables import (
    read_table,
    read_zone_profile_csv,
    write_zone_profile_csv,
)
from civicflow.streaming.runtime import Job, wait_for

ADVISORY_TOPIC = "health_advisories"
ADVISORY_SCHEMA = (
    "alert_time string, zone string, rolling_avg_aqi double, zone_name string, population int, "
    "number_schools int, health_advisory_text string"
)

READINGS_VIEW = "live_air_readings"
PROFILES_VIEW = "zone_profiles"


def create_views(spark: SparkSession, job: Job, profiles: str) -> None:
    """Register the readings stream and the zone profile CSV as temp views for ad hoc SQL."""
    readings = filter_valid_event_time(decode(job.messages(spark, AIR), AIR))
    job.allowing(readings, ADVISORY_LATENESS).createOrReplaceTempView(READINGS_VIEW)
    read_zone_profile_csv(spark, profiles).createOrReplaceTempView(PROFILES_VIEW)


def start(spark: SparkSession, job: Job, profiles: str) -> list[StreamingQuery]:
    """Publish an advisory, keyed by zone, when a window with unhealthy air quality closes."""
    create_views(spark, job, profiles)
    aqi_readings = spark.table(READINGS_VIEW).select("reading_time", "zone_id", "aqi")
    readings = job.spooled("air", aqi_readings)
    zones = spark.table(PROFILES_VIEW)

    def build_advisories(records: DataFrame) -> DataFrame:
        advisory = build_message(ADVISORY_TOPIC, to_payload("*"), key="zone")
        return to_outgoing_messages(
            health_advisories(records, zones, job.limits), advisory
        )

    return [job.write_windows("advisories", readings, build_advisories, job.publish)]


def health_advisory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job over the stored message log and return the published advisories."""
    job = Job.over_table(spark, data_dir, "feed_messages")
    profiles_path = f"{job.output}/zone_profile.csv"
    write_zone_profile_csv(read_table(spark, data_dir, "zone_profile"), profiles_path)
    wait_for(start(spark, job, profiles_path))
    return read_payloads(spark, job.output, ADVISORY_TOPIC, ADVISORY_SCHEMA).drop(
        "msg_id"
    )
