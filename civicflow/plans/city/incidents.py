"""City-wide incident reports, recomputed from the stored feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, count, count_distinct, grouping_id, lit

from civicflow.functions.columns import map_lookup
from civicflow.functions.times import utc_date
from civicflow.operators import incidents
from civicflow.operators.proximity import filter_located_positions
from civicflow.operators.rows import deduplicate_records
from civicflow.operators.rules import is_aqi_emergency
from civicflow.sources.tables import read_table
from civicflow.thresholds import DEFAULTS, Thresholds


def incidents_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the incidents from all three detectors, matching the streaming job's output."""
    readings = read_table(spark, data_dir, "air_quality")
    positions = filter_located_positions(read_table(spark, data_dir, "bus_gps"))
    return incidents.detect_all_incidents(
        deduplicate_records(readings, "sensor_id", "zone_id", "aqi", "event_time"),
        incidents.jam_runs(read_table(spark, data_dir, "traffic_signals")),
        incidents.compute_bunching_runs(positions),
    )


def build_incident_rollup(
    readings: DataFrame, signals: DataFrame, thresholds: Thresholds = DEFAULTS
) -> DataFrame:
    """Count AQI emergency and gridlock incidents by type, zone and arrival date, with subtotals."""

    def select_rollup_columns(
        records: DataFrame, incident_type: str, entity_col: str
    ) -> DataFrame:
        return records.select(
            lit(incident_type).alias("incident_type"),
            "zone_id",
            utc_date("arrived_at").alias("arrival_date"),
            concat(lit(f"{incident_type}:"), entity_col).alias("entity"),
        )

    hazardous_readings = readings.filter(is_aqi_emergency(thresholds))
    emergencies = deduplicate_records(
        hazardous_readings, "sensor_id", "zone_id", "arrived_at"
    )
    gridlock = incidents.jam_runs(signals, thresholds).filter(
        incidents.is_gridlock(thresholds)
    )
    dimensions = ("incident_type", "zone_id", "arrival_date")
    grain = map_lookup(
        grouping_id(), {0b000: "day", 0b001: "zone", 0b011: "type", 0b111: "all"}
    )
    return (
        select_rollup_columns(emergencies, incidents.AQI_EMERGENCY, "sensor_id")
        .union(
            select_rollup_columns(gridlock, incidents.TRAFFIC_GRIDLOCK, "junction_id")
        )
        .rollup(*dimensions)
        .agg(
            grain.alias("grain"),
            count("*").alias("incidents"),
            count_distinct("entity").alias("entities"),
        )
        .select("grain", *dimensions, "incidents", "entities")
    )


def zone_incident_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incident counts at four grains from the stored air quality and signal records."""
    return build_incident_rollup(
        read_table(spark, data_dir, "air_quality"),
        read_table(spark, data_dir, "traffic_signals"),
    )
