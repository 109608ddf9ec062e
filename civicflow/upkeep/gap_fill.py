"""Interpolate missing readings in each meter's time series so ward totals are not undercounted."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    explode,
    lead,
    lit,
    mode,
    sequence,
    timestamp_seconds,
    when,
)

from civicflow.functions.columns import null_as_false, all_not_null
from civicflow.functions.times import (
    DAY,
    period_index,
    filter_valid_event_time,
    utc_date,
)
from civicflow.operators.rows import get_last_per_key
from civicflow.operators.windows import QUARTER_HOUR
from civicflow.sources.feeds import ARRIVAL_ORDER
from civicflow.sources.partitioned import ParquetTable
from civicflow.sources.scratch import create_scratch_folder, short_lived_tables
from civicflow.sources.tables import read_table


def series_table(spark: SparkSession, output: str) -> ParquetTable:
    """Return the table of observed and interpolated readings in the output directory."""
    schema = (
        "meter_id string, slot_start timestamp, ward_id string, kwh_reading double, "
        "estimated boolean, date date"
    )
    return ParquetTable(spark, f"{output}/meter_series", schema, ["date"])


def outage_table(spark: SparkSession, output: str) -> ParquetTable:
    """Return the table of gaps too long to interpolate, with the slots before and after each."""
    schema = "meter_id string, ward_id string, last_slot timestamp, next_slot timestamp"
    return ParquetTable(spark, f"{output}/meter_outages", schema)


def fill_gaps(records: DataFrame, output: str, max_gap_sec: int = DAY) -> None:
    """Overwrite the series and outage tables, keeping one reading per meter and 15-minute slot.

    A meter's reporting interval is its most frequent gap, with ties going to the shortest. In gaps
    of up to ``max_gap_sec`` seconds, each missing reading is linearly interpolated between its
    neighbours and takes the earlier one's ward. Longer gaps are recorded as outages.
    """
    spark = records.sparkSession
    slot = col("slot")
    gap = col("gap")
    offset = col("ahead")
    is_outage = gap * QUARTER_HOUR > max_gap_sec
    slot_offsets = when(
        null_as_false(~is_outage), sequence(lit(0), gap - 1, "step")
    ).otherwise(lit([0]))
    interpolated_kwh = col("kwh_reading") * (1 - offset / gap) + col("next_kwh") * (
        offset / gap
    )
    with short_lived_tables(spark) as materialize_temp:
        slot_readings = materialize_temp(_get_slot_readings_with_gaps(records))
        filled = slot_readings.withColumn("ahead", explode(slot_offsets)).withColumns(
            {
                "slot_start": timestamp_seconds((slot + offset) * QUARTER_HOUR),
                "kwh_reading": when(offset > 0, interpolated_kwh).otherwise(
                    col("kwh_reading")
                ),
                "estimated": offset > 0,
            }
        )
        series_table(spark, output).replace(
            None, filled.withColumn("date", utc_date("slot_start"))
        )
        outages = slot_readings.filter(is_outage).withColumns(
            {
                "last_slot": timestamp_seconds(slot * QUARTER_HOUR),
                "next_slot": timestamp_seconds((slot + gap) * QUARTER_HOUR),
            }
        )
        outage_table(spark, output).replace(None, outages)


def meter_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the gaps in the stored meter readings and return the completed series."""
    output = create_scratch_folder(spark, "series")
    fill_gaps(read_table(spark, data_dir, "smart_meters"), output)
    return series_table(spark, output).read().drop("date")


def _get_slot_readings_with_gaps(records: DataFrame) -> DataFrame:
    """Return the latest reading per meter and slot, with the gap to the meter's next reading.

    Deduplicating first limits each window partition to 96 rows a day at any reporting rate.
    """
    readings = filter_valid_event_time(
        records.filter(all_not_null("meter_id", "kwh_reading"))
    ).select(
        *("meter_id", "ward_id", "kwh_reading", *ARRIVAL_ORDER),
        period_index("reading_time", QUARTER_HOUR).alias("slot"),
    )
    meter_window = Window.partitionBy("meter_id")
    return (
        get_last_per_key(readings, ["meter_id", "slot"], ARRIVAL_ORDER)
        .drop(*ARRIVAL_ORDER)
        .withColumn(
            "gap", lead("slot").over(meter_window.orderBy("slot")) - col("slot")
        )
        .withColumn("next_kwh", lead("kwh_reading").over(meter_window.orderBy("slot")))
        .withColumn("step", mode("gap", deterministic=True).over(meter_window))
    )
