"""Import the administration's CSV files into the route schedule table.

A file's header must match either `FULL_COLUMNS` or `SHORT_COLUMNS`. A short-format file is treated
as one load, timestamped with the file's modification time. Values may span multiple lines, so each
file is read by a single task.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, to_csv, when, xxhash64

from civicflow.functions.columns import null_as_false, all_not_null
from civicflow.functions.times import parse_event_time
from civicflow.operators.rows import union_by_name
from civicflow.operators.schedule import ENTRY_ORDER, SCHEDULE_DETAIL_COLUMNS
from civicflow.operators.sequences import Timelines
from civicflow.sources.partitioned import ParquetTable
from civicflow.sources.scratch import materialize
from civicflow.sources.tables import CSV_OPTIONS
from civicflow.upkeep.schedule import upsert_schedule_entries, schedule_table

FULL_COLUMNS = ("entry_id", "route_id", *SCHEDULE_DETAIL_COLUMNS, "loaded_at")
SHORT_COLUMNS = ("route_id", *SCHEDULE_DETAIL_COLUMNS)


def rejects_table(spark: SparkSession, output: str) -> ParquetTable:
    """Return the table of CSV lines rejected as ``MALFORMED`` or ``NO_ROUTE``."""
    schema = "file string, reason string, line string"
    return ParquetTable(spark, f"{output}/schedule_rejects", schema)


def import_schedule(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Upsert the CSV files at ``path`` into the schedule and return each entry's ``outcome``.

    The outcome is ``NO_ROUTE`` if the route id is null, or ``SUPERSEDED`` if the same load has a
    higher entry id for the route. Otherwise it is ``INSERTED``, ``UNCHANGED`` or ``UPDATED``,
    relative to the route's previous entry. Reimporting the same files changes neither the schedule
    nor the rejects.
    """
    lines = materialize(_read_data_lines(spark, path))
    table = schedule_table(spark, output)
    entries = lines.filter(~col("is_malformed")).select(*FULL_COLUMNS)
    report = materialize(_classify_import_outcomes(entries, table.read()))
    reason = when(col("is_malformed"), "MALFORMED").when(
        ~all_not_null("route_id"), "NO_ROUTE"
    )
    rejects = lines.select("file", reason.alias("reason"), "line").filter(
        all_not_null("reason")
    )
    rejects_table(spark, output).upsert(rejects.distinct(), ["file", "line"])
    upsert_schedule_entries(table, entries)
    return report


def write_schedule_csv(entries: DataFrame, path: str) -> None:
    """Export entries in the full CSV format that `import_schedule` reads."""
    timestamp_options = {
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    entries.select(*FULL_COLUMNS).write.options(**CSV_OPTIONS, **timestamp_options).csv(
        path
    )


def _read_data_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all non-header lines. Lines from files without a known header are marked malformed."""
    full_lines, short_lines = (
        _read_csv_with_columns(spark, path, columns)
        for columns in (FULL_COLUMNS, SHORT_COLUMNS)
    )
    headers = materialize(
        union_by_name(
            *(
                lines.filter("is_header").select("file", "width")
                for lines in (full_lines, short_lines)
            )
        )
        .groupBy("file")
        .agg(F.max("width").alias("header_width"))
    )
    full_entries = full_lines.withColumns(
        {
            "entry_id": col("entry_id").try_cast("long"),
            "loaded_at": parse_event_time("loaded_at"),
        }
    )
    short_entries = short_lines.withColumns(
        {"entry_id": xxhash64("line"), "loaded_at": col("changed_at")}
    )
    return (
        union_by_name(full_entries, short_entries)
        .filter(~col("is_header"))
        .join(headers, "file", "left")
        .filter(col("width") == coalesce("header_width", lit(len(FULL_COLUMNS))))
        .withColumn(
            "is_malformed",
            all_not_null("raw") | ~all_not_null("header_width", *ENTRY_ORDER),
        )
    )


def _read_csv_with_columns(
    spark: SparkSession, path: str, columns: tuple[str, ...]
) -> DataFrame:
    """Read CSV lines as string columns; ``raw`` is set for lines with the wrong field count."""
    schema = ", ".join(f"{name} string" for name in (*columns, "raw"))
    # Only an unquoted empty field is read as null; a quoted empty field is an empty string.
    options = CSV_OPTIONS | {
        "header": False,
        "multiLine": True,
        "nullValue": uuid.uuid4().hex,
    }
    lines = spark.read.options(**options, columnNameOfCorruptRecord="raw").csv(
        path, schema
    )
    file_metadata = lines.metadataColumn("_metadata")
    serialized_line = to_csv(
        struct(*columns), {key: str(value) for key, value in CSV_OPTIONS.items()}
    )
    return lines.select(
        "*",
        coalesce("raw", serialized_line).alias("line"),
        file_metadata["file_path"].alias("file"),
        file_metadata["file_modification_time"].alias("changed_at"),
        lit(len(columns)).alias("width"),
    ).withColumn(
        "is_header",
        null_as_false(col("line").rlike(rf"^\uFEFF?{','.join(columns)}\s*$")),
    )


def _classify_import_outcomes(
    entries: DataFrame, stored_entries: DataFrame
) -> DataFrame:
    stored_only = stored_entries.join(entries, ["route_id", *ENTRY_ORDER], "anti")
    new_entries = entries.filter(all_not_null("route_id")).withColumn(
        "is_new", lit(True)
    )
    timeline = union_by_name(new_entries, stored_only)
    route_timelines = Timelines(timeline, ["route_id"], ENTRY_ORDER)
    with_next_load = route_timelines.with_neighbours(
        timeline, {"next_load": ("loaded_at", 1)}
    )
    is_superseded = null_as_false(col("next_load") == col("loaded_at"))
    is_unchanged = struct(*SCHEDULE_DETAIL_COLUMNS) == struct(
        *(f"previous.{n}" for n in SCHEDULE_DETAIL_COLUMNS)
    )
    change_type = (
        when(~all_not_null("previous"), "INSERTED")
        .when(is_unchanged, "UNCHANGED")
        .otherwise("UPDATED")
    )
    applied = route_timelines.with_previous(
        with_next_load.filter(~is_superseded), *SCHEDULE_DETAIL_COLUMNS
    )
    return union_by_name(
        applied.filter("is_new").withColumn("outcome", change_type),
        with_next_load.filter(is_superseded & col("is_new")).withColumn(
            "outcome", lit("SUPERSEDED")
        ),
        entries.filter(~all_not_null("route_id")).withColumn(
            "outcome", lit("NO_ROUTE")
        ),
    ).select(*FULL_COLUMNS, "outcome")
