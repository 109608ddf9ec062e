"""Readers for the stored input tables, all with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from civicflow.functions.columns import column_names
from civicflow.sources.feeds import FEEDS
from civicflow.sources.files import Folder

SCHEMAS = {
    **{feed.name: feed.schema for feed in FEEDS},
    "feed_messages": (
        "msg_id bigint, topic string, partition_no int, log_offset bigint, msg_key string, "
        "payload binary, arrived_at timestamp"
    ),
    "route_schedule": (
        "entry_id bigint, route_id string, route_name string, scheduled_arrival_time string, "
        "terminal string, loaded_at timestamp"
    ),
    "trip_schedule": (
        "trip_id bigint, route_id string, bus_id string, scheduled_departure timestamp, "
        "scheduled_arrival timestamp, terminal string, terminal_lat double, terminal_lon double"
    ),
    "zone_profile": "zone_id string, zone_name string, population int, number_schools int",
}

# Spreadsheet-style CSV: a header row, quotes escaped by doubling, and whitespace preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# By default the file source stops tracking files more than a week older than the newest one,
# which causes them to be skipped or reprocessed.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in ``data_dir``, either a Parquet file or a directory."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from the data directory."""
    return read_parquet(spark, get_table_path(data_dir, table), table)


def read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet files with the schema of ``table``, regardless of their partition layout."""
    return (
        spark.read.schema(SCHEMAS[table])
        .parquet(path)
        .select(column_names(SCHEMAS[table]))
    )


def read_parquet_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet file, directory or glob with the schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        **UNLIMITED_FILE_AGE_OPTIONS
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Folder(spark, path).is_file():
        # The file source accepts a single file only when its path is a glob pattern.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    return reader.parquet(path).select(column_names(SCHEMAS[table]))


def read_zone_profile_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the manually maintained zone profiles.

    An unquoted empty field is read as null, and a quoted one as an empty string.
    """
    return (
        spark.read.schema(SCHEMAS["zone_profile"])
        .options(**CSV_OPTIONS, multiLine=True, enforceSchema=False, nullValue="\0")
        .csv(path)
    )


def write_zone_profile_csv(profiles: DataFrame, path: str) -> None:
    """Export zone profiles in the format that `read_zone_profile_csv` expects."""
    profiles.write.options(**CSV_OPTIONS).csv(path)


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(0).select(*null_cols).limit(0)
