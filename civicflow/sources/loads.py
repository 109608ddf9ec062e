"""Load identifiers for idempotent writes, and splitting of input data into daily loads."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64, zeroifnull

from civicflow.functions.times import utc_date
from civicflow.operators.rows import gathered_by
from civicflow.sources.files import Folder
from civicflow.sources.scratch import create_scratch_folder


@dataclass(frozen=True)
class Load:
    """Identifier for a batch of data, which lets a sink distinguish a retry from new data.

    A writer assigns increasing numbers to its loads and reuses the same number on retry.
    """

    writer: str
    number: int

    @classmethod
    def of(cls, df: DataFrame) -> "Load":
        """Derive a load ID from a content hash, independent of row order and file layout."""
        checksum_expr = F.sum(xxhash64(*df.columns).cast("decimal(38,0)"))
        row_count, checksum = df.agg(count("*"), zeroifnull(checksum_expr)).first()
        return cls(f"{row_count}-rows-{int(checksum) % 2**64:016x}", 0)


def split_into_daily_loads(
    df: DataFrame, time_col: str
) -> list[tuple[date, DataFrame]]:
    """Split a DataFrame into one load per UTC date of ``time_col``, oldest first.

    The input is scanned once regardless of its layout; each load then reads only its own files.
    """
    spark = df.sparkSession
    scratch_folder = Folder(spark, create_scratch_folder(spark, "loads"))
    partitioned_df = gathered_by(
        df.withColumn("load_date", utc_date(time_col)), ["load_date"]
    )
    partitioned_df.write.partitionBy("load_date").parquet(scratch_folder.path("days"))
    reader = spark.read.schema(df.schema)
    return [
        (
            date.fromisoformat(name.partition("=")[2]),
            reader.parquet(scratch_folder.path(name)),
        )
        for name in scratch_folder.find("days/load_date=*")
    ]
