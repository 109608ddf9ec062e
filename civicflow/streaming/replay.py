"""Replay stored records through a live job in arrival order to simulate its behaviour."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, percentile_approx, unix_micros
from pyspark.sql.streaming import StreamingQuery

from civicflow.sources.files import Folder
from civicflow.sources.scratch import create_scratch_folder


class Replay:
    """Splits records by arrival time into roughly equal batches and stages them for ``source``."""

    def __init__(self, records: DataFrame, num_batches: int = 4) -> None:
        spark = records.sparkSession
        self._folder = Folder(spark, create_scratch_folder(spark, "replay"))
        self.source = self._folder.path("arrived/*")

        arrival_micros = unix_micros("arrived_at")
        quantiles = [i / num_batches for i in range(num_batches)]
        lower_bounds = (
            records.agg(percentile_approx(arrival_micros, quantiles, 100)).first()[0]
            or []
        )
        batch_index = sum(
            ((arrival_micros >= bound).cast("int") for bound in lower_bounds[1:]),
            lit(0),
        )
        batched = records.withColumn("batch", batch_index)
        batched.write.partitionBy("batch").parquet(self._folder.path("waiting"))
        self._batches = num_batches

    def play(self, queries: Sequence[StreamingQuery]) -> None:
        """Release one batch at a time, waiting for the queries to process each, then stop them."""
        try:
            for batch_index in range(self._batches):
                if self._folder.exists(f"waiting/batch={batch_index}"):
                    self._folder.move(
                        f"waiting/batch={batch_index}", f"arrived/{batch_index}"
                    )
                    for query in queries:
                        query.processAllAvailable()
        finally:
            for query in queries:
                query.stop()
