"""Helpers for feeding test input to streaming jobs and inspecting their published output."""

import json
import random
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from civicflow.sources.loads import Load
from civicflow.streaming.runtime import BatchWriter, Job, Mode, wait_for
from tests.records import make_arrow_table


class StreamHarness:
    """Run a streaming job on a ``table`` source directory, restarting it for each input batch."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: Path,
        table: str,
        start: Callable,
        **settings: object,
    ) -> None:
        self._spark = spark
        self._table = table
        self._start = start
        paths = [str(base_dir / name) for name in (table, "output", "checkpoint")]
        self.job = Job(*paths, **({"mode": Mode.CATCH_UP} | settings))
        Path(self.job.source).mkdir(exist_ok=True)

    def add(self, records: Iterable[dict]) -> None:
        """Atomically add the records to the source directory as a new Parquet file."""
        source_dir = Path(self.job.source)
        filename = f"{len(list(source_dir.iterdir())):03d}.parquet"
        pq.write_table(
            make_arrow_table(self._table, records), source_dir / f"_{filename}"
        )
        (source_dir / f"_{filename}").rename(source_dir / filename)

    def run(self, *records: dict) -> list[StreamingQuery]:
        """Add the records, if any, and run the job from its checkpoint until it has caught up."""
        if records:
            self.add(records)
        queries = self._start(self._spark, self.job)
        wait_for(queries)
        return queries

    def finish(self, *records: dict) -> None:
        """Like `run`, but use backlog mode to treat these records as the end of the input."""
        self.job = replace(self.job, mode=Mode.BACKLOG)
        self.add(records)
        self.run()

    def run_and_fail(self, *records: dict, batch: int = 0) -> None:
        """Like `run`, but fail each query between write and commit from ``batch`` onwards."""
        original_write = Job.write

        def write_and_fail(
            job: Job,
            name: str,
            rows: DataFrame,
            writer: BatchWriter,
            *args: object,
            **kwargs: object,
        ) -> StreamingQuery:
            def failing_writer(batch_df: DataFrame, load: Load) -> None:
                writer(batch_df, load)
                if load.number >= batch:
                    raise OSError("lost before the commit")

            return original_write(job, name, rows, failing_writer, *args, **kwargs)

        self.add(records)
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(Job, "write", write_and_fail)
            queries = self._start(self._spark, self.job)
        with pytest.raises(StreamingQueryException, match="lost before the commit"):
            wait_for(queries, independent=True)

    def published(self, topic: str) -> list[tuple[str | None, dict]]:
        """Return the (key, payload) pairs published to a topic, in file order."""
        files = sorted(Path(self.job.output, topic).glob("*/*.parquet"))
        messages = (
            message for file in files for message in pq.read_table(file).to_pylist()
        )
        return [
            (message["msg_key"], json.loads(message["payload"])) for message in messages
        ]

    def values(self, topic: str, *fields: str) -> list[tuple]:
        """Return the selected fields of a topic's payloads as a sorted list of tuples."""
        rows = (
            tuple(payload[name] for name in fields)
            for _, payload in self.published(topic)
        )
        return sorted(rows, key=repr)


def split_into_batches(
    records: Sequence[dict], num_batches: int, disorder_sec: int = 0
) -> list[list[dict]]:
    """Split records or raw messages evenly by arrival time, with up to ``disorder_sec`` of jitter."""
    rng = random.Random(0)

    def arrival_sort_key(record: dict) -> tuple:
        arrival_time = record["arrived_at"].timestamp() + rng.uniform(0, disorder_sec)
        return arrival_time, record.get("rec_id", record.get("msg_id"))

    sorted_records = sorted(records, key=arrival_sort_key)
    batch_size = -(-len(records) // num_batches)
    return [
        sorted_records[offset : offset + batch_size]
        for offset in range(0, len(sorted_records), batch_size)
    ]
