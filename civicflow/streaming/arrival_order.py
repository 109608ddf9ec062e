"""Stateful stream processing in arrival order, independent of micro-batch boundaries.

Keyed state would send all records for a hot key, such as a busy route, through a single task.
Instead, each step is ordinary DataFrame code in ``foreachBatch``, which can parallelize such a
key. Each batch saves its state as a small Parquet table for the next one, and a retried batch
reads the same state as the original attempt.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from civicflow.functions.payloads import to_payload
from civicflow.functions.times import MICROS_PER_SECOND
from civicflow.session import forced_settings
from civicflow.sources.files import Workspace
from civicflow.sources.loads import Load
from civicflow.sources.messages import build_message, to_outgoing_messages
from civicflow.sources.scratch import Materialize, short_lived_tables
from civicflow.sources.tables import create_empty_df
from civicflow.streaming.runtime import Job, Mode

# Expected arrival-time skew between broker partitions as they are consumed.
HOLD_SEC = 15

_MIN_TIME_SENTINEL = -(2**62)

# For small batches, adaptive per-stage planning takes far longer than the work itself.
_SMALL_BATCH_MAX_ROWS = 50
_SMALL_STATE_MAX_BYTES = 4 << 20
_SINGLE_TASK_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "1",
}

StatefulStep = Callable[
    [DataFrame, DataFrame, Materialize], tuple[DataFrame, DataFrame]
]


@dataclass(frozen=True)
class ArrivalOrderProcessor:
    """Apply a stateful step to a stream in arrival order.

    ``step(records, state, materialize)`` returns the outgoing messages and the next state, and
    should call ``materialize`` on intermediate results shared by both. Every record in a call
    arrived after those of the previous call: a record is buffered until one at least ``hold_sec``
    newer arrives, or a backlog run reaches the end of its input. Records that arrive behind the
    watermark are routed to ``late_topic`` instead.
    """

    step: StatefulStep
    carry_schema: str
    late_topic: str
    hold_sec: int = HOLD_SEC

    def start(self, job: Job, name: str, records: DataFrame) -> StreamingQuery:
        """Start a query that applies the step to the records and publishes its output."""
        workspace = Workspace(
            records.sparkSession, f"{job.checkpoint}/{name}/between_batches"
        )

        def process_batch(batch: DataFrame, load: Load) -> None:
            prev_dir = str(load.number - 1)
            current_dir = str(load.number)
            if not workspace.exists(current_dir):
                with workspace.draft() as staging_dir, short_lived_tables(
                    batch.sparkSession
                ) as materialize:
                    self._advance(job, batch, load, materialize, workspace, staging_dir)
                    workspace.move(staging_dir, current_dir)
                workspace.note_made(current_dir)
                workspace.discard(prev_dir)

        return job.write(name, records, process_batch)

    def _advance(
        self,
        job: Job,
        batch: DataFrame,
        load: Load,
        materialize: Materialize,
        workspace: Workspace,
        staging_dir: str,
    ) -> None:
        """Process and publish a batch, then checkpoint it in ``staging_dir``.

        The checkpoint holds the buffer (``records``), watermark (``passed``) and state (``carry``).
        """
        spark = batch.sparkSession
        arrival_us = unix_micros("arrived_at")
        prev_batch_id = load.number - 1

        def read_checkpoint(name: str, schema: str | StructType) -> DataFrame:
            return spark.read.schema(schema).parquet(workspace.path(name))

        watermark = _MIN_TIME_SENTINEL
        state = create_empty_df(spark, self.carry_schema)
        if load.number > 0:
            watermark = int(workspace.read_text(f"{prev_batch_id}/passed"))
            state = read_checkpoint(f"{prev_batch_id}/carry", self.carry_schema)
            batch = batch.union(
                read_checkpoint(f"{prev_batch_id}/records", batch.schema).filter(
                    arrival_us >= watermark
                )
            )
        observation = Observation()
        metrics = count("*").alias("count"), F.max(arrival_us).alias("newest")
        batch.observe(observation, *metrics).write.parquet(
            workspace.path(f"{staging_dir}/records")
        )
        records = read_checkpoint(f"{staging_dir}/records", batch.schema)

        row_count = observation.get["count"]
        max_arrival_us = observation.get["newest"]
        offset_us = (
            1 if job.mode is Mode.BACKLOG else -self.hold_sec * MICROS_PER_SECOND
        )
        next_watermark = (
            max(watermark, max_arrival_us + offset_us) if row_count else watermark
        )
        ready_df = records.filter(
            (arrival_us >= watermark) & (arrival_us < next_watermark)
        )
        late_messages = to_outgoing_messages(
            records.filter(arrival_us < watermark),
            build_message(self.late_topic, to_payload("*")),
        )
        is_small_batch = (
            row_count <= _SMALL_BATCH_MAX_ROWS
            and workspace.size(f"{prev_batch_id}/carry") <= _SMALL_STATE_MAX_BYTES
        )
        with forced_settings(spark, _SINGLE_TASK_CONF if is_small_batch else {}):
            messages, state = self.step(ready_df, state, materialize)
            if load.number > 0:
                messages = messages.unionByName(late_messages, allowMissingColumns=True)
            job.publish(messages, load)
            state.to(StructType.fromDDL(self.carry_schema)).write.parquet(
                workspace.path(f"{staging_dir}/carry")
            )
        workspace.write_text(f"{staging_dir}/passed", str(next_watermark))
