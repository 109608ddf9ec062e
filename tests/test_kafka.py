"""Test a Kafka-to-Kafka job using a fake data source with the Kafka connector's schema."""

import json
import time
import uuid
from collections.abc import Iterable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import Row, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from civicflow.sources.feeds import BUS
from civicflow.streaming import ordered_delivery
from civicflow.streaming.runtime import Job, Mode, wait_for
from tests.records import position, make_feed_message


def make_fake_kafka_source(records: list[tuple], capture_dir: Path) -> type[DataSource]:
    """Build a source of ``records`` that saves its options and task output to ``capture_dir``."""

    class Reader(SimpleDataSourceStreamReader):
        def initialOffset(self) -> dict:
            return {"next": 0}

        def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
            return iter(records[start["next"] :]), {"next": len(records)}

    class Writer(DataSourceWriter):
        def write(self, rows: Iterable[Row]) -> WriterCommitMessage:
            rows_json = json.dumps(
                [row.asDict() for row in rows], default=lambda raw: raw.decode()
            )
            (capture_dir / f"task-{time.time_ns()}-{uuid.uuid4()}").write_text(
                rows_json
            )
            return WriterCommitMessage()

    class StandIn(DataSource):
        def schema(self) -> str:
            offset_fields = "topic string, partition int, offset long"
            return f"key binary, value binary, {offset_fields}, timestamp timestamp"

        def simpleStreamReader(self, schema: object) -> Reader:
            (capture_dir / "read").write_text(json.dumps(dict(self.options)))
            return Reader()

        def writer(self, schema: object, overwrite: bool) -> Writer:
            (capture_dir / "write").write_text(json.dumps(dict(self.options)))
            return Writer()

    return StandIn


@pytest.mark.usefixtures("tiny_slices")
def test_each_route_is_published_in_order_by_one_producer_at_a_time(
    spark: SparkSession, tmp_path: Path, monkeypatch: pytest.MonkeyPatch
):
    messages = [
        make_feed_message(BUS, position(n, route_id=f"R{n % 2}", speed_kmh=n))
        for n in range(60)
    ]
    messages.append(make_feed_message(BUS, position(600)))
    records = [
        (b"B1", message["payload"], "in.bus_gps", n % 3, n // 3, message["arrived_at"])
        for n, message in enumerate(messages)
    ]
    spark.dataSource.register(make_fake_kafka_source(records[::-1], tmp_path))
    monkeypatch.setattr("civicflow.sources.messages.CONNECTOR", "StandIn")
    monkeypatch.setattr("civicflow.sources.messages.MESSAGES_PER_ROUND", 20)
    job = Job(
        source="kafka://a:9092,b:9092/in.",
        output=str(tmp_path / "output"),
        checkpoint=str(tmp_path / "checkpoint"),
        mode=Mode.CATCH_UP,
        brokers="kafka://c:9092/out.",
        batch_limit=500,
        from_end=True,
    )
    wait_for(ordered_delivery.start(spark, job))

    tasks = [json.loads(path.read_text()) for path in sorted(tmp_path.glob("task-*"))]
    assert {record["topic"] for task in tasks for record in task} == {"out.bus_gps"}
    all_headers = [dict(record["headers"]) for task in tasks for record in task]
    assert len({headers["msg_id"] for headers in all_headers}) == 60
    assert len({headers["load"] for headers in all_headers}) == 1
    for route in (0, 1):
        batches = [
            [record for record in task if record["key"] == f"R{route}"]
            for task in tasks
        ]
        first, second = filter(None, batches)
        speeds = [json.loads(record["value"])["speed_kmh"] for record in first + second]
        assert len(first) == 20 and speeds == list(range(route, 60, 2))
    assert json.loads((tmp_path / "read").read_text()) == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "in.bus_gps",
        "startingoffsets": "latest",
        "maxoffsetspertrigger": "500",
    }
    assert json.loads((tmp_path / "write").read_text()) == {
        "kafka.bootstrap.servers": "c:9092",
        "kafka.acks": "all",
        "kafka.enable.idempotence": "true",
    }
