"""Test consistent hashing with bounded loads: balance, key movement and overflow routing."""

import bisect
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row, SparkSession
from pyspark.sql.functions import col, when, xxhash64

from civicflow.llm.queries import shard_manifest
from civicflow.llm.sharding import Ring, assign_shards, write_shards
from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns


def assert_shards_balanced_and_contiguous(rows: list[Row], num_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    loads = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(loads) == len(rows) and max(loads) - min(loads) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def collect_shard_assignments(
    spark: SparkSession, num_keys: int, ring: Ring
) -> dict[int, int]:
    return dict(
        assign_shards(spark.range(num_keys), ring, "id").select("id", "shard").collect()
    )


def test_overflow_skips_only_full_shards(spark: SparkSession):
    ring = Ring(10, virtual_nodes=8, slack=0.05)
    points = ring.points()
    rows = assign_shards(
        spark.range(4000).withColumn("at", xxhash64("id")), ring, "id"
    ).collect()
    loads = Counter(row.shard for row in rows)
    overflow_count = 0
    assert max(loads.values()) == 420
    for row in rows:
        point_index = bisect.bisect_left(points, (row.at, 0))
        overflow_count += points[point_index % len(points)][1] != row.shard
        while (shard := points[point_index % len(points)][1]) != row.shard:
            assert loads[shard] == 420
            point_index += 1
    assert 0 < overflow_count < 1000


def test_adding_shard_reassigns_few_keys(spark: SparkSession):
    before, after = (
        collect_shard_assignments(spark, 20_000, Ring(num_shards))
        for num_shards in (20, 21)
    )
    assert sum(before[key] != after[key] for key in before) < 2 * 20_000 / 21


def test_keys_move_only_to_new_shard_with_spare_capacity(spark: SparkSession):
    before, after = (
        collect_shard_assignments(spark, 3000, Ring(num_shards, slack=1.0))
        for num_shards in (8, 9)
    )
    assert {after[key] for key in before if before[key] != after[key]} == {8}


def test_skewed_key_is_balanced_regardless_of_partitioning(spark: SparkSession):
    skewed_df = spark.range(3001).withColumn(
        "doc_id", when(col("id") % 3 > 0, col("id"))
    )
    baseline_rows = assign_shards(skewed_df, Ring(7)).collect()
    assert_shards_balanced_and_contiguous(baseline_rows, 7)
    assert set(assign_shards(skewed_df.repartition(5), Ring(7)).collect()) == set(
        baseline_rows
    )


def test_assigns_slot_to_every_edge_case_row(spark: SparkSession):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    assigned_df = assign_shards(docs_df, Ring(40))
    rows = assigned_df.collect()
    assert_shards_balanced_and_contiguous(rows, 40)
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        make_edge_case_rows()
    )
    assert sorted(assigned_df.columns) == sorted(docs_df.columns)
    assert assign_shards(documents(spark, []), Ring(40)).collect() == []


def test_writes_shard_rows_in_slot_order(spark: SparkSession, tmp_path: Path):
    write_shards(
        assign_shards(spark.range(100), Ring(4), "id"), str(tmp_path / "shards")
    )
    files = sorted((tmp_path / "shards" / "shard=2").glob("*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert slots == list(range(25))


def test_ring_rejects_zero_shards():
    with pytest.raises(ValueError):
        Ring(0)


def test_shard_manifest_query_on_sample_data(spark: SparkSession, sample_data: Path):
    data_dir = sample_data / "sf0.001"
    rows = shard_manifest(spark, str(data_dir)).collect()
    assert_shards_balanced_and_contiguous(rows, 40)
    assert {(row.doc_id, row.size, row.text_crc32) for row in rows} == {
        (
            doc["doc_id"],
            len(doc["text"].encode()) + 16,
            zlib.crc32(doc["text"].encode()),
        )
        for doc in pq.read_table(data_dir / "documents.parquet").to_pylist()
    }
