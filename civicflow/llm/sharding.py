"""Assign rows to shards by consistent hashing with bounded loads, using only Spark SQL.

Each shard owns many virtual nodes on a hash ring, and a key maps to the first node at or after its
hash. When a shard is full, further keys overflow clockwise. Keys in the same *arc*, the range
between two adjacent nodes, follow the same overflow path, so placement is planned from one row
count per arc. Each row's shard and slot are then derived from its rank within the arc.
"""

import hashlib
import json
import math
from collections import deque
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    from_json,
    get,
    inline,
    lit,
    pmod,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)

from civicflow.session import get_shuffle_partitions


@dataclass(frozen=True)
class Ring:
    """A consistent-hash ring with ``virtual_nodes`` nodes per shard.

    Shard capacity is ``1 + slack`` times the mean load. With no slack, loads differ by at most one
    row. With more slack, fewer keys move when a shard is added.
    """

    shards: int
    virtual_nodes: int = 128
    slack: float = 0.0

    def __post_init__(self) -> None:
        if self.shards < 1 or self.virtual_nodes < 1 or self.slack < 0:
            raise ValueError(
                "a ring needs shards, virtual nodes and a slack of 0 or more"
            )

    def points(self) -> list[tuple[int, int]]:
        """Return ``(position, shard)`` for every virtual node, in clockwise order."""

        def hash_node(shard: int, node: int) -> int:
            digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
            return int.from_bytes(digest, signed=True)

        nodes = range(self.virtual_nodes)
        return sorted(
            (hash_node(s, node), s) for s in range(self.shards) for node in nodes
        )

    def capacities(self, num_rows: int) -> list[int]:
        """Return each shard's capacity for a total of ``num_rows`` rows."""
        if self.slack:
            return [math.ceil(num_rows * (1 + self.slack) / self.shards)] * self.shards
        base, remainder = divmod(num_rows, self.shards)
        return [base + (shard < remainder) for shard in range(self.shards)]


class _Placement(NamedTuple):
    """Maps ranks ``[low, high)`` of a salt bucket (``lane``) to shard slots from ``first_slot``."""

    arc: int
    lane: int
    low: int
    high: int
    shard: int
    first_slot: int


_PLACEMENTS_TYPE = (
    "array<struct<arc:int, lane:int, low:long, high:long, shard:int, first_slot:long>>"
)

# An arc exceeding this multiple of the mean row count has a hot key and is salted before ranking.
_SKEW_THRESHOLD = 16


def assign_shards(df: DataFrame, ring: Ring, key: str = "doc_id") -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, its contiguous zero-based index in that shard.

    The result is independent of row order and partitioning. Null keys are treated like any other
    key. Rows with the same key, including duplicate rows, get distinct slots and overflow normally.
    Existing ``shard`` and ``slot`` columns are replaced, and empty input gives empty output.
    ``df`` is evaluated more than once, so it must not change between evaluations.

    The data collected and broadcast is bounded by the ring size: about one row per virtual node.
    """
    nodes = ring.points()
    content_hash = xxhash64(to_json(struct("*")))
    hashed_df = df.select(
        struct("*").alias("row"),
        xxhash64(key).alias("position"),
        content_hash.alias("content"),
    )
    arc_df = hashed_df.withColumn(
        "arc", _find_arc_index(col("position"), [pos for pos, _ in nodes])
    )
    salted_df, counts = _split_skewed_arcs(arc_df, len(nodes))
    placements = [
        placement._asdict() for placement in _plan_placements(counts, ring, nodes)
    ]
    placements_df = df.sparkSession.range(0, 1, 1, 1).select(
        inline(from_json(lit(json.dumps(placements)), _PLACEMENTS_TYPE))
    )
    rank = row_number().over(
        Window.partitionBy("arc", "lane").orderBy("position", "content")
    )
    passthrough_columns = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    return (
        salted_df.withColumn("rank", rank - 1)
        .join(broadcast(placements_df), ["arc", "lane"])
        .filter((col("rank") >= col("low")) & (col("rank") < col("high")))
        .select(
            *(col("row")[name].alias(name) for name in passthrough_columns),
            "shard",
            (col("first_slot") + col("rank") - col("low")).alias("slot"),
        )
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` as Parquet, partitioned by shard and sorted by slot.

    Each task writes a range of slots, so a large shard is written by multiple tasks.
    """
    num_partitions = get_shuffle_partitions(sharded_df.sparkSession)
    partitioned_df = sharded_df.repartitionByRange(num_partitions, "shard", "slot")
    partitioned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _find_arc_index(position: Column, node_positions: list[int]) -> Column:
    """Binary search for the index of the first virtual node at or after ``position``."""
    ring = from_json(lit(json.dumps(node_positions)), "array<long>")
    steps = lit([1 << bit for bit in reversed(range(len(node_positions).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return when(get(ring, index + step - 1) < position, index + step).otherwise(
            index
        )

    return aggregate(steps, lit(0), advance) % len(node_positions)


def _split_skewed_arcs(
    df: DataFrame, num_arcs: int
) -> tuple[DataFrame, list[tuple[int, int, int]]]:
    """Salt skewed arcs by content hash in a ``lane`` column, and count rows per arc and salt."""
    counts = dict(df.groupBy("arc").count().collect())
    max_rows = _SKEW_THRESHOLD * math.ceil(sum(counts.values()) / num_arcs)
    salt_counts = [
        math.ceil(counts[arc] / max_rows) if arc in counts else 1
        for arc in range(num_arcs)
    ]
    if max(salt_counts) == 1:
        return df.withColumn("lane", lit(0)), [(arc, 0, n) for arc, n in counts.items()]
    num_salts = from_json(lit(json.dumps(salt_counts)), "array<int>")[col("arc")]
    salted_df = df.withColumn("lane", pmod("content", num_salts).cast("int"))
    return salted_df, salted_df.groupBy("arc", "lane").count().collect()


def _plan_placements(
    counts: list[tuple[int, int, int]], ring: Ring, nodes: list[tuple[int, int]]
) -> list[_Placement]:
    """Allocate rows to shards. All keys try their own node first, then overflow node by node."""
    capacities = ring.capacities(sum(num_rows for _, _, num_rows in counts))
    loads = [0] * ring.shards
    queue = deque(
        (arc, salt, 0, num_rows, arc) for arc, salt, num_rows in sorted(counts)
    )
    placements = []
    while queue:
        arc, salt, offset, num_rows, node_index = queue.popleft()
        shard = nodes[node_index][1]
        if allocated := min(num_rows - offset, capacities[shard] - loads[shard]):
            placements.append(
                _Placement(arc, salt, offset, offset + allocated, shard, loads[shard])
            )
            loads[shard] += allocated
        if offset + allocated < num_rows:
            queue.append(
                (arc, salt, offset + allocated, num_rows, (node_index + 1) % len(nodes))
            )
    return placements
