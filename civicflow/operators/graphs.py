"""Connected components and shortest paths over links between grid cells."""

import heapq
import itertools
import math
import sys
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    spark_partition_id,
)

from civicflow.operators.rows import join_lookup, union_by_name
from civicflow.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINKS_PER_TASK = 200_000


def encode_grid_node(axes: Mapping[str, int]) -> Column:
    """Encode a grid cell as an integer node id that sorts in coordinate order.

    ``axes`` maps each coordinate column to its maximum absolute value.
    """
    return sum(
        col(name).cast("long") * stride
        for name, stride in zip(axes, _compute_strides(axes))
    )


def get_grid_offset(axes: Mapping[str, int], step: Sequence[int]) -> int:
    """Return the change in the `encode_grid_node` id for a move of ``step`` along the axes."""
    return sum(delta * stride for delta, stride in zip(step, _compute_strides(axes)))


def with_connected_components(
    cells: DataFrame, scope: Sequence[str], axes: Mapping[str, int]
) -> DataFrame:
    """Add ``node`` and the component id ``group`` to distinct grid cells, linking adjacent ones.

    Cells are adjacent if they have the same ``scope`` and no coordinate differs by more than 1.
    Each cell looks up its own neighbours, so the cost is linear rather than quadratic in cells.
    """
    nodes = materialize(cells.withColumn("node", encode_grid_node(axes)))
    offsets = (
        get_grid_offset(axes, step)
        for step in itertools.product((-1, 0, 1), repeat=len(axes))
    )
    forward_neighbour = explode(
        array(*(col("node") + offset for offset in offsets if offset > 0))
    )
    links = nodes.select(
        *scope, col("node").alias("low"), forward_neighbour.alias("high")
    ).join(nodes.select(*scope, col("node").alias("high")), [*scope, "high"], "semi")
    return with_connected_group(nodes, links, scope)


def with_connected_group(
    nodes: DataFrame,
    links: DataFrame,
    scope: Sequence[str],
    links_per_task: int = LINKS_PER_TASK,
) -> DataFrame:
    """Add ``group``, the smallest ``node`` in each node's connected component.

    ``links`` holds distinct node pairs as ``low`` and ``high``. Node ids are integers and identify
    a node only within the same non-null ``scope``.
    """
    components = _find_components(materialize(links), list(scope), links_per_task)
    labelled = nodes.join(components, [*scope, "node"], "left")
    return labelled.withColumn("group", coalesce("group", "node"))


def _find_components(
    links: DataFrame, scope: list[str], links_per_task: int
) -> DataFrame:
    """Find components per range partition of links, then recursively merge those sharing a node.

    Neighbouring cells have nearby ids, so few links remain for the next pass.
    """
    num_partitions = math.ceil(links.count() / links_per_task)
    schema = links.select(
        *scope, col("low").alias("node"), col("high").alias("group")
    ).schema

    def label_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if frames := list(batches):
            yield _find_components_in_memory(pd.concat(frames), scope)

    if num_partitions <= 1:
        return links.coalesce(1).mapInPandas(label_partition, schema)
    local_components = materialize(
        links.repartitionByRange(num_partitions, *scope, "low", "high")
        .mapInPandas(label_partition, schema)
        .groupBy(*scope, "node")
        .agg(F.min("group").alias("group"), collect_set("group").alias("by_task"))
    )
    component_links = (
        local_components.select(
            *scope, col("group").alias("low"), explode("by_task").alias("high")
        )
        .where(col("low") != col("high"))
        .distinct()
    )
    merged = _find_components(materialize(component_links), scope, links_per_task).toDF(
        *scope, "group", "merged"
    )
    return join_lookup(local_components, merged, [*scope, "group"], "left").select(
        *scope, "node", coalesce("merged", "group").alias("group")
    )


def _find_components_in_memory(links: pd.DataFrame, scope: list[str]) -> pd.DataFrame:
    endpoints = links.melt(scope, ["low", "high"], value_name="node")[[*scope, "node"]]
    node_idx = endpoints.groupby([*scope, "node"]).ngroup().to_numpy()
    nodes = endpoints.iloc[np.unique(node_idx, return_index=True)[1]]
    low, high = node_idx.reshape(2, -1)
    parent = np.arange(len(nodes))
    while not np.array_equal(a := parent[low], b := parent[high]):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return nodes.assign(group=nodes["node"].to_numpy()[parent])


def least_costs(
    links: DataFrame, origins: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return the shortest-path ``cost`` of each ``node`` over links from ``source`` to ``node``.

    Paths start at the nodes in ``origins``, with their initial cost. Links are range-partitioned
    into evenly sized regions. Each iteration runs Dijkstra in every region from the costs known
    so far, so another is needed only when a shortest path crosses into a different region.
    """
    num_partitions = max(math.ceil(links.count() / links_per_task), 1)
    partitioned = links.select("source", "node", "cost").repartitionByRange(
        num_partitions, "source", "node"
    )
    region_links = materialize(partitioned.withColumn("region", spark_partition_id()))
    costs = origins.select("node", "cost")
    while True:
        region_costs = (
            region_links.join(costs.toDF("source", "so_far"), "source", "left")
            .groupBy("region")
            .applyInPandas(_run_dijkstra, "node long, cost double")
        )
        min_costs = materialize(
            union_by_name(region_costs, costs.withColumn("before", col("cost")))
            .groupBy("node")
            .agg(F.min("cost").alias("cost"), F.min("before").alias("before"))
        )
        costs = min_costs.drop("before")
        if (
            num_partitions == 1
            or min_costs.where("before IS DISTINCT FROM cost").isEmpty()
        ):
            return costs


def _run_dijkstra(links: pd.DataFrame) -> pd.DataFrame:
    """Run multi-source Dijkstra from every source with a non-null ``so_far`` cost."""
    adjacency = defaultdict(list)
    for source, node, cost in zip(links["source"], links["node"], links["cost"]):
        adjacency[source].append((cost, node))
    seeds = links.dropna(subset="so_far")
    frontier = sorted(zip(seeds["so_far"], seeds["source"]))
    settled = {}
    while frontier:
        cost, node = heapq.heappop(frontier)
        if node not in settled:
            settled[node] = cost
            for link_cost, neighbour in adjacency[node]:
                heapq.heappush(frontier, (cost + link_cost, neighbour))
    return pd.DataFrame(settled.items(), columns=["node", "cost"])


def _compute_strides(axes: Mapping[str, int]) -> list[int]:
    # Pad each axis so that a small offset past the grid edge cannot collide with another cell.
    widths = [2 * bound + 5 for bound in axes.values()]
    return [math.prod(widths[i + 1 :]) for i in range(len(widths))]
