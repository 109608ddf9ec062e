"""Compare distributed operators with brute-force results, using unusually small partitions."""

import itertools
import math
import random
import statistics

import pytest
from pyspark.sql import SparkSession

from civicflow.operators.graphs import least_costs, with_connected_group
from civicflow.operators.lookback import with_lookback_stats
from civicflow.operators.quantiles import compute_medians, compute_percentiles
from civicflow.operators.rows import has_same_rows
from civicflow.operators.spacing import throttle_arrivals
from civicflow.sources.feeds import AIR
from tests.records import air, make_dataframe


@pytest.mark.parametrize("links_per_task", [40, 10_000])
def test_connected_components(spark: SparkSession, links_per_task: int):
    rng = random.Random(2)
    nodes = list(itertools.product(("chain", "tangle"), range(-50, 50)))
    path_edges = itertools.pairwise(rng.sample(range(-50, 50), 90))
    edges = {("chain", *sorted(pair)) for pair in path_edges}
    edges |= {("tangle", *sorted(rng.sample(range(-50, 50), 2))) for _ in range(60)}
    expected = {node: node[1] for node in nodes}
    for _, (scope, low, high) in itertools.product(nodes, edges):
        min_label = min(expected[scope, low], expected[scope, high])
        expected[scope, low] = expected[scope, high] = min_label

    result_df = with_connected_group(
        spark.createDataFrame(nodes, "scope string, node long"),
        spark.createDataFrame(list(edges), "scope string, low long, high long"),
        ["scope"],
        links_per_task,
    )
    assert {(row.scope, row.node): row.group for row in result_df.collect()} == expected


@pytest.mark.parametrize("links_per_task", [25, 10_000])
def test_shortest_path_costs(spark: SparkSession, links_per_task: int):
    rng = random.Random(4)
    edges = [(*rng.sample(range(30), 2), float(rng.randrange(9))) for _ in range(70)]
    edges.append((99, 0, 1.0))
    expected = {0: 0.0, 77: 0.0}
    for _, (source, node, cost) in itertools.product(range(30), edges):
        if expected.get(source, math.inf) + cost < expected.get(node, math.inf):
            expected[node] = expected[source] + cost

    result_df = least_costs(
        spark.createDataFrame(edges, "source long, node long, cost double"),
        spark.createDataFrame([(0, 0.0), (77, 0.0)], "node long, cost double"),
        links_per_task,
    )
    assert dict(result_df.collect()) == expected


@pytest.mark.parametrize("per_task", [1, 100, 10_000])
def test_throttle_arrivals_enforces_cooldown_per_key(
    spark: SparkSession, per_task: int
):
    rng = random.Random(6)
    times = [*(rng.randrange(-900, 900) for _ in range(300)), 10**6, 10**6, 10**6 + 60]
    readings = [
        air(seconds, zone_id=rng.choice(("Z1", "Z1", None))) for seconds in times
    ]
    expected, last_emitted = {}, {}
    for reading in sorted(
        readings, key=lambda record: (record["arrived_at"], record["rec_id"])
    ):
        ts = int(reading["arrived_at"].timestamp())
        prev_ts = last_emitted.get(reading["zone_id"])
        if prev_ts is None or ts - prev_ts >= 60:
            expected[reading["rec_id"]], last_emitted[reading["zone_id"]] = prev_ts, ts

    result_df = throttle_arrivals(
        make_dataframe(spark, AIR.name, readings), ["zone_id"], 60, per_task
    )
    assert (
        dict(result_df.selectExpr("rec_id", "unix_seconds(kept_before)").collect())
        == expected
    )


@pytest.mark.parametrize("periods", [1, 37])
def test_throttle_arrivals_when_every_period_exceeds_task_limit(
    spark: SparkSession, periods: int
):
    rng, period_us = random.Random(7), 1_000_000
    times = [
        rng.randrange(0, periods * period_us, 500) - 5 * period_us
        for _ in range(periods * 300)
    ]
    expected, prev_ts = {}, None
    for ts, rec_id in sorted((ts, rec_id) for rec_id, ts in enumerate(times)):
        if prev_ts is None or ts - prev_ts >= period_us:
            expected[rec_id], prev_ts = prev_ts, ts

    micros_df = spark.createDataFrame(enumerate(times), "rec_id long, micros long")
    arrivals_df = micros_df.selectExpr(
        "rec_id", "timestamp_micros(micros) AS arrived_at"
    )
    result_df = throttle_arrivals(arrivals_df, [], 1, per_task=40)
    assert (
        dict(result_df.selectExpr("rec_id", "unix_micros(kept_before)").collect())
        == expected
    )


@pytest.mark.usefixtures("tiny_slices")
def test_lookback_window_bounds_are_inclusive(spark: SparkSession):
    rng = random.Random(8)
    times = [rng.choice((0, rng.randrange(-20, 20) * 50)) for _ in range(160)]
    readings = [
        air(t, zone_id=rng.choice("AAB"), aqi=rng.randrange(500)) for t in times
    ]
    probe_rows = [*readings[:60], air(0, zone_id="C")]
    events = readings[60:]
    expected = {}
    for row in probe_rows:
        recent = [
            event["aqi"]
            for event in events
            if event["zone_id"] == row["zone_id"]
            and 0 <= (row["arrived_at"] - event["arrived_at"]).total_seconds() <= 200
        ]
        expected[row["rec_id"]] = (len(recent), max(recent, default=None))

    input_dfs = (
        make_dataframe(spark, AIR.name, records) for records in (probe_rows, events)
    )
    result_df = with_lookback_stats(
        *input_dfs, key="zone_id", time="arrived_at", value="aqi", span=200
    )
    assert {
        row.rec_id: (row.recent_count, row.recent_max) for row in result_df.collect()
    } == expected


def test_exact_quantiles(spark: SparkSession):
    rng = random.Random(9)
    groups = {
        size: sorted(
            rng.choice((0.0, 5.0, 5 + rng.random() / 50, 1e9)) for _ in range(size)
        )
        for size in (1, 2, 19, 20, 21, 300)
    }
    pairs = [(key, value) for key, values in groups.items() for value in values]
    df = spark.createDataFrame(pairs, "key int, value double")
    assert dict(compute_medians(df, ["key"], "value").collect()) == pytest.approx(
        {key: statistics.median(group) for key, group in groups.items()}
    )
    assert dict(compute_percentiles(df, ["key"], "value", 65).collect()) == {
        key: group[-(-65 * key // 100) - 1] for key, group in groups.items()
    }


def test_has_same_rows_counts_duplicates_and_nulls(spark: SparkSession):
    df, reordered_df, different_df = (
        spark.createDataFrame([(value,) for value in values], "value int")
        for values in ((1, 1, None), (None, 1, 1), (1, None, None))
    )
    assert has_same_rows(df, reordered_df)
    assert not has_same_rows(df, different_df)
