"""Test Timelines against plain Python loops, with and without key splitting, and under skew."""

import itertools
import random
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from civicflow.operators.sequences import MIN_SLICE_ROWS_CONF, TASK_ROWS_CONF, Timelines
from civicflow.session import default_settings
from civicflow.sources.feeds import ARRIVAL_ORDER, SIGNALS
from tests.records import make_signal_cycle, make_dataframe


def generate_signal_cycles() -> list[dict]:
    """Generate cycles with skewed and null junction keys, tied timestamps, long runs and long gaps."""
    rng = random.Random(3)
    return [
        make_signal_cycle(
            rng.choice((0, 0, 5, 6, rng.randrange(100), 10**7)),
            rec_id=rec_id,
            junction_id=rng.choice(
                ("hot", "hot", "hot", None, None, "", f"J{rec_id % 20}")
            ),
            avg_wait_sec=rng.choice((1,) * 20 + (2, None)),
            vehicle_count=rng.choice((None, rng.randrange(100))),
        )
        for rec_id in rng.sample(range(-200, 200), 400)
    ]


CYCLES = generate_signal_cycles()


def iter_junction_histories() -> Iterator[list[dict]]:
    sorted_cycles = sorted(CYCLES, key=lambda row: (row["arrived_at"], row["rec_id"]))
    for junction_id in {row["junction_id"] for row in CYCLES}:
        yield [row for row in sorted_cycles if row["junction_id"] == junction_id]


def collect_by_id(rows: DataFrame, *columns: str) -> dict[int, tuple]:
    collected = rows.select("rec_id", *columns).collect()
    assert len(collected) == len({row[0] for row in collected})
    return {row[0]: row[1:] for row in collected}


@pytest.fixture
def rows(spark: SparkSession) -> DataFrame:
    return make_dataframe(spark, SIGNALS.name, CYCLES)


@pytest.fixture(params=[2, 40, 1000], ids=["short slices", "long slices", "whole keys"])
def junctions(request: pytest.FixtureRequest, rows: DataFrame) -> Iterator[Timelines]:
    with default_settings(rows.sparkSession, {MIN_SLICE_ROWS_CONF: str(request.param)}):
        timelines = Timelines(rows, ["junction_id"], ARRIVAL_ORDER)
        assert timelines.is_cut == (request.param < len(CYCLES))
        yield timelines


def test_previous_row(junctions: Timelines, rows: DataFrame):
    expected = {}
    for history in iter_junction_histories():
        expected[history[0]["rec_id"]] = (None, None)
        for previous, row in itertools.pairwise(history):
            gap = row["arrived_at"] - previous["arrived_at"]
            expected[row["rec_id"]] = (previous["rec_id"], gap.total_seconds())
    assert (
        collect_by_id(junctions.with_previous(rows), "previous.rec_id", "gap_sec")
        == expected
    )


def test_previous_row_after_filter_that_empties_slices(
    junctions: Timelines, rows: DataFrame
):
    expected = {}
    for history in iter_junction_histories():
        timestamp_groups = itertools.groupby(history, lambda row: row["arrived_at"])
        first_ids = [next(group)["rec_id"] for _, group in timestamp_groups]
        expected |= dict(zip(first_ids, zip([None, *first_ids])))
    actual_df = junctions.with_previous(junctions.first_per_instant(rows))
    assert collect_by_id(actual_df, "previous.rec_id") == expected


def test_running_sums_and_maxima(junctions: Timelines, rows: DataFrame):
    expected = {}
    for history in iter_junction_histories():
        counts = []
        for row in history:
            counts += [] if row["vehicle_count"] is None else [row["vehicle_count"]]
            expected[row["rec_id"]] = (
                (sum(counts), max(counts)) if counts else (None, None)
            )
    input_df = rows.withColumn("most", col("vehicle_count"))
    actual_df = junctions.with_running(
        input_df, sums=["vehicle_count"], maxima=["most"]
    )
    assert collect_by_id(actual_df, "vehicle_count", "most") == expected


def test_sequence_numbers_with_range_partitioning(
    junctions: Timelines, rows: DataFrame
):
    expected = {
        row["rec_id"]: (n,)
        for history in iter_junction_histories()
        for n, row in enumerate(history, 1)
    }
    assert (
        collect_by_id(junctions.with_sequence_no(junctions.in_ranges(rows)), "seq_no")
        == expected
    )


def test_neighbours_match_lag_and_lead(junctions: Timelines, rows: DataFrame):
    expected = {}
    for history in iter_junction_histories():
        ids = [row["rec_id"] for row in history]
        expected |= dict(zip(ids, zip([None] * 3 + ids, (ids + [None] * 5)[5:])))
    actual_df = junctions.with_neighbours(
        rows, {"back": ("rec_id", -3), "ahead": ("rec_id", 5)}
    )
    assert collect_by_id(actual_df, "back", "ahead") == expected


def test_runs_group_consecutive_equal_values(junctions: Timelines, rows: DataFrame):
    expected = {}
    for history in iter_junction_histories():
        for _, group in itertools.groupby(
            history, lambda row: row["avg_wait_sec"] or object()
        ):
            run = list(group)
            for row_number, row in enumerate(run, start=1):
                expected[row["rec_id"]] = (
                    run[0]["rec_id"],
                    row_number,
                    row is history[-1],
                )
    wait_col = "avg_wait_sec"
    actual_df = junctions.with_runs(
        rows, [wait_col], lambda previous, row: previous[wait_col] == row[wait_col]
    )
    assert (
        collect_by_id(actual_df, "run_first.rec_id", "run_place", "is_latest")
        == expected
    )


@pytest.mark.parametrize(
    "seconds", ["id", "0"], ids=["busy key", "copies at one instant"]
)
def test_hot_key_is_split_across_slices(spark: SparkSession, seconds: str):
    rows = spark.range(300_000).selectExpr(
        "id AS rec_id",
        "if(id % 3 = 0, -1, id % 1000) AS key",
        f"timestamp_seconds({seconds}) AS arrived_at",
    )
    with default_settings(spark, {MIN_SLICE_ROWS_CONF: "1000"}):
        timelines = Timelines(rows, ["key"], ARRIVAL_ORDER)
    slice_counts = (
        timelines.sliced(rows).groupBy(*timelines.partition).count().collect()
    )
    assert max(row["count"] for row in slice_counts) < 25_000
    assert sum(row.key >= 0 for row in slice_counts) == 1000


@pytest.mark.parametrize(
    "seconds", ["id", "0"], ids=["busy key", "copies at one instant"]
)
def test_range_partitioning_balances_rows_without_splitting_small_keys(
    spark: SparkSession, seconds: str
):
    rows = spark.range(300_000).selectExpr(
        "id AS rec_id",
        "if(id % 3 = 0, null, id % 1000) AS key",
        f"timestamp_seconds({seconds}) AS arrived_at",
    )
    with default_settings(
        spark, {MIN_SLICE_ROWS_CONF: "1000", TASK_ROWS_CONF: "15000"}
    ):
        timelines = Timelines(rows, ["key"], ARRIVAL_ORDER, bounded=True)
    partitioned_df = timelines.in_ranges(rows).select(
        "key", spark_partition_id().alias("task")
    )
    assert (
        partitioned_df.groupBy("task").count().agg(F.max("count")).first()[0] < 20_000
    )
    assert (
        sum(row.key is not None for row in partitioned_df.distinct().collect()) == 1000
    )
