"""Test how often jobs scan their input, and that sharing scans does not change results."""

import random
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from civicflow.functions.columns import all_not_null
from civicflow.operators.incidents import compute_bunching_runs, get_open_bunching_runs
from civicflow.operators.proximity import (
    update_fleet_state,
    filter_located_positions,
    build_route_timelines,
    with_first_close_bus,
)
from civicflow.operators.sequences import MIN_SLICE_ROWS_CONF
from civicflow.plans.transit.bunching import bus_bunching_backfill
from civicflow.session import default_settings, forced_settings
from civicflow.sources.feeds import BUS, FEEDS, is_topic
from civicflow.streaming import landing, ordered_delivery
from tests.compare import assert_results_equal, rows, run_reference_sql
from tests.odd_city import odd_tables
from tests.records import (
    at,
    make_dataframe,
    position,
    raw,
    make_feed_message,
    write_tables,
)
from tests.streams import StreamHarness


@pytest.fixture
def short_slices(spark: SparkSession) -> Iterator[None]:
    """Lower the slice size so keys of a few hundred rows are split while most rows stay unsampled."""
    with default_settings(spark, {MIN_SLICE_ROWS_CONF: "200"}):
        yield


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of input ``rows``, input ``bytes`` and ``shuffled`` rows, populated on exit."""
    sc = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_job_id = sc.dagScheduler().numTotalJobs()
    yield metrics
    sc.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, sc.dagScheduler().numTotalJobs())
    tracker = spark.sparkContext.statusTracker()
    for stage_id in {
        sid for job_id in job_ids for sid in tracker.getJobInfo(job_id).stageIds
    }:
        stage = sc.statusStore().lastStageAttempt(stage_id)
        metrics.update(rows=stage.inputRecords(), bytes=stage.inputBytes())
        metrics.update(shuffled=stage.shuffleWriteRecords())


@pytest.mark.parametrize(
    ("routes", "scans"), [(1, 5), (40, 4)], ids=["cut route", "whole routes"]
)
@pytest.mark.usefixtures("short_slices")
def test_delivery_counts_and_samples_in_one_scan(
    spark: SparkSession, tmp_path: Path, routes: int, scans: int
):
    records = [position(n, route_id=f"R{n % routes}") for n in range(4000)]
    data_dir = write_tables(tmp_path, bus_gps=records)
    query = ordered_delivery.route_ordered_delivery_job
    with measured(spark) as metrics:
        actual = query(spark, data_dir).toArrow()
    assert_results_equal(actual, run_reference_sql(query, data_dir))
    assert len(records) <= metrics["rows"] < (scans + 0.5) * len(records)


@pytest.mark.usefixtures("short_slices")
def test_delivery_sequences_null_routes_and_duplicates_in_file_order(
    spark: SparkSession, tmp_path: Path
):
    rng = random.Random(5)
    routes = ["trunk"] * 8 + [None] * 6 + ["", "R1", "R2", "R3"]
    base_records = [
        position(n // 300, route_id=rng.choice(routes), bus_id=None)
        for n in range(3600)
    ]
    records = [record for record in base_records for _ in range(rng.choice((1, 2)))]
    stream = StreamHarness(spark, tmp_path, "bus_gps", ordered_delivery.start)
    stream.finish()
    stream.finish(*records, position(0, arrived_at=None))
    stream.finish()
    stream.finish(*(position(100, route_id=route) for route in routes), position(0))

    seq_nos_by_route: dict[str | None, list[int]] = {route: [] for route in routes}
    for key, payload in stream.published("bus_gps"):
        seq_nos_by_route[key].append(payload["seq_no"])
    route_counts = Counter(record["route_id"] for record in records) + Counter(routes)
    assert seq_nos_by_route == {
        route: list(range(1, count + 1)) for route, count in route_counts.items()
    }
    assert len(stream.published(ordered_delivery.LATE_TOPIC)) == 1


@pytest.mark.parametrize(
    ("routes", "scans"), [(1, 3), (40, 2)], ids=["cut route", "whole routes"]
)
@pytest.mark.usefixtures("short_slices")
def test_bunching_reuses_sample_and_shuffles_isolated_positions_once(
    spark: SparkSession, tmp_path: Path, routes: int, scans: int
):
    def make_route_position(route: int, n: int) -> dict:
        lat = 18.5 if n % 2 or n % 100 < 10 else 18.6
        return position(50 * n, route_id=f"R{route}", bus_id="AB"[n % 2], lat=lat)

    records = [
        make_route_position(route, n)
        for route in range(routes)
        for n in range(4000 // routes)
    ]
    data_dir = write_tables(tmp_path, bus_gps=records)
    with measured(spark) as metrics:
        actual = bus_bunching_backfill(spark, data_dir).toArrow()
    assert actual.num_rows > 0
    assert_results_equal(actual, run_reference_sql(bus_bunching_backfill, data_dir))
    assert len(records) <= metrics["rows"] < (scans + 0.75) * len(records)
    assert metrics["shuffled"] < 1.75 * len(records)


def test_proximity_search_sorts_once(spark: SparkSession):
    positions_df = filter_located_positions(
        make_dataframe(spark, "bus_gps", [position(0), position(1, bus_id="B2")])
    )
    proximity_df = with_first_close_bus(
        positions_df, build_route_timelines(positions_df)
    )
    assert (
        proximity_df._jdf.queryExecution().executedPlan().toString().count("- Sort [")
        == 1
    )


@pytest.mark.parametrize("slice_rows", [3, 20_000], ids=["cut route", "whole routes"])
def test_excluding_isolated_positions_preserves_bunching_runs(
    spark: SparkSession, slice_rows: int
):
    rng = random.Random(11)
    base_records = [
        position(
            20 * rng.randrange(600),
            route_id=rng.choice(["trunk"] * 8 + ["", None]),
            bus_id=rng.choice([*"AAABBBCC", "", None]),
            lat=rng.choice([18.5] * 6 + [18.6, 18.7, 18.8, None, float("nan")]),
            event_time=rng.choice([None, "", "soon"]),
        )
        for _ in range(1200)
    ]
    records = [record for record in base_records for _ in range(rng.choice((1, 1, 2)))]
    first_batch = [record for record in records if record["arrived_at"] < at(6000)]
    second_batch = [record for record in records if record["arrived_at"] >= at(6000)]
    state = {}
    with (
        default_settings(spark, {MIN_SLICE_ROWS_CONF: str(slice_rows)}),
        forced_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}),
    ):
        for batch in (
            [position(0, route_id="trunk", arrived_at=None), *first_batch],
            second_batch,
        ):
            positions_df = filter_located_positions(
                make_dataframe(spark, "bus_gps", batch)
            )
            unfiltered_df = compute_bunching_runs(positions_df, **state).drop(
                "run_first"
            )
            actual = (
                compute_bunching_runs(positions_df, **state, close_only=True)
                .drop("run_first")
                .toArrow()
            )
            assert 0 < actual.num_rows < len(batch)
            assert_results_equal(
                actual, unfiltered_df.filter(all_not_null("close_since"))
            )
            state = {
                "fleet": update_fleet_state(positions_df),
                "open_runs": get_open_bunching_runs(unfiltered_df),
            }


def test_landing_does_not_retain_raw_payloads_of_landed_records(
    spark: SparkSession, tmp_path: Path
):
    # Pad the synthetic payloads with a field that no table stores.
    padding = b'{"note": "' + b"x" * 4000 + b'", '
    messages = [
        raw(BUS.name, padding + make_feed_message(BUS, position(n))["payload"][1:])
        for n in range(500)
    ]
    with measured(spark) as metrics:
        StreamHarness(spark, tmp_path, "feed_messages", landing.start).run(*messages)
    assert 0 < metrics["bytes"] < len(messages) * len(padding)


def test_landed_records_are_counted_without_full_scan(
    spark: SparkSession, tmp_path: Path
):
    stream = StreamHarness(spark, tmp_path, "feed_messages", landing.start)
    stream.run(*(make_feed_message(BUS, position(60 * n)) for n in range(2000)))
    original_conf = spark.conf.getAll
    with measured(spark) as metrics:
        counts = rows(landing.count_landing_outcomes(spark, stream.job.output))
    assert [count for *_, count in counts] == [1440, 560]
    assert metrics["rows"] < 50
    assert spark.conf.getAll == original_conf


def test_landing_handles_nulls_duplicates_and_empty_batches(
    spark: SparkSession, tmp_path: Path
):
    stream = StreamHarness(spark, tmp_path, "feed_messages", landing.start)
    output = stream.job.output
    assert landing.count_landing_outcomes(spark, output).isEmpty()
    stream.finish()
    assert landing.count_landing_outcomes(spark, output).isEmpty()

    null_field_messages = [
        make_feed_message(BUS, position(0)) | {name: None}
        for name in ("msg_id", "topic", "arrived_at")
    ]
    messages = [
        *odd_tables()["feed_messages"],
        *null_field_messages,
        raw("", b""),
        raw(None, None),
        {},
    ] * 2
    stream.finish(*messages)
    decoded_df = landing.with_outcome(make_dataframe(spark, "feed_messages", messages))
    is_landed = decoded_df["outcome"] == landing.LANDED
    table_filters = {
        landing.get_landing_table(spark, output, feed): is_landed & is_topic(feed)
        for feed in FEEDS
    }
    for table, condition in (
        table_filters | {landing.get_quarantine_table(spark, output): ~is_landed}
    ).items():
        written_df = table.read()
        assert rows(written_df.selectExpr("to_json(struct(*))")) == rows(
            decoded_df.filter(condition)
            .select(written_df.columns)
            .selectExpr("to_json(struct(*))")
        )
        assert spark.read.parquet(table.root).dtypes == written_df.dtypes
    outcome_groups = decoded_df.filter(~is_landed | all_not_null("topic")).groupBy(
        "topic", "outcome", "event_date"
    )
    assert rows(landing.count_landing_outcomes(spark, output)) == rows(
        outcome_groups.count()
    )
