"""Test physical plan properties that determine whether a query scales on a large cluster."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import SparkSession

from civicflow import catalog
from civicflow.session import default_settings

QUERIES = catalog.discover_queries()
REPORT_QUERY_NAMES = [
    name for name, query in QUERIES.items() if ".plans." in query.__module__
]


def explain_query(spark: SparkSession, name: str, data_dir: str) -> str:
    """Return the query's physical plan with auto-broadcast disabled to simulate large tables."""
    with (
        default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        redirect_stdout(io.StringIO()) as buffer,
    ):
        QUERIES[name](spark, data_dir).explain("formatted")
    return buffer.getvalue()


def extract_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("name", REPORT_QUERY_NAMES)
def test_reports_avoid_cross_joins_forced_broadcasts_python_udfs_and_single_partitions(
    spark: SparkSession, odd_city: str, name: str
):
    plan = explain_query(spark, name, odd_city)
    assert not {"CartesianProduct", "BroadcastExchange", "BatchEvalPython"} & set(
        extract_plan_operators(plan)
    )
    assert "SinglePartition" not in plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("decode_feed", 0),
        ("valid_messages", 0),
        ("ward_energy", 1),
        ("grid_congestion_backfill", 1),
        ("gridlock_backfill", 1),
        ("route_enrich_asof", 1),
        ("bus_daily_distance", 1),
        ("bus_idle_spells", 1),
        ("signal_override_effect", 1),
        ("hot_keys_approx", 1),
    ],
)
def test_plan_has_expected_shuffle_count(
    spark: SparkSession, odd_city: str, name: str, shuffles: int
):
    assert (
        extract_plan_operators(explain_query(spark, name, odd_city)).count("Exchange")
        == shuffles
    )


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("aqi_emergency_backfill", "GreaterThan(aqi,300)", "pm10"),
        ("signal_override", "EqualTo(signal_phase,RED)", "event_time"),
        ("valid_messages", "In(topic, [air_quality,bus_gps])", "log_offset"),
        ("bus_daily_distance", "GreaterThanOrEqual(lat,18.0)", "route_id"),
        ("hot_keys_approx", "IsNotNull(msg_key)", "payload"),
    ],
)
def test_predicate_pushdown_and_column_pruning(
    spark: SparkSession, odd_city: str, name: str, pushed: str, unread: str
):
    plan = explain_query(spark, name, odd_city)
    assert pushed in re.search(r"PushedFilters: .*", plan)[0]
    assert unread not in re.search(r"ReadSchema: .*", plan)[0]


def test_payloads_and_timestamps_are_not_reparsed(spark: SparkSession, odd_city: str):
    assert explain_query(spark, "dead_letter_rates", odd_city).count("from_json(") == 2
    assert explain_query(spark, "ward_energy", odd_city).count("RLIKE(") == 1
