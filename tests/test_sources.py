"""Test table storage, message logs and scratch space."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, raise_error

from civicflow.sources import partitioned
from civicflow.sources.files import Workspace
from civicflow.sources.loads import Load
from civicflow.sources.messages import (
    build_message,
    to_outgoing_messages,
    publish,
    read_topic,
)
from civicflow.sources.partitioned import ParquetTable
from civicflow.sources.scratch import materialize, short_lived_tables
from civicflow.sources.tables import (
    read_table,
    read_zone_profile_csv,
    write_zone_profile_csv,
)
from tests.compare import assert_results_equal, rows
from tests.odd_city import EDGE_CASE_STRINGS

SCHEMA = "day date, name string, amount int"
MONDAY = date(2025, 9, 29)
TUESDAY = date(2025, 9, 30)


def open_table(spark: SparkSession, table_dir: Path) -> ParquetTable:
    return ParquetTable(
        spark, str(table_dir), SCHEMA, ["day", "name"], free_text=["name"]
    )


def make_amounts_df(spark: SparkSession, *values: tuple) -> DataFrame:
    return spark.createDataFrame(list(values), SCHEMA)


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def test_arbitrary_strings_round_trip_as_partition_values(
    spark: SparkSession, tmp_path: Path
):
    input_df = make_amounts_df(
        spark, *((day, name, 1) for name in EDGE_CASE_STRINGS for day in (MONDAY, None))
    )
    table = open_table(spark, tmp_path)
    table.append(input_df)
    assert_results_equal(table.read(), input_df)
    assert_results_equal(table.read(table.partitions_of(input_df)), input_df)


def test_partition_column_filter_prunes_partitions(
    spark: SparkSession, tmp_path: Path, capsys: pytest.CaptureFixture
):
    table = open_table(spark, tmp_path)
    table.append(make_amounts_df(spark, (MONDAY, "a", 1), (TUESDAY, "a", 2)))
    table.read().filter(col("day") == MONDAY).explain("formatted")
    assert "PartitionFilters: [isnotnull(day" in capsys.readouterr().out


def test_upsert_rewrites_only_affected_partitions(spark: SparkSession, tmp_path: Path):
    table = ParquetTable(spark, str(tmp_path), SCHEMA, ["day"])
    table.append(
        make_amounts_df(spark, (MONDAY, "a", 1), (TUESDAY, "a", 5), (TUESDAY, None, 5))
    )
    unaffected_files = table.read(["day=2025-09-29"]).inputFiles()
    updates_df = make_amounts_df(
        spark, (TUESDAY, "a", 4), (TUESDAY, None, 6), (None, "b", 7)
    )
    table.upsert(updates_df, ["day", "name"], order=["amount"])
    assert rows(table.read().drop("day")) == [("a", 1), ("a", 5), ("b", 7), (None, 6)]
    assert table.read(["day=2025-09-29"]).inputFiles() == unaffected_files


def test_append_is_idempotent_per_load_across_runs(spark: SparkSession, tmp_path: Path):
    for load in (Load("job", 0), Load("job", 1), Load("job", 1), Load("other", 0)):
        open_table(spark, tmp_path).append(
            make_amounts_df(spark, (MONDAY, "a", 1)), load
        )
    assert open_table(spark, tmp_path).read().count() == 3


def test_failed_write_leaves_table_unchanged(spark: SparkSession, tmp_path: Path):
    table = open_table(spark, tmp_path)
    original_df = make_amounts_df(spark, (MONDAY, "a", 0))
    table.append(original_df)
    with pytest.raises(PySparkException, match="made-up fault"):
        table.replace(
            None, original_df.withColumn("amount", raise_error("made-up fault"))
        )
    assert_results_equal(table.read(), original_df)


def test_compaction_aborts_if_rows_would_change(
    spark: SparkSession, tmp_path: Path, monkeypatch: pytest.MonkeyPatch
):
    table = open_table(spark, tmp_path)
    for _ in range(3):
        table.append(make_amounts_df(spark, (MONDAY, "a", 1)))
    with monkeypatch.context() as patch:
        patch.setattr(partitioned, "gathered_by", lambda df, _: df.distinct())
        with pytest.raises(RuntimeError, match="would change its rows"):
            table.compact()
    assert (table.read().count(), len(table.read().inputFiles())) == (3, 3)
    table.compact()
    assert (table.read().count(), len(table.read().inputFiles())) == (3, 1)


def test_overwrite_deletes_only_files_written_by_current_run(
    spark: SparkSession, tmp_path: Path
):
    open_table(spark, tmp_path).append(make_amounts_df(spark, (MONDAY, "a", 1)))
    (original_file,) = list_data_files(tmp_path)
    table = open_table(spark, tmp_path)
    for amount in (2, 3):
        table.overwrite_partitions(make_amounts_df(spark, (MONDAY, "a", amount)))
    assert rows(table.read()) == [(MONDAY, "a", 3)]
    retained_dir, size = table.set_aside()
    (retained_file,) = list_data_files(Path(retained_dir))
    assert (
        len(list_data_files(tmp_path)) == 2
        and retained_file.name.endswith(original_file.name)
        and size > 0
    )


def test_long_running_writer_cleans_up_superseded_files(
    spark: SparkSession, tmp_path: Path
):
    table = open_table(spark, tmp_path)
    for batch_id in range(4):
        table.replace(
            None, make_amounts_df(spark, (MONDAY, "a", batch_id)), Load("job", batch_id)
        )
    assert len(list_data_files(tmp_path)) == len(list(tmp_path.glob("_*/*"))) == 1


def test_workspace_deletes_only_paths_it_created(spark: SparkSession, tmp_path: Path):
    (tmp_path / "theirs").mkdir()
    workspace = Workspace(spark, str(tmp_path))
    owned_name = workspace.new_name("own-")
    workspace.make(owned_name)
    for name in ("", "theirs", f"{owned_name}/../theirs", owned_name):
        workspace.discard(name)
    assert [path.name for path in tmp_path.iterdir()] == ["theirs"]


def test_intermediate_results_are_written_to_checkpoint_dir(spark: SparkSession):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert all(
        str(checkpoint_dir) in path for path in materialize(spark.range(3)).inputFiles()
    )
    files_before = list_data_files(checkpoint_dir)
    with short_lived_tables(spark) as materialize_temp:
        assert materialize_temp(spark.range(3)).count() == 3
        assert list_data_files(checkpoint_dir) > files_before
    assert list_data_files(checkpoint_dir) == files_before


def test_publish_is_idempotent_per_load_and_topic(spark: SparkSession, tmp_path: Path):
    messages_df = to_outgoing_messages(
        spark.range(3).toDF("rec_id"),
        build_message("all", lit("{}")),
        build_message("odd", lit("{}"), key=lit("k"), when=col("rec_id") == 1),
    )
    for _ in range(2):
        publish(messages_df, str(tmp_path), Load("job", 0))
    all_df, odd_df, empty_df = (
        read_topic(spark, str(tmp_path), topic) for topic in ("all", "odd", "none")
    )
    assert (all_df.count(), empty_df.count()) == (3, 0)
    assert rows(odd_df.select("msg_id", "msg_key", "payload")) == [(1, "k", b"{}")]


def test_zone_profiles_round_trip_through_csv(
    spark: SparkSession, odd_city: str, tmp_path: Path
):
    profiles_df = read_table(spark, odd_city, "zone_profile")
    path = str(tmp_path / "zones.csv")
    write_zone_profile_csv(profiles_df, path)
    assert_results_equal(read_zone_profile_csv(spark, path), profiles_df)
