"""Plain partitioned Parquet tables with append, upsert and partition overwrite.

``spark.read.parquet(root)`` returns the current rows. New rows are written to a hidden staging
directory and committed by renaming the files into place. If a job fails mid-commit, the next job
to open the table completes the renames. The cost of a write depends only on the affected
partitions.

A run deletes only the files it wrote itself. Replaced files from earlier runs are archived in the
hidden ``_replaced`` directory, where they remain until an operator handles them.
"""

import json
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count_distinct,
    lit,
    sha2,
    when,
)
from pyspark.sql.types import StructType

from civicflow.operators.rows import gathered_by, get_last_per_key, has_same_rows
from civicflow.session import default_settings
from civicflow.sources.files import Workspace
from civicflow.sources.loads import Load
from civicflow.sources.scratch import cached
from civicflow.sources.tables import create_empty_df

_PENDING_DIR = "_pending"
_REPLACED_DIR = "_replaced"
_RENAMES_FILE = "_renames.json"


class ParquetTable:
    """A single-writer Parquet table under ``root``, empty until the first write.

    ``free_text`` lists the partition columns that may contain arbitrary text. Directory names
    cannot represent such values, so they are also stored in the data files as ``exact_<name>``.
    Set ``small_partitions`` if every partition fits in one file; otherwise large partitions are
    split across multiple tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        partition_by: Sequence[str] = (),
        free_text: Collection[str] = (),
        small_partitions: bool = False,
    ) -> None:
        self.root = root
        self._spark = spark
        self._files = Workspace(spark, root)
        self._schema = StructType.fromDDL(schema)
        self._partition_by = list(partition_by)
        self._free_text = free_text
        self._small_partitions = small_partitions

    @property
    def columns(self) -> list[str]:
        """The column names required for writes."""
        return self._schema.fieldNames()

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partition paths (see `partitions_of`)."""
        self._finish_renames()
        folders = filter(
            self._files.exists, [""] if partitions is None else sorted(partitions)
        )
        return self._scan("", list(folders))

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the partition paths of the rows, such as ``date=2025-10-01/ward_id=W07``."""
        segments = [
            concat(lit(f"{name}="), self._label(name)) for name in self._partition_by
        ]
        return {
            row[0]
            for row in rows.select(concat_ws("/", *segments)).distinct().collect()
        }

    def has_applied(self, load: Load) -> bool:
        """Return whether the load has already been committed."""
        self._finish_renames()
        return self._files.exists(_get_commit_marker_path(load))

    def append(self, rows: DataFrame, load: Load | None = None) -> None:
        """Append rows, unless ``load`` has already been committed."""
        self.replace((), rows, load)

    def replace(
        self,
        partitions: Collection[str] | None,
        rows: DataFrame,
        load: Load | None = None,
    ) -> None:
        """Drop the given partitions (all of them if ``None``) and append the rows."""
        if load and self.has_applied(load):
            # A stream saves its state only when the batch is evaluated, so force a no-op write.
            rows.write.format("noop").mode("append").save()
            return
        self._put_in_place(self._draft(rows), partitions, load)

    def overwrite_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        staging_dir = self._draft(rows)
        self._put_in_place(
            staging_dir, set(map(_get_partition_path, self._data_files(staging_dir)))
        )

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
    ) -> None:
        """Upsert rows with unique keys, keeping the highest ``order`` and the new row on ties.

        Only the partitions present in ``rows`` are read and rewritten, so the keys must
        determine the partition.
        """
        if not self._files.exists():
            self.append(rows)
            return
        with cached(
            rows.select(*self._schema.names, lit(True).alias("_is_new"))
        ) as updates_df:
            partitions = self.partitions_of(updates_df)
            union_df = (
                self.read(partitions)
                .withColumn("_is_new", lit(False))
                .union(updates_df)
            )
            self.replace(
                partitions, get_last_per_key(union_df, keys, [*order, "_is_new"])
            )

    def compact(self, small_file_bytes: int = 64 << 20) -> None:
        """Compact partitions with multiple small files, verifying that the rows are unchanged."""
        if not (table_df := self.read()).inputFiles():
            return
        metadata = table_df.metadataColumn("_metadata")
        fragmented = self.partitions_of(
            table_df.filter(metadata["file_size"] < small_file_bytes)
            .groupBy(*self._partition_by)
            .agg(count_distinct(metadata["file_path"]).alias("_files"))
            .filter(col("_files") > 1)
        )
        if fragmented:
            staging_dir = self._draft(self.read(fragmented))
            if not has_same_rows(
                self.read(fragmented),
                self._scan(staging_dir, self._data_files(staging_dir)),
            ):
                self._files.discard(staging_dir)
                raise RuntimeError(f"compacting {self.root} would change its rows")
            self._put_in_place(staging_dir, fragmented)

    def set_aside(self) -> tuple[str, int]:
        """Return the path and size in bytes of the archive of replaced files from earlier runs."""
        return self._files.path(_REPLACED_DIR), self._files.size(_REPLACED_DIR)

    def _file_column(self, name: str) -> str:
        return f"exact_{name}" if name in self._free_text else name

    def _label(self, name: str) -> Column:
        """Encode a partition value for a path, hashing free text unless short and path-safe."""
        value = col(name).cast("string")
        if name in self._free_text:
            digest = concat(lit("~"), sha2(value, 256))
            value = when(value.rlike(r"^[A-Za-z0-9][\w.-]{0,63}\z"), value).otherwise(
                digest
            )
        return coalesce(value, lit("__HIVE_DEFAULT_PARTITION__"))

    def _scan(self, base_dir: str, names: Sequence[str]) -> DataFrame:
        if not names:
            return create_empty_df(self._spark, self._schema)
        file_schema = StructType()
        base_path = self._files.path(base_dir)
        for field in self._schema:
            file_schema.add(self._file_column(field.name), field.dataType)
        reader = self._spark.read.schema(file_schema).option("basePath", base_path)
        # Cap listing parallelism; by default Spark launches one task per directory.
        num_tasks = str(self._spark.sparkContext.defaultParallelism)
        listing_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks
        }
        with default_settings(self._spark, listing_conf):
            rows = reader.parquet(*(_join_path(base_path, name) for name in names))
        return rows.select(
            *(col(self._file_column(n)).alias(n) for n in self._schema.names)
        )

    def _data_files(
        self, base_dir: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """List the data files of the given partitions (default: all), relative to ``base_dir``."""
        if partitions is None:
            partitions = ["/".join(f"{name}=*" for name in self._partition_by)]
        patterns = (
            _join_path(base_dir, partition, "*.parquet")
            for partition in sorted(partitions)
        )
        matches = (name for pattern in patterns for name in self._files.find(pattern))
        return [name.removeprefix(f"{base_dir}/") for name in matches]

    def _draft(self, rows: DataFrame) -> str:
        """Write the rows to a new hidden staging directory, using the table's layout."""
        data_cols = [
            col(field.name).cast(field.dataType).alias(self._file_column(field.name))
            for field in self._schema
            if self._file_column(field.name) not in self._partition_by
        ]
        rows = rows.select(
            *data_cols, *(self._label(name).alias(name) for name in self._partition_by)
        )
        if self._small_partitions:
            num_tasks = self._spark.sparkContext.defaultParallelism
            rows = rows.repartition(num_tasks, *self._partition_by)
        elif self._partition_by:
            rows = gathered_by(rows, self._partition_by)
        staging_dir = self._files.new_name("_draft-")
        rows.write.partitionBy(*self._partition_by).parquet(
            self._files.path(staging_dir)
        )
        return staging_dir

    def _put_in_place(
        self,
        staging_dir: str,
        partitions_to_drop: Collection[str] | None,
        load: Load | None = None,
    ) -> None:
        self._finish_renames()
        new_files = self._data_files(staging_dir)
        old_files = self._data_files("", partitions_to_drop)
        commit_marker = _get_commit_marker_path(load) if load else staging_dir
        manifest = json.dumps(
            {"new": new_files, "old": old_files, "done": commit_marker}
        )
        self._files.write_text(f"{staging_dir}/{_RENAMES_FILE}", manifest)
        self._files.move(staging_dir, _PENDING_DIR)
        self._files.note_made(*new_files, commit_marker)
        self._finish_renames()
        self._files.discard(
            _get_commit_marker_path(Load(load.writer, load.number - 1))
            if load
            else staging_dir
        )

    def _finish_renames(self) -> None:
        """Complete any pending commit. Unique file names make each step idempotent across runs."""
        if not self._files.exists(_PENDING_DIR):
            return
        manifest = json.loads(self._files.read_text(f"{_PENDING_DIR}/{_RENAMES_FILE}"))
        for name in manifest["new"]:
            path = (
                name
                if self._files.exists(_get_partition_path(name))
                else _get_partition_path(name)
            )
            self._move_if_there(f"{_PENDING_DIR}/{path}", path)
        for name in manifest["old"]:
            self._files.discard(name)
            self._move_if_there(name, f"{_REPLACED_DIR}/{name.replace('/', ',')}")
        self._move_if_there(_PENDING_DIR, manifest["done"])

    def _move_if_there(self, name: str, new_name: str) -> None:
        if self._files.exists(name):
            self._files.move(name, new_name)


def _get_commit_marker_path(load: Load) -> str:
    return f"_loads/{load.writer}-{load.number}"


def _get_partition_path(file: str) -> str:
    return file.rpartition("/")[0]


def _join_path(*parts: str) -> str:
    return "/".join(filter(None, parts))
