"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from civicflow.session import is_local_mode
from civicflow.sources.files import Workspace

Materialize = Callable[[DataFrame], DataFrame]


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a directory shared by all executors for the lifetime of the Spark application."""
    return _get_shared_workspace(spark).temporary(f"civicflow-{label}-")


def materialize(rows: DataFrame) -> DataFrame:
    """Write an intermediate result to Parquet and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics, so the result is broadcast exactly when it is small enough.
    """
    return _through_files(
        rows, f"{create_scratch_folder(rows.sparkSession, 'step')}/rows"
    )


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[Materialize]:
    """Yield a `materialize` variant whose files are deleted on exit, for long-running streams."""
    workspace = _get_shared_workspace(spark)
    with ExitStack() as cleanup:

        def materialize_scoped(rows: DataFrame) -> DataFrame:
            temp_dir = workspace.new_name("civicflow-batch-")
            cleanup.callback(workspace.discard, temp_dir)
            return _through_files(rows, workspace.path(temp_dir))

        yield materialize_scoped


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse in the block, keeping its lineage in case of executor loss."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _get_shared_workspace(spark: SparkSession) -> Workspace:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.gettempdir()
    return Workspace(spark, root)


def _through_files(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
