"""SparkSession creation and configuration helpers."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# In local mode with small data, query planning and compilation take longer than execution. These
# settings let streaming queries share generated code, and spread small shuffles over all cores.
LOCAL_SPARK_CONF = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def create_local_session(
    cores: int, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session for development and tests. Clusters provide their own."""
    resource_conf = {
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
    }
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("civicflow")
        .config(map={**LOCAL_SPARK_CONF, **resource_conf, **(settings or {})})
        .getOrCreate()
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all executors share the local disk."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


@contextmanager
def forced_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override settings. The session must not be shared with other threads."""
    previous_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            spark.conf.set(key, value)


@contextmanager
def scheduler_pool(spark: SparkSession, pool: str) -> Iterator[None]:
    """Assign queries started within the block to a fair scheduler pool."""
    sc = spark.sparkContext
    key = "spark.scheduler.pool"
    previous_pool = sc.getLocalProperty(key)
    sc.setLocalProperty(key, pool)
    try:
        yield
    finally:
        sc.setLocalProperty(key, previous_pool)
