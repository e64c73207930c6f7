"""SparkSession setup and the default SQL configuration that jobs depend on."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SQL_DEFAULTS = {
    # Split skewed join partitions even if doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allow duplicate JSON keys when parsing variants, consistent with from_json.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

CLUSTER_DEFAULTS = {
    # Streaming state grows with the number of customers and devices, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

LOCAL_DEFAULTS = {
    # Use all cores even for small inputs, and list local directories without a Spark job.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = (
        SparkSession.builder.appName("appmarts")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Streaming and iterative jobs reuse the same few hundred generated classes.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(map=dict(settings or {}))
    )
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the library's default SQL configuration without overriding explicitly set values."""
    defaults = SQL_DEFAULTS | (LOCAL_DEFAULTS if is_local(spark) else CLUSTER_DEFAULTS)
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def temporary_default(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a SQL config value for the duration of the context, unless it is already set."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
