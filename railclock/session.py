"""Spark session settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Avoid reformatting the full query plan for the Spark UI after every stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every Column costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh reuses more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Snapshot deduplication state is never evicted, so store it on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

RUNTIME_DEFAULTS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Transit tables compress very well. Without this factor, tables that are far too large
    # in memory would fall under Spark's broadcast threshold based on their size on disk.
    "spark.sql.sources.fileCompressionFactor": "12",
    # For the same reason, a file of a few megabytes is worth splitting across several tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # Aggregate sketches for every stop in a network without falling back to a sort.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Unlike the default, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Use a shuffled hash join when every partition on one side is within this size at runtime. Its
# hash table cannot spill, so each task also needs this many bytes of heap per shuffled byte.
HASH_JOIN_BYTES = 64 << 20
HEAP_PER_SHUFFLED_BYTE = 20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("railclock")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply defaults for any tuning settings not already set on the session.

    These affect performance only and do not change results.
    """
    listing_parallelism = str(spark.sparkContext.defaultParallelism)
    defaults = {
        **RUNTIME_DEFAULTS,
        **get_hash_join_setting(spark),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism,
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_hash_join_setting(spark: SparkSession) -> dict[str, str]:
    """Return the AQE shuffled hash join threshold setting, capped to fit a task's heap."""
    threshold_bytes = min(
        HASH_JOIN_BYTES, _estimate_heap_per_task(spark) // HEAP_PER_SHUFFLED_BYTE
    )
    return {
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": str(threshold_bytes)
    }


def get_setting_bytes(spark: SparkSession, key: str) -> int:
    """Return the value of a size setting, such as ``64m``, in bytes."""
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return java_utils.byteStringAsBytes(spark.conf.get(key))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _estimate_heap_per_task(spark: SparkSession) -> int:
    """Estimate heap bytes per task. If executor cores are unset, assume a single executor."""
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        return (
            getattr(spark._jvm, "java.lang.Runtime").getRuntime().maxMemory() // cores
        )
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    heap_bytes = (
        java_utils.byteStringAsMb(spark.conf.get("spark.executor.memory", "1g")) << 20
    )
    return heap_bytes // int(spark.conf.get("spark.executor.cores", str(cores)))
