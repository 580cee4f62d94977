"""Scale shuffle partitions with row count to keep per-task memory constant.

Spark sizes tasks by compressed bytes. Predictions compress so well that a task would receive
millions of rows, which its sort or hash table holds uncompressed.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from railclock.functions.times import epoch_hour
from railclock.session import session_settings, get_setting_bytes

ROWS_PER_TASK = 500_000
# Approximate compressed shuffle size of ROWS_PER_TASK predictions.
SHUFFLED_BYTES_PER_TASK = 12 << 20
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

CAPTURE_TIME = "ingested_at_utc"
PARTITION_HOUR = "gathered_hour"


def estimate_task_count(spark: SparkSession, size: int) -> int:
    """Estimate the number of tasks for ``size`` rows, with at least one per core."""
    return max(spark.sparkContext.defaultParallelism, ceil(size / ROWS_PER_TASK))


def shuffle_sizing(spark: SparkSession, size: int) -> AbstractContextManager[None]:
    """Return a context manager that sizes join and write shuffles for ``size`` rows.

    Spark still splits skewed partitions. Session settings that give smaller tasks are preserved.
    """
    configured_partitions = spark.conf.get(
        INITIAL_PARTITIONS_KEY, spark.conf.get("spark.sql.shuffle.partitions")
    )
    settings = {
        INITIAL_PARTITIONS_KEY: str(
            max(int(configured_partitions), ceil(size / ROWS_PER_TASK))
        ),
        ADVISORY_PARTITION_SIZE_KEY: str(
            min(
                get_setting_bytes(spark, ADVISORY_PARTITION_SIZE_KEY),
                SHUFFLED_BYTES_PER_TASK,
            )
        ),
    }
    return session_settings(spark, settings)


def repartition_by_key(
    rows: DataFrame, key: Sequence[str], size: int | None = None
) -> tuple[DataFrame, list[str]]:
    """Co-locate rows by ``key`` and return them with an equivalent grouping key.

    Grouping by that key, or a superset, needs no further shuffle. Predictions are partitioned by
    trip and capture hour: those rows are similar and stored together, so the shuffle compresses
    much better than one on the full key. ``size`` is the row count, if known.
    """
    partition_args = (
        [] if size is None else [estimate_task_count(rows.sparkSession, size)]
    )
    trip_columns = [name for name in key if name.endswith("trip_id")]
    if not trip_columns or CAPTURE_TIME not in key:
        return rows.repartition(*partition_args, *key), list(key)
    hourly = rows.withColumn(PARTITION_HOUR, epoch_hour(CAPTURE_TIME))
    return hourly.repartition(*partition_args, *trip_columns, PARTITION_HOUR), [
        PARTITION_HOUR,
        *key,
    ]
