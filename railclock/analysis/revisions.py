"""Revision history of predicted arrivals, as validity intervals (SCD Type 2).

Most trip and stop keys have a few dozen captures and are sorted in a single pass. A skewed key,
such as a blank id, can hold a large share of the history. For these hot trips, runs of equal
values are computed per hour, and only the first and last run of each hour are shuffled
together to be merged and numbered.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    max_by,
    row_number,
    when,
)

from railclock.functions.times import epoch_hour
from railclock.operators.sizing import estimate_task_count
from railclock.operators.skew import ROWS_PER_SALT, find_hot_keys
from railclock.storage.scratch import materialize

REVISION_KEY = ("trip_id", "start_date", "stop_id")


def prediction_revisions(
    updates: DataFrame, hot_above: int = ROWS_PER_SALT
) -> DataFrame:
    """Return one row per run of captures with the same arrival, numbered from 1 per trip and stop.

    If a capture has several arrivals, the earliest is used. ``valid_to`` is the start of the next
    run, or null for the last. A trip id with more than ``hot_above`` updates is a hot key.
    """
    valid_updates = updates.dropna(subset=["start_date", "arrival_time"])
    hot_keys = find_hot_keys(updates.groupBy("trip_id").count(), "count", hot_above)
    num_partitions = estimate_task_count(updates.sparkSession, updates.count())
    if hot_keys is None:
        return _build_revisions_single_pass(valid_updates, num_partitions)
    non_skewed, skewed = (
        valid_updates.join(broadcast(hot_keys), "trip_id", how)
        for how in ("anti", "semi")
    )
    return _build_revisions_single_pass(non_skewed, num_partitions).unionByName(
        _build_revisions_by_hour(skewed)
    )


def _build_revisions_single_pass(updates: DataFrame, num_partitions: int) -> DataFrame:
    arrivals = _deduplicate_arrivals(updates.repartition(num_partitions, *REVISION_KEY))
    return _compute_arrival_runs(arrivals, REVISION_KEY).withColumnRenamed(
        "run", "revision"
    )


def _build_revisions_by_hour(updates: DataFrame) -> DataFrame:
    arrivals = _deduplicate_arrivals(updates).withColumn(
        "hour", epoch_hour("ingested_at_utc")
    )
    runs = materialize(_compute_arrival_runs(arrivals, [*REVISION_KEY, "hour"]))
    is_boundary = expr("run = 1 OR valid_to IS NULL")
    boundary_runs = _number_revisions_across_hours(runs.filter(is_boundary))
    boundary_revisions = boundary_runs.groupBy(
        *REVISION_KEY, "revision", "arrival_time"
    ).agg(
        F.min("valid_from").alias("valid_from"),
        max_by("valid_to", "valid_from").alias("valid_to"),
        F.sum("captures").alias("captures"),
    )
    first_revision_per_hour = boundary_runs.filter("run = 1").select(
        *REVISION_KEY, "hour", "revision"
    )
    interior_revisions = (
        runs.filter(~is_boundary)
        .join(materialize(first_revision_per_hour), [*REVISION_KEY, "hour"])
        .withColumn("revision", expr("revision + run - 1"))
    )
    return boundary_revisions.unionByName(
        interior_revisions.select(boundary_revisions.columns)
    )


def _deduplicate_arrivals(updates: DataFrame) -> DataFrame:
    """Keep the earliest arrival per trip, stop and capture."""
    return updates.groupBy(*REVISION_KEY, "ingested_at_utc").agg(
        F.min("arrival_time").alias("arrival_time")
    )


def _compute_arrival_runs(
    arrivals: DataFrame, partition_keys: Sequence[str]
) -> DataFrame:
    """Return numbered runs of equal arrivals per key. The last run has a null ``valid_to``."""
    window = Window.partitionBy(*partition_keys).orderBy("ingested_at_utc")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_starts = arrivals.withColumns(
        {
            "position": row_number().over(window),
            "end": count("*").over(unbounded_window) + 1,
            "previous": lag("arrival_time").over(window),
        }
    ).filter("previous IS DISTINCT FROM arrival_time")
    return run_starts.select(
        *partition_keys,
        row_number().over(window).alias("run"),
        "arrival_time",
        col("ingested_at_utc").alias("valid_from"),
        lead("ingested_at_utc").over(window).alias("valid_to"),
        (coalesce(lead("position").over(window), "end") - col("position")).alias(
            "captures"
        ),
    )


def _number_revisions_across_hours(boundary_runs: DataFrame) -> DataFrame:
    """Assign ``revision`` to each hour's first and last run, reusing it when a run spans hours."""
    window = Window.partitionBy(*REVISION_KEY).orderBy("valid_from")
    increment = (
        when(col("run") > 1, col("run") - 1)
        .when(col("arrival_time") == lag("arrival_time").over(window), 0)
        .otherwise(1)
    )
    valid_to = coalesce("valid_to", lead("valid_from").over(window))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_increments = boundary_runs.withColumns(
        {"step": increment, "valid_to": valid_to}
    )
    return with_increments.withColumn(
        "revision", F.sum("step").over(cumulative_window).cast("int")
    )
