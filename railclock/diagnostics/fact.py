"""Diagnostics for missing, duplicate and stale rows in the fact table."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from railclock.frames import union_all
from railclock.functions.times import local_hour
from railclock.operators.delays import (
    CALL_KEY,
    DELAY,
    FACT_COLUMNS,
    FACT_KEY,
    TRIP_KEY,
    as_predictions,
    get_matched_calls,
)
from railclock.operators.sizing import repartition_by_key
from railclock.operators.upsert import find_duplicate_keys
from railclock.quality.freshness import get_latest_capture_time
from railclock.settings import LOCAL_ZONE, LOOKBACK
from railclock.storage.scratch import materialize

FUNNEL_STEPS = ("no_date", "unmatched", "unscheduled_stop", "no_delay", "measured")


def reconcile_counts(recomputed: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare row counts per route and service date. A nonzero ``gap`` means stale stored data."""
    counts = _count_rows_by_side(
        ["route_id", "realtime_trip_start_date"],
        recomputed_rows=recomputed,
        stored_rows=stored,
    )
    return counts.withColumn("gap", expr("recomputed_rows - stored_rows"))


def diff_fact_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the keys ``added``, ``lost`` or ``changed`` between two fact table versions."""

    def min_delay(side: str) -> Column:
        return F.min(when(col(side) > 0, col(DELAY)))

    tagged_before = before.select(*FACT_COLUMNS, lit(False).alias("is_new"))
    combined = tagged_before.unionByName(
        after.select(*FACT_COLUMNS, lit(True).alias("is_new"))
    )
    partitioned, group_key = repartition_by_key(combined, FACT_KEY, combined.count())
    key_stats = (
        partitioned.groupBy(partitioned.drop("is_new").columns)
        .agg(expr("count_if(NOT is_new) AS before"), expr("count_if(is_new) AS after"))
        .groupBy(*group_key)
        .agg(
            expr("bool_or(before != after)").alias("differs"),
            F.sum("before").alias("rows_before"),
            F.sum("after").alias("rows_after"),
            min_delay("before").alias("delay_before"),
            min_delay("after").alias("delay_after"),
        )
    )
    change_type = (
        when(col("rows_before") == 0, "added")
        .when(col("rows_after") == 0, "lost")
        .otherwise("changed")
    )
    diff_columns = "rows_before", "rows_after", "delay_before", "delay_after"
    return key_stats.filter("differs").select(
        *FACT_KEY, change_type.alias("change_type"), *diff_columns
    )


def find_merge_key_conflicts(fact: DataFrame, updates: DataFrame) -> DataFrame:
    """Find duplicate fact keys that would break a merge, with counts to diagnose the cause.

    Multiple ``update_rows`` indicate duplicates in the history, multiple ``static_trips`` an
    ambiguous match, and multiple ``scheduled_times`` a trip that visits the stop twice.
    """
    merge_key = list(FACT_KEY)
    duplicate_keys = materialize(find_duplicate_keys(fact, merge_key))
    fact_counts = (
        fact.join(duplicate_keys, merge_key, "left_semi")
        .groupBy(*merge_key)
        .agg(
            count("*").alias("fact_rows"),
            count_distinct("static_trip_id").alias("static_trips"),
            count_distinct("scheduled_arrival_utc").alias("scheduled_times"),
            count_distinct(DELAY).alias("distinct_delays"),
        )
    )
    update_counts = (
        as_predictions(updates)
        .join(duplicate_keys, merge_key, "left_semi")
        .groupBy(*merge_key)
        .agg(count("*").alias("update_rows"))
    )
    return fact_counts.join(update_counts, merge_key).select(
        *merge_key,
        "fact_rows",
        "update_rows",
        "static_trips",
        "scheduled_times",
        "distinct_delays",
    )


def build_drop_off_funnel(
    updates: DataFrame,
    matches: DataFrame,
    stop_times: DataFrame,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Count updates dropped at each step of the metrics pipeline, per route and local capture hour.

    Updates are aggregated before the joins, and each lookup is unique on its join key, so
    ambiguous matches cannot cause fan-out.
    """
    update_counts = (
        as_predictions(updates)
        .groupBy(
            *CALL_KEY,
            "route_id",
            local_hour("ingested_at_utc", zone).alias("capture_hour_ny"),
            isnotnull("predicted_arrival_time").alias("predicted"),
        )
        .agg(count("*").alias("updates"))
    )
    match_lookup = matches.groupBy(*TRIP_KEY).agg(
        bool_or(isnotnull("static_trip_id")).alias("matched")
    )
    schedule_lookup = (
        get_matched_calls(matches, stop_times, zone)
        .groupBy(*CALL_KEY)
        .agg(bool_or(isnotnull("scheduled_arrival_utc")).alias("timed"))
    )
    step = (
        when(isnull("realtime_trip_start_date"), "no_date")
        .when(~col("matched"), "unmatched")
        .when(isnull("timed"), "unscheduled_stop")
        .when(expr("timed AND predicted"), "measured")
        .otherwise("no_delay")
    )
    step_counts = (
        expr(f"sum(if(step = '{name}', updates, 0)) AS {name}") for name in FUNNEL_STEPS
    )
    return (
        update_counts.join(match_lookup, list(TRIP_KEY), "left")
        .join(schedule_lookup, list(CALL_KEY), "left")
        .withColumn("step", step)
        .groupBy("route_id", "capture_hour_ny")
        .agg(F.sum("updates").alias("update_rows"), *step_counts)
    )


def find_orphan_stops(
    updates: DataFrame, stops: DataFrame, stop_times: DataFrame, fact: DataFrame
) -> DataFrame:
    """Find realtime stops missing from ``stops``, with history, timetable and fact row counts."""
    orphans = materialize(
        updates.groupBy("stop_id")
        .agg(count("*").alias("update_rows"))
        .join(stops, "stop_id", "left_anti")
    )
    reference_counts = _count_rows_by_side(
        ["stop_id"],
        stop_time_rows=stop_times.join(orphans, "stop_id", "left_semi"),
        fact_rows=fact.join(orphans, "stop_id", "left_semi"),
    )
    return orphans.join(reference_counts, "stop_id", "left").fillna(0)


def find_late_captures(
    decisions: DataFrame, fact: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Find new captures at or before the fact's high-water mark; flag those a merge would miss."""
    high_water_mark = lit(get_latest_capture_time(fact)).cast("timestamp")
    captured_at = col("ingested_at_utc")
    return decisions.filter(
        (col("decision") == "load") & (captured_at <= high_water_mark)
    ).select(
        "capture_id",
        "feed_id",
        "ingested_at_utc",
        "row_count",
        (captured_at <= high_water_mark - lit(lookback)).alias("needs_backfill"),
    )


def _count_rows_by_side(group_key: list[str], **sides: DataFrame) -> DataFrame:
    """Count rows per key, with one count column per input. Null keys compare equal."""
    tagged = union_all(
        df.select(*group_key, lit(index).alias("side"))
        for index, df in enumerate(sides.values())
    )
    counts = (
        count_if(col("side") == index).alias(name) for index, name in enumerate(sides)
    )
    return tagged.groupBy(*group_key).agg(*counts)
