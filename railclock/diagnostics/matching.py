"""Diagnostics for match quality between realtime and timetable trips."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    length,
    lit,
    struct,
    trim,
    unix_micros,
    upper,
    when,
)

from railclock.frames import create_local_dataframe, union_all
from railclock.functions.numbers import rounded_percent
from railclock.operators.delays import TRIP_KEY
from railclock.operators.matching import with_id_suffix
from railclock.operators.sizing import shuffle_sizing
from railclock.storage.scratch import materialize

FANOUT_BUCKETS = ("none", "one", "several")


def profile_join_fanout(updates: DataFrame, trips: DataFrame) -> DataFrame:
    """Count updates with zero, one or multiple candidates when joined on trip ID suffix alone."""
    update_counts = materialize(
        updates.groupBy(col("trip_id").alias("realtime_trip_id")).agg(
            count("*").alias("update_rows")
        )
    )
    candidates = (
        _match_trip_id_suffixes(trips, update_counts)
        .groupBy("realtime_trip_id")
        .agg(when(count("*") == 1, "one").otherwise("several").alias("bucket"))
    )
    bucketed = update_counts.join(candidates, "realtime_trip_id", "left").selectExpr(
        "coalesce(bucket, 'none') AS bucket", "update_rows", "1L AS trip_ids"
    )
    zero_counts = [(bucket, 0, 0) for bucket in FANOUT_BUCKETS]
    return (
        bucketed.unionByName(
            create_local_dataframe(updates.sparkSession, zero_counts, bucketed.schema)
        )
        .groupBy("bucket")
        .agg(
            F.sum("update_rows").alias("update_rows"),
            F.sum("trip_ids").alias("trip_ids"),
        )
    )


def compute_match_rates(matches_by_variant: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the realtime trip match rate per timetable variant, route and service date."""
    matches = union_all(
        df.withColumn("schedule_source", lit(variant))
        for variant, df in matches_by_variant.items()
    )
    candidate_count = col("candidates")
    pct_matched = rounded_percent("matched_trips", "trip_count").cast("decimal(5,2)")
    return (
        matches.groupBy("schedule_source", "route_id", *TRIP_KEY)
        .agg(count("static_trip_id").alias("candidates"))
        .withColumnRenamed("realtime_trip_start_date", "service_date")
        .groupBy("schedule_source", "route_id", "service_date")
        .agg(
            count("*").alias("trip_count"),
            count_if(candidate_count > 0).alias("matched_trips"),
            count_if(candidate_count > 1).alias("fanout_trips"),
        )
        .withColumn("pct_matched", pct_matched)
    )


def classify_unmatched_trips(
    matches: DataFrame, regular_matches: DataFrame, trips: DataFrame
) -> DataFrame:
    """Label each unmatched realtime trip with the first applicable ``reason``.

    - ``no_date``: the service date cannot be parsed.
    - ``only_in_regular``: the trip would match the regular timetable.
    - ``service_not_running``: the ID matches a trip on the same route, but on other days.
    - ``other_route``: the ID matches a trip on a different route.
    - ``id_formatting``: the ID matches when case and surrounding spaces are ignored.
    - ``unknown_trip``: none of the above.
    """
    trip_columns = [*TRIP_KEY, "route_id"]
    normalized_id = upper(trim("realtime_trip_id"))
    unmatched = materialize(
        matches.filter("match_status = 'unmatched'").select(
            *trip_columns, normalized_id.alias("tidy_id")
        )
    )
    suffix_matches = _match_trip_id_suffixes(trips, unmatched)
    normalized_matches = _match_trip_id_suffixes(
        trips.withColumn("trip_id", upper("trip_id")),
        unmatched.selectExpr("tidy_id AS realtime_trip_id"),
    )
    keys_by_reason = {
        "only_in_regular": regular_matches.dropna(subset="static_trip_id").select(
            trip_columns
        ),
        "service_not_running": suffix_matches.select("realtime_trip_id", "route_id"),
        "other_route": suffix_matches.select("realtime_trip_id"),
        "id_formatting": normalized_matches.selectExpr("realtime_trip_id AS tidy_id"),
    }
    trips_by_reason = {
        "no_date": unmatched.filter(isnull("realtime_trip_start_date")),
        **{
            reason: unmatched.join(keys, keys.columns, "semi")
            for reason, keys in keys_by_reason.items()
        },
        "unknown_trip": unmatched,
    }
    # A union runs the lookups in separate tasks. With chained joins, one task would hold them all.
    ranked = union_all(
        df.select(*trip_columns, lit(rank).alias("rank"))
        for rank, df in enumerate(trips_by_reason.values())
    )
    first_reason = lit(list(trips_by_reason))[F.min("rank")]
    return ranked.groupBy(*trip_columns).agg(first_reason.alias("reason"))


def find_unobserved_trips(active_trips: DataFrame, matches: DataFrame) -> DataFrame:
    """Find scheduled trips with no realtime match (cancelled, not captured or mislabelled)."""
    observed = matches.selectExpr(
        "realtime_trip_start_date AS service_date", "static_trip_id AS trip_id"
    )
    scheduled = active_trips.dropna(subset="trip_id")
    return scheduled.join(observed, ["service_date", "trip_id"], "left_anti").distinct()


def find_inconsistent_trips(updates: DataFrame) -> DataFrame:
    """Find realtime trips reported with more than one start time or route."""
    capture_micros = unix_micros("ingested_at_utc")
    trip_versions = updates.groupBy(
        "trip_id", "start_date", "start_time", "route_id"
    ).agg(
        F.min(capture_micros).alias("earliest_first"),
        F.min(-capture_micros).alias("latest_first"),
    )
    return (
        trip_versions.groupBy("trip_id", "start_date")
        .agg(
            count_distinct("start_time").alias("start_time_count"),
            count_distinct("route_id").alias("route_count"),
            F.min(struct("earliest_first", "start_time"))["start_time"].alias(
                "first_start_time"
            ),
            F.min(struct("latest_first", "start_time"))["start_time"].alias(
                "last_start_time"
            ),
        )
        .filter("start_time_count > 1 OR route_count > 1")
    )


def _match_trip_id_suffixes(trips: DataFrame, realtime_trips: DataFrame) -> DataFrame:
    """Pair each trip's ``route_id`` with every ``realtime_trip_id`` that is a suffix of its ID.

    One suffix is generated per distinct realtime ID length, so fan-out is bounded by the longest
    ID, not the number of IDs. Most suffixes have no match and are dropped before any aggregation.
    """
    realtime_ids = realtime_trips.select("realtime_trip_id")
    (lengths,) = realtime_ids.select(collect_set(length("realtime_trip_id"))).first()
    exploded = trips.withColumn("id_length", explode(lit(lengths).cast("array<int>")))
    suffixes = with_id_suffix(exploded).select("realtime_trip_id", "route_id")
    with shuffle_sizing(trips.sparkSession, trips.count() * len(lengths)):
        return materialize(suffixes.join(realtime_ids, "realtime_trip_id", "left_semi"))
