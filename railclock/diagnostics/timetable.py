"""Data quality diagnostics for the timetable and its raw source data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    when,
)

from railclock.frames import union_all
from railclock.functions.casts import iso_to_instant
from railclock.functions.times import parse_service_seconds
from railclock.operators.delays import with_previous_call
from railclock.operators.services import get_service_dates, resolve_service_days
from railclock.operators.staging import TEXT_CASTS
from railclock.sources.schemas import SUPPLEMENTED, TIMETABLE_COLUMNS, resolve_variant
from railclock.sources.tables import RawTables


def audit_service_calendar(
    realtime: DataFrame, calendar: DataFrame, calendar_dates: DataFrame
) -> DataFrame:
    """Report why each service is active or inactive on each service date in the realtime data."""
    service_days = resolve_service_days(
        get_service_dates(realtime), calendar, calendar_dates
    )
    calendar_services = (
        calendar.select("service_id").distinct().withColumn("listed", lit(True))
    )
    return (
        service_days.dropna(subset="service_id")
        .join(calendar_services, "service_id", "left")
        .select(
            "service_date",
            "service_id",
            "weekly",
            "added",
            "removed",
            isnull("listed").alias("exception_only"),
            "active",
        )
    )


def summarize_timetable_loads(
    tables: RawTables, variant: str = SUPPLEMENTED
) -> DataFrame:
    """Count the rows in use per timetable table, source variant and load time.

    Different load times across the tables of one variant suggest a partial load.
    """
    load_metadata = union_all(
        tables.timetable(table, variant).select(
            lit(table).alias("table_name"),
            lit(resolve_variant(table, variant)).alias("schedule_source"),
            "loaded_at_utc",
        )
        for table in TIMETABLE_COLUMNS
    )
    return (
        load_metadata.groupBy(load_metadata.columns)
        .count()
        .withColumn("loaded_at_utc", iso_to_instant("loaded_at_utc"))
        .groupBy(load_metadata.columns)
        .agg(F.sum("count").alias("row_count"))
    )


def find_duplicate_stop_names(stops: DataFrame) -> DataFrame:
    """Find names shared by multiple stop IDs, which a chart grouped by name would merge."""
    stops_by_name = stops.dropna(subset="stop_name").groupBy("stop_name")
    return stops_by_name.agg(count_distinct("stop_id").alias("stop_count")).filter(
        "stop_count > 1"
    )


def find_invalid_stop_times(stop_times: DataFrame) -> DataFrame:
    """Find invalid staged stop times, which produce null or incorrect delays.

    ``fault`` is the first failed check: ``unreadable``, ``leaves_before_arriving``, or
    ``goes_backward`` (arrival precedes the departure at the trip's previous stop sequence).
    """
    calls = stop_times.withColumns(
        {
            "arrives": parse_service_seconds("arrival_time"),
            "leaves": parse_service_seconds("departure_time"),
        }
    )
    join_key = ["trip_id", "stop_sequence"]
    departures = (
        calls.dropna(subset=join_key)
        .groupBy(join_key)
        .agg(F.expr("max(leaves) AS gone"))
    )
    previous_departures = with_previous_call(departures, "gone")
    fault = F.expr("""
        CASE
            WHEN arrives IS NULL OR leaves IS NULL THEN 'unreadable'
            WHEN leaves < arrives THEN 'leaves_before_arriving'
            WHEN arrives < previous THEN 'goes_backward'
        END
    """)
    return (
        calls.join(previous_departures, join_key, "left")
        .select(
            *join_key, "stop_id", "arrival_time", "departure_time", fault.alias("fault")
        )
        .dropna(subset="fault")
    )


def diff_timetable_variants(
    regular_trips: DataFrame,
    regular_stop_times: DataFrame,
    supplemented_trips: DataFrame,
    supplemented_stop_times: DataFrame,
) -> DataFrame:
    """Classify each trip as added, removed, changed or unchanged in the supplemented timetable.

    Trips are compared by their distinct (stop, arrival time in seconds) pairs.
    """
    call_columns = (
        "trip_id",
        "stop_id",
        parse_service_seconds("arrival_time").alias("arrival_seconds"),
    )
    call_counts = (
        _flag_variant_presence(
            regular_stop_times.select(*call_columns),
            supplemented_stop_times.select(*call_columns),
        )
        .groupBy("trip_id")
        .agg(
            count_if("regular").alias("regular_calls"),
            count_if("supplemented").alias("supplemented_calls"),
            F.expr("count_if(regular != supplemented)").alias("differing_calls"),
        )
    )
    trips = _flag_variant_presence(
        regular_trips.select("trip_id"), supplemented_trips.select("trip_id")
    )
    status = (
        when(~col("supplemented"), "only_regular")
        .when(~col("regular"), "only_supplemented")
        .when(col("differing_calls") > 0, "changed")
        .otherwise("same")
    )
    comparison = trips.dropna().join(call_counts, "trip_id", "left").fillna(0)
    return comparison.select(
        "trip_id", status.alias("status"), *call_counts.columns[1:]
    )


def find_cast_failures(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find non-empty raw values that staging casts to null, with their ``row_count``.

    Values are aggregated first, so each distinct value is cast only once.
    """
    raw_values = union_all(
        raw_df.unpivot(
            [], list(TEXT_CASTS[table]), "column_name", "raw_value"
        ).withColumn("model", lit(f"stage_{table}"))
        for table, raw_df in raw_tables.items()
    )
    columns_by_cast: dict = {}
    for table in raw_tables:
        for column, cast in TEXT_CASTS[table].items():
            columns_by_cast.setdefault(cast, []).append(f"stage_{table}.{column}")
    qualified_name = concat_ws(".", "model", "column_name")
    failure_flags = (
        when(qualified_name.isin(columns), isnull(cast("raw_value")))
        for cast, columns in columns_by_cast.items()
    )
    return (
        raw_values.filter("raw_value != ''")
        .groupBy("model", "column_name", "raw_value")
        .agg(when(coalesce(*failure_flags), count("*")).alias("row_count"))
        .dropna(subset="row_count")
    )


def _flag_variant_presence(regular: DataFrame, supplemented: DataFrame) -> DataFrame:
    """Return the distinct rows across both variants, with a presence flag for each variant."""
    tagged = regular.withColumn("is_regular", lit(True)).unionByName(
        supplemented.withColumn("is_regular", lit(False))
    )
    return tagged.groupBy(*regular.columns).agg(
        bool_or("is_regular").alias("regular"),
        bool_or(~col("is_regular")).alias("supplemented"),
    )


def diff_timetables(before: RawTables, after: RawTables) -> DataFrame:
    """Compare two timetables, returning total, added and removed row counts per table.

    Rows are compared on their GTFS fields with null-safe equality. Duplicates match one-to-one.
    """
    return union_all(_diff_table(name, before, after) for name in TIMETABLE_COLUMNS)


def _diff_table(table: str, before: RawTables, after: RawTables) -> DataFrame:
    fields = TIMETABLE_COLUMNS[table]
    old_df = before.timetable(table).selectExpr(*fields, "1 AS old", "0 AS new")
    new_df = after.timetable(table).selectExpr(*fields, "0 AS old", "1 AS new")
    row_counts = (
        old_df.unionByName(new_df)
        .groupBy(*fields)
        .sum("old", "new")
        .toDF(*fields, "old", "new")
    )
    metrics = {
        "rows_before": "old",
        "rows_after": "new",
        "rows_added": "greatest(new - old, 0)",
        "rows_removed": "greatest(old - new, 0)",
    }
    totals = (f"coalesce(sum({expr}), 0) AS {name}" for name, expr in metrics.items())
    return row_counts.selectExpr(f"'{table}' AS table_name", *totals)
