"""Dimension tables for the delay fact, and the dashboard's route scope.

Rows with null or duplicate ids are retained so that data quality checks can report them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when


def dim_routes(routes: DataFrame) -> DataFrame:
    """Build the route dimension from staged routes."""
    return routes.drop("loaded_at_utc")


def dim_stops(stops: DataFrame) -> DataFrame:
    """Build the stop dimension from staged stops."""
    return stops.drop("loaded_at_utc")


def dim_trips(trips: DataFrame) -> DataFrame:
    """Build the trip dimension from staged trips."""
    return trips.select(
        "trip_id", "trip_headsign", "route_id", "service_id", "shape_id", "direction_id"
    )


def faulty_ids(dimension: DataFrame, id_column: str) -> DataFrame:
    """Return each null or duplicate ``id`` in a dimension, with its ``row_count``."""
    counts = dimension.groupBy(col(id_column).alias("id")).agg(
        count("*").alias("row_count")
    )
    return counts.filter("id IS NULL OR row_count > 1")


def validated_route_scope(scope: DataFrame, routes: DataFrame) -> DataFrame:
    """Label each route scope entry as ``missing``, ``unknown``, ``repeated`` or ``ok``."""
    route_counts = scope.groupBy("route_id").agg(count("*").alias("copies"))
    known_routes = routes.select("route_id").distinct().withColumn("known", lit(True))
    status = (
        when(isnull("route_id"), "missing")
        .when(isnull("known"), "unknown")
        .when(col("copies") > 1, "repeated")
        .otherwise("ok")
    )
    entries = scope.join(route_counts, "route_id", "left").join(
        known_routes, "route_id", "left"
    )
    return entries.select("route_id", status.alias("status"))


def filter_to_route_scope(df: DataFrame, scope: DataFrame) -> DataFrame:
    """Filter to in-scope routes. Duplicate scope entries do not duplicate rows."""
    return df.join(scope.select("route_id"), "route_id", "left_semi").select(df.columns)


def get_route_names(routes: DataFrame, scope: DataFrame) -> DataFrame:
    """Return the long names of the in-scope routes."""
    return filter_to_route_scope(routes, scope).select("route_id", "route_long_name")


def with_station(df: DataFrame, stops: DataFrame) -> DataFrame:
    """Add ``station_id``: the stop's parent station, falling back to the stop itself.

    If a stop has multiple parents, the minimum is used to avoid join fan-out.
    """
    parent_stations = (
        stops.filter(col("parent_station") != "")
        .groupBy("stop_id")
        .agg(F.min("parent_station").alias("station_id"))
    )
    joined = df.join(parent_stations, "stop_id", "left")
    return joined.withColumn("station_id", coalesce("station_id", "stop_id"))


def with_direction(df: DataFrame, trips: DataFrame) -> DataFrame:
    """Add the ``direction_id`` for each ``static_trip_id``, using the minimum if it has several."""
    directions = trips.groupBy(col("trip_id").alias("static_trip_id")).agg(
        F.min("direction_id").alias("direction_id")
    )
    return df.join(directions, "static_trip_id", "left")
