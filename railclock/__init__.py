"""Predicted transit delay from GTFS timetables and GTFS-Realtime feeds, on Apache Spark."""

__version__ = "0.1.0"
