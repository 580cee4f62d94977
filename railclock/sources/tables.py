"""The raw tables that every model is built from."""

from abc import ABC, abstractmethod
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from railclock.sources import schemas
from railclock.sources.files import read_parquet_stream
from railclock.storage.folders import fingerprint_paths


class SourceFingerprints(NamedTuple):
    """Fingerprints for detecting possible source data changes. Ingestion does not affect them."""

    archive: str
    timetable: str
    route_list: str


class RawTables(ABC):
    """Interface to the prediction history, both timetable variants, route list and pending inputs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)

    def pinned(self) -> Self:
        """Return these tables pinned to the current timetable version, ignoring later loads."""
        return self

    @abstractmethod
    def stamps(self) -> SourceFingerprints:
        """Return the fingerprints a build uses to detect replaced inputs."""

    def history_stamp(self) -> str:
        """Return a fingerprint for detecting possible history changes, including ingestion."""
        return self.stamps().archive

    @abstractmethod
    def stop_updates(self) -> DataFrame:
        """Return the raw prediction history."""

    @abstractmethod
    def stream_stop_updates(self, start_marker_path: str, **options) -> DataFrame:
        """Stream the full history, optionally recording its initial state at ``start_marker_path``.

        ``options`` are passed to Spark's file source, for example to limit the batch size.
        """

    @abstractmethod
    def timetable(self, table: str, variant: str = schemas.SUPPLEMENTED) -> DataFrame:
        """Return one raw timetable table for the given variant. Variants are never merged."""

    @abstractmethod
    def route_scope(self) -> DataFrame:
        """Return the routes shown on the dashboard."""

    @abstractmethod
    def captures(self) -> DataFrame:
        """Return landed feed snapshots pending ingestion, one protobuf message per row."""

    @abstractmethod
    def delivered_files(self) -> DataFrame:
        """Return delivered timetable files waiting to be loaded, one file per row."""

    @abstractmethod
    def release_files(self) -> DataFrame:
        """Return the files of the next release, whose folders together form one timetable."""


class SourceFolder(RawTables):
    """A read-only folder that holds each raw table as ``<name>.parquet``."""

    def stamps(self) -> SourceFingerprints:
        timetable_tables = [f"gtfs_{table}" for table in schemas.TIMETABLE_COLUMNS]
        table_groups = ["rt_stop_updates"], timetable_tables, ["route_scope"]
        return SourceFingerprints(
            *(
                fingerprint_paths(self.spark, map(self._path, names))
                for names in table_groups
            )
        )

    def stop_updates(self) -> DataFrame:
        return self._read("rt_stop_updates", schemas.STOP_UPDATES_SCHEMA)

    def stream_stop_updates(self, start_marker_path: str, **options) -> DataFrame:
        path = self._path("rt_stop_updates")
        return read_parquet_stream(
            self.spark, path, schemas.STOP_UPDATES_SCHEMA, **options
        )

    def timetable(self, table: str, variant: str = schemas.SUPPLEMENTED) -> DataFrame:
        schema = schemas.timetable_schema(table)
        if table not in schemas.VARIANT_TABLES:
            return self._read(f"gtfs_{table}", schema)
        all_variants = self._read(f"gtfs_{table}", f"{schema}, schedule_source string")
        return all_variants.filter(col("schedule_source") == variant).drop(
            "schedule_source"
        )

    def route_scope(self) -> DataFrame:
        return self._read("route_scope", schemas.ROUTE_SCOPE_SCHEMA)

    def captures(self) -> DataFrame:
        return self._read("rt_snapshots", schemas.CAPTURES_SCHEMA)

    def delivered_files(self) -> DataFrame:
        return self._read("timetable_files", schemas.DELIVERED_FILES_SCHEMA)

    def release_files(self) -> DataFrame:
        return self._read("timetable_release", schemas.DELIVERED_FILES_SCHEMA)

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"
