"""Timetable storage with atomic updates across tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from railclock.concurrency import map_concurrently
from railclock.frames import create_local_dataframe
from railclock.sources.schemas import timetable_schema
from railclock.storage.versions import VersionStore

# Maps each loaded variant and table to the number of the load that contains it.
Loads = Mapping[str, Mapping[str, int]]


class TimetableStore:
    """Raw timetable tables at ``path``. A single manifest publishes all tables in a load."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.versions = VersionStore(spark, path)

    def loads(self) -> Loads:
        """Return the current manifest. Reusing it pins reads to this snapshot across later loads."""
        return self.versions.current()[1]

    def read(self, loads: Loads, variant: str, table: str) -> DataFrame:
        """Read a table with its ``folder_id``, or return an empty DataFrame if it is not loaded."""
        schema = f"folder_id bigint, {timetable_schema(table)}"
        if (load_number := loads.get(variant, {}).get(table)) is None:
            return create_local_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            self._folder(load_number, variant, table)
        )

    def replace(self, tables: Mapping[tuple[str, str], DataFrame]) -> None:
        """Write tables keyed by variant and name, then publish them all atomically."""
        loads = dict(self.loads())
        load_number = self.versions.begin()
        map_concurrently(
            self.spark, lambda key: self.write(load_number, *key, tables[key]), tables
        )
        for variant, table in tables:
            loads[variant] = {**loads.get(variant, {}), table: load_number}
        self.versions.publish(load_number, loads)

    def write(self, load_number: int, variant: str, table: str, df: DataFrame) -> None:
        """Write one table of an unpublished load."""
        df.write.parquet(self._folder(load_number, variant, table))

    def superseded(self) -> list[str]:
        """List the directories of failed and replaced loads."""
        current_load, loads = self.versions.current()
        in_use = {load for tables in loads.values() for load in tables.values()}
        return self.versions.folders_before(current_load, in_use)

    def _folder(self, load_number: int, variant: str, table: str) -> str:
        return f"{self.versions.folder(load_number)}/{variant}_{table}"
