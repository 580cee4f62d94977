"""An append-only table stored as a plain Parquet directory."""

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from railclock.frames import create_local_dataframe
from railclock.storage.folders import list_names


class AppendOnlyTable:
    """An append-only table at ``path``, readable as plain Parquet. Supports one writer at a time.

    If ``schema`` is given, a table that has never been written reads as empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = list(partition_by)

    def exists(self) -> bool:
        """Return whether any data files have been written."""
        return any(
            not name.startswith(("_", "."))
            for name in list_names(self.spark, self.path)
        )

    def read(self) -> DataFrame:
        """Read all rows appended so far."""
        if self.schema is None:
            return self.spark.read.parquet(self.path)
        schema = StructType.fromDDL(self.schema)
        if not self.exists():
            return create_local_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self.path).select(schema.names)

    def append(self, df: DataFrame) -> None:
        """Append rows. Each task writes one file per partition, and each file appears atomically."""
        (
            df.write.option("maxRecordsPerFile", 0)
            # With the default attempt ID, the commit would also publish completed task output
            # left by a killed application, duplicating those rows.
            .option(
                "mapreduce.job.application.attempt.id", secrets.randbits(31)
            ).parquet(self.path, mode="append", partitionBy=self.partition_by)
        )
