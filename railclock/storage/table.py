"""A versioned Parquet table that can be replaced while it is being read.

Each write adds a :class:`VersionStore` version, whose manifest maps each partition to the
version that stores it::

    00000001/  _published.json  part=497001/  part=497002/
    00000002/  _published.json                part=497002/  part=497003/

Data files are never overwritten or deleted.
"""

from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from railclock.frames import create_local_dataframe
from railclock.storage.folders import list_names
from railclock.storage.versions import VersionStore

PARTITION = "part"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# State that a writer publishes with a version for use in its next run, such as a batch ID.
Progress = int | str | dict | None


class TableFragment(NamedTuple):
    """One version's data in a partition ``folder``, or in the version root if ``folder`` is ""."""

    version: int
    folder: str

    @property
    def partition(self) -> int | None:
        """The partition value, or ``None`` for the null partition or an unpartitioned table."""
        value = self.folder.removeprefix(f"{PARTITION}=")
        return None if value in ("", NULL_PARTITION) else int(value)


class Version(NamedTuple):
    """A snapshot of the table after a write."""

    number: int
    progress: Progress
    schema: StructType
    pieces: list[TableFragment]


class Table:
    """A table at ``path``, optionally partitioned by an integer expression over its columns.

    If ``schema`` is given, a table that has never been written reads as empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition_by: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self.versions = VersionStore(spark, path)

    def current(self) -> Version | None:
        """Return the latest published version, if any."""
        return _parse_version(*self.versions.current())

    def version(self, number: int) -> Version | None:
        """Return the given published version, or ``None`` if it is unavailable."""
        return _parse_version(number, self.versions.fields(number))

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self.current() is not None

    def progress(self) -> Progress:
        """Return the ``progress`` published with the latest version."""
        version = self.current()
        return version.progress if version else None

    def read(
        self, predicate: Callable[[TableFragment], bool] | None = None
    ) -> DataFrame:
        """Read the current version, optionally limited to fragments matching ``predicate``."""
        if version := self.current():
            return self.read_pieces(
                list(filter(predicate, version.pieces)), version.schema
            )
        if self.schema is None:
            raise FileNotFoundError(f"no rows have been published at {self.path}")
        return create_local_dataframe(self.spark, [], self.schema)

    def read_last_write(self) -> DataFrame:
        """Read only the rows written by the latest published version."""
        version = self.current()
        return self.read(lambda fragment: fragment.version == version.number)

    def read_partitions(self, partitions: Collection[int | None] | None) -> DataFrame:
        """Read the given partitions, or all of them if ``partitions`` is ``None``."""
        return self.read(
            lambda fragment: partitions is None or fragment.partition in partitions
        )

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the stored partitions that the rows of ``df`` map to."""
        return self.read_partitions(self.partitions_of(df) if self.exists() else None)

    def read_pieces(
        self, fragments: Collection[TableFragment], schema: StructType
    ) -> DataFrame:
        """Read fragments from any version, whether published or not."""
        if not fragments:
            return create_local_dataframe(self.spark, [], schema)
        paths = (
            f"{self.folder(fragment.version)}/{fragment.folder}"
            for fragment in fragments
        )
        return self.spark.read.schema(schema).parquet(*paths)

    def partitions_of(self, df: DataFrame) -> set[int | None]:
        """Return the distinct partition values of ``df``."""
        return {
            partition
            for (partition,) in df.select(self.partition_by).distinct().collect()
        }

    def changed_since(self, number: int) -> set[int | None] | None:
        """Return the partitions written or emptied since a version, or ``None`` if unknown."""
        if (previous := self.version(number)) is None:
            return None
        return {
            fragment.partition
            for fragment in set(previous.pieces) ^ set(self.current().pieces)
        }

    def replace(self, df: DataFrame, progress: Progress = None) -> DataFrame:
        """Replace the entire table with ``df`` and return the written rows."""
        return self.publish(self.prepare(df, progress))

    def replace_partitions(
        self,
        df: DataFrame,
        progress: Progress = None,
        also: Collection[int | None] = (),
    ) -> DataFrame:
        """Replace the partitions present in ``df`` and return the written rows.

        Partitions in ``also`` are replaced even if ``df`` has no rows for them.
        """
        return self.publish(self.over_current(self.prepare(df, progress), also))

    def prepare(self, df: DataFrame, progress: Progress = None) -> Version:
        """Stage ``df`` as a new version that readers do not see until it is published."""
        number = self.versions.begin()
        path = self.folder(number)
        if self.partition_by is None:
            df.write.parquet(path)
            folders = [""]
        else:
            # Rebalancing coalesces small partitions and splits large ones across tasks.
            partitioned_df = df.withColumn(PARTITION, self.partition_by).hint(
                "rebalance", PARTITION
            )
            partitioned_df.write.parquet(path, partitionBy=PARTITION)
            folders = [name for name in list_names(self.spark, path) if "=" in name]
        return Version(
            number,
            progress,
            df.schema,
            [TableFragment(number, name) for name in folders],
        )

    def publish(self, version: Version) -> DataFrame:
        """Make a staged version current and return the rows written for it."""
        number, progress, schema, fragments = version
        manifest = {
            "progress": progress,
            "schema": schema.jsonValue(),
            "pieces": fragments,
        }
        self.versions.publish(number, manifest)
        return self.read_pieces(
            [fragment for fragment in fragments if fragment.version == number], schema
        )

    def over_current(
        self, staged: Version, also: Collection[int | None] = ()
    ) -> Version:
        """Combine a staged version with the current partitions that it does not replace."""
        current = self.current()
        replaced = {*also, *(fragment.partition for fragment in staged.pieces)}
        retained = (
            [
                fragment
                for fragment in current.pieces
                if fragment.partition not in replaced
            ]
            if current
            else []
        )
        return staged._replace(pieces=staged.pieces + retained)

    def superseded(self) -> list[str]:
        """List older version directories that hold no current rows, for use by a retention job."""
        version = self.current()
        if version is None:
            return []
        in_use = {fragment.version for fragment in version.pieces}
        return self.versions.folders_before(version.number, in_use)

    def folder(self, number: int) -> str:
        """Return the directory of the given version."""
        return self.versions.folder(number)


def _parse_version(number: int, manifest: dict | None) -> Version | None:
    if not manifest:
        return None
    fragments = [TableFragment(*entry) for entry in manifest["pieces"]]
    return Version(
        number, manifest["progress"], StructType.fromJson(manifest["schema"]), fragments
    )
