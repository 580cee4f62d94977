"""The append-only prediction history."""

import json
from collections import Counter
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, substring_index

from railclock.frames import to_ddl, create_local_dataframe, union_all
from railclock.sources.files import read_parquet_stream
from railclock.sources.partitions import PARTITION_COLUMNS, with_partition_columns
from railclock.sources.schemas import STOP_UPDATE_COLUMNS, STOP_UPDATES_SCHEMA
from railclock.sources.tables import RawTables
from railclock.storage.folders import (
    hadoop_path,
    list_input_files,
    list_names,
    read_text,
    write_text,
)
from railclock.storage.journal import AppendOnlyTable
from railclock.storage.versions import VersionStore

SCHEMA = to_ddl(STOP_UPDATE_COLUMNS | PARTITION_COLUMNS)

# An appended file is identified by its two partition directories and its file name.
FILE_NAME_SEGMENTS = 3
COVERED_FILES_SCHEMA = "file string"


@dataclass(frozen=True)
class HistoryListing:
    """A point-in-time listing of the ingested history. Days are ISO-formatted capture dates.

    ``appended`` lists each appended ``file`` and its ``day``, and ``loose`` is the uncompacted
    subset. ``compacted`` maps each day to the compaction ``pass`` that rewrote it and the number
    of appended files it replaces (``merged``).
    """

    rows: DataFrame
    appended: DataFrame
    loose: DataFrame
    compacted: dict[str, dict]

    @cached_property
    def loose_per_day(self) -> dict[str, int]:
        """The number of uncompacted files per day, omitting days with none."""
        return dict(sorted(self.loose.groupBy("day").count().collect()))

    def appends_per_day(self) -> dict[str, int]:
        """Count all files ever appended per day. Only appends change these counts."""
        compacted_counts = Counter(
            {day: entry["merged"] for day, entry in self.compacted.items()}
        )
        return dict(compacted_counts + Counter(self.loose_per_day))


class History:
    """Raw stop updates in a plain Parquet directory, partitioned by capture date and header day.

    The directory is append-only, so it can also be read as a stream. Compacted days are stored in
    a sibling directory, with a table per pass listing the appended files they replace. An optional
    ``archive`` supplies the earlier history and is read in place.
    """

    def __init__(
        self, spark: SparkSession, path: str, archive: RawTables | None = None
    ):
        self.spark = spark
        self.path = path
        self.archive = archive
        self.journal = AppendOnlyTable(spark, path, SCHEMA, list(PARTITION_COLUMNS))
        self.compactions = VersionStore(spark, f"{path}_compacted/passes")
        self.compacted_path = f"{path}_compacted/rows"
        self.covers_path = f"{path}_compacted/covers"

    def read(self) -> DataFrame:
        """Read the full history."""
        return self.read_with_partitions().select(*STOP_UPDATE_COLUMNS)

    def read_with_partitions(self) -> DataFrame:
        """Read the full history with partition columns, which are null if the archive lacks them."""
        return self.with_archive(self.listing().rows)

    def with_archive(self, ingested_df: DataFrame) -> DataFrame:
        """Union the ingested rows with the archive, if one is configured."""
        if self.archive is None:
            return ingested_df
        return ingested_df.unionByName(
            self.archive.stop_updates(), allowMissingColumns=True
        )

    def listing(self) -> HistoryListing:
        """List the directory once. Each row appears exactly once, even during a compaction."""
        df = self.journal.read()
        files_df = list_input_files(df).select(file_name("path").alias("file"))
        appended_df = files_df.withColumn("day", regexp_extract("file", "=([^/]*)", 1))
        _, compacted = self.compactions.current()
        uncompacted_df = appended_df
        if compacted:
            uncompacted_df = appended_df.join(
                self._covered(compacted), "file", "left_anti"
            )
            # Read files appended after their day's compaction by name, to skip the replaced files.
            late_files = [
                row["file"]
                for row in uncompacted_df.filter(
                    col("day").isin([*compacted])
                ).collect()
            ]
            df = union_all(
                [
                    df.filter(
                        ~col("capture_date").isin([*map(date.fromisoformat, compacted)])
                    ),
                    self.read_compacted(
                        {day: entry["pass"] for day, entry in compacted.items()}
                    ),
                    self._read_below(self.path, late_files),
                ]
            )
        return HistoryListing(df, appended_df, uncompacted_df, compacted)

    def publish_compaction(
        self, pass_number: int, listing: HistoryListing, days: list[str]
    ) -> None:
        """Publish a compaction pass, superseding the files in ``listing`` for the given days."""
        covered_df = listing.appended.filter(col("day").isin(days)).select("file")
        covered_df.hint("rebalance").write.parquet(f"{self.covers_path}/{pass_number}")
        append_counts = listing.appends_per_day()
        entries = {
            day: {"pass": pass_number, "merged": append_counts[day]} for day in days
        }
        self.compactions.publish(pass_number, listing.compacted | entries)

    def read_compacted(self, pass_by_day: dict[str, int]) -> DataFrame:
        """Read each day's output from the given compaction pass, whether published or not."""
        folders = [
            compacted_folder(pass_number, day)
            for day, pass_number in pass_by_day.items()
        ]
        return self._read_below(self.compacted_path, folders)

    def read_stream(self, start_state_path: str, **options) -> DataFrame:
        """Read the full history as a stream that delivers each row once.

        The stream reads the days that were compacted when it first started, as recorded at
        ``start_state_path``, plus all appended files they do not cover. Later compactions are
        ignored.
        """
        if read_text(self.spark, start_state_path) is None:
            write_text(
                self.spark, start_state_path, json.dumps(self.compactions.current()[1])
            )
        compacted = json.loads(read_text(self.spark, start_state_path))
        folders = [
            compacted_folder(entry["pass"], day) for day, entry in compacted.items()
        ]
        path = col("_metadata.file_path")
        appended_df = self._stream(self.path, options).withColumn(
            "file", file_name(path)
        )
        folder = substring_index(
            substring_index(path, "/", -FILE_NAME_SEGMENTS - 1), "/", 2
        )
        streams = [
            appended_df.join(self._covered(compacted), "file", "left_anti"),
            self._stream(self.compacted_path, options).filter(
                folder.isin(["", *folders])
            ),
        ]
        if self.archive is not None:
            streams.append(
                self.archive.stream_stop_updates(
                    f"{start_state_path}.archive", **options
                )
            )
        return union_all(stream.select(*STOP_UPDATE_COLUMNS) for stream in streams)

    def append(self, df: DataFrame) -> None:
        """Append snapshots, each of which must be contained in one partition of ``df``.

        Rows flattened from captures meet this requirement. Each snapshot is then written to a
        single file, so it appears atomically even if the write is interrupted.
        """
        self.journal.append(with_partition_columns(df.select(*STOP_UPDATE_COLUMNS)))

    def superseded(self) -> list[str]:
        """List the paths replaced by compaction. Delete them only once streams are past them."""
        current_pass, _ = self.compactions.current()
        listing = self.listing()
        covered_df = listing.appended.join(
            self._covered(listing.compacted), "file", "left_semi"
        )
        replaced_paths = sorted(
            f"{self.path}/{row['file']}" for row in covered_df.collect()
        )
        in_use = {
            compacted_folder(entry["pass"], day)
            for day, entry in listing.compacted.items()
        }
        for pass_folder in (
            f"pass={pass_number}" for pass_number in range(1, current_pass)
        ):
            day_folders = list_names(self.spark, f"{self.compacted_path}/{pass_folder}")
            unused = {
                f"{pass_folder}/{name}" for name in day_folders if "=" in name
            } - in_use
            replaced_paths += [
                f"{self.compacted_path}/{folder}" for folder in sorted(unused)
            ]
        return replaced_paths + self.compactions.folders_before(
            current_pass, in_use=set()
        )

    def _covered(self, compacted: dict[str, dict]) -> DataFrame:
        """Return each appended ``file`` that the compacted days replace.

        A pass's covered-files table is never superseded, because streams started under that pass
        read it on every restart. Legacy warehouse entries have no table and list their files
        inline under ``covers``.
        """
        entries = compacted.values()
        legacy_files = [
            (name,) for entry in entries for name in entry.get("covers", ())
        ]
        covered_df = create_local_dataframe(
            self.spark, legacy_files, COVERED_FILES_SCHEMA
        )
        if passes := {entry["pass"] for entry in entries if "covers" not in entry}:
            paths = (
                f"{self.covers_path}/{pass_number}" for pass_number in sorted(passes)
            )
            return covered_df.union(
                self.spark.read.schema(COVERED_FILES_SCHEMA).parquet(*paths)
            )
        return covered_df

    def _read_below(self, base_path: str, relative_paths: list[str]) -> DataFrame:
        if not relative_paths:
            return create_local_dataframe(self.spark, [], SCHEMA)
        reader = self.spark.read.schema(SCHEMA).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{path}" for path in relative_paths)).drop(
            "pass"
        )

    def _stream(self, path: str, options: dict) -> DataFrame:
        file_system, jvm_path = hadoop_path(self.spark, path)
        file_system.mkdirs(jvm_path)
        return read_parquet_stream(self.spark, path, STOP_UPDATES_SCHEMA, **options)


def compacted_folder(pass_number: int, day: str) -> str:
    """Return the relative output directory for a compaction pass and day."""
    return f"pass={pass_number}/capture_date={day}"


def file_name(path: Column | str) -> Column:
    """Extract the relative path that identifies an appended file."""
    return substring_index(path, "/", -FILE_NAME_SEGMENTS)
