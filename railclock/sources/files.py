"""Readers for raw files delivered by an agency or a feed poller."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    expr,
    lag,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    substring_index,
    timestamp_millis,
    when,
    xxhash64,
)

from railclock.functions import csv_text
from railclock.functions.casts import to_integer
from railclock.sources import schemas
from railclock.storage.folders import hadoop_path
from railclock.storage.scratch import materialize

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
CAPTURE_PATH_PATTERN = r"/(\d+)/(\d+)\.pb$"
TIMETABLE_READ_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.txt"}

LINES_PER_CHUNK = 10_000
CAPTURES_PER_BATCH = 100_000

# By default, a file stream ignores files more than a week older than the latest one it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the ``.txt`` files under ``folder``, treating each folder as a delivery.

    The folder ID is the folder's name if numeric, and a hash of its path otherwise. Files of
    any size are read in parallel. Large files are split at record boundaries into several rows,
    each starting with the file's header.
    """
    files = _group_lines_into_chunks(
        spark.read.text(folder, lineSep="\n", **TIMETABLE_READ_OPTIONS)
    )
    folder_number = to_integer("split_part(file_path, '/', -2)")
    folder_hash = xxhash64(regexp_replace("file_path", "[^/]*$", ""))
    return files.select(
        "file_path",
        coalesce(folder_number, folder_hash).alias("folder_id"),
        substring_index("file_path", "/", -1).alias("file_name"),
        "content",
    )


def read_capture_files(
    spark: SparkSession, folder: str, streaming: bool = False
) -> DataFrame:
    """Read feed messages from ``<folder>/<feed id>/<capture time in epoch milliseconds>.pb``.

    The capture time comes from the file name, not the system clock, so replays are deterministic.
    """
    stream_reader = spark.readStream.options(
        maxFilesPerTrigger=CAPTURES_PER_BATCH, **UNLIMITED_FILE_AGE_OPTIONS
    )
    reader = stream_reader if streaming else spark.read
    files = reader.load(
        folder,
        "binaryFile",
        BINARY_FILE_SCHEMA,
        recursiveFileLookup=True,
        pathGlobFilter="*.pb",
    )
    feed_id = regexp_extract("path", CAPTURE_PATH_PATTERN, 1).cast("bigint")
    capture_millis = regexp_extract("path", CAPTURE_PATH_PATTERN, 2).cast("bigint")
    return files.filter(col("path").rlike(CAPTURE_PATH_PATTERN)).select(
        xxhash64(feed_id, capture_millis).alias("capture_id"),
        feed_id.alias("feed_id"),
        timestamp_millis(capture_millis).alias("ingested_at_utc"),
        "content",
    )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, **options
) -> DataFrame:
    """Stream a Parquet file, or all files under a folder recursively, regardless of file age."""
    file_system, location = hadoop_path(spark, path)
    if file_system.getFileStatus(location).isFile():
        # File streams require a directory or a glob, so convert the file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema).options(
        **UNLIMITED_FILE_AGE_OPTIONS, **options
    )
    return reader.parquet(path, recursiveFileLookup=True)


def read_route_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the dashboard's routes from a CSV file with a single ``route_id`` column."""
    return spark.read.csv(
        path, schemas.ROUTE_SCOPE_SCHEMA, header=True, escape='"', enforceSchema=False
    )


def _group_lines_into_chunks(lines: DataFrame) -> DataFrame:
    """Group the lines of text files into chunks whose ``content`` can be parsed independently."""
    numbered_lines = lines.select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("line"),
        col("value").alias("text"),
    )
    position = struct("file_block_start", expr(f"line div {LINES_PER_CHUNK}")).alias(
        "place"
    )
    segments = numbered_lines.groupBy("file_path", position).agg(
        _concat_lines_in_order("line")
    )
    quote_flags = {
        "opens": csv_text.has_unclosed_quote(col("text")),
        "stays_open": csv_text.has_unclosed_quote(concat(lit('"'), "text")),
    }
    segments = materialize(segments.withColumns(quote_flags))
    segments_with_start = segments.join(
        _find_record_starts(segments.drop("text")), ["file_path", "place"]
    )
    chunks = materialize(
        segments_with_start.groupBy("file_path", "start").agg(
            _concat_lines_in_order("place")
        )
    )
    first_record = nullif(csv_text.extract_header_record(col("text")), lit(""))
    file_header = F.min(
        when(first_record.isNotNull(), struct("start", first_record.alias("text")))
    )
    chunks_with_header = chunks.join(
        chunks.groupBy("file_path").agg(file_header.alias("header")), "file_path"
    )
    header_prefix = when(col("start") != col("header.start"), col("header.text"))
    content = concat_ws("\n", header_prefix, "text").cast("binary")
    return chunks_with_header.select("file_path", content.alias("content"))


def _find_record_starts(segments: DataFrame) -> DataFrame:
    """Find each segment's ``start``: the last segment at or before it that begins outside quotes.

    A segment of lines either resets the quote state to a known value, or preserves or toggles
    the incoming state. Only the toggles since the last reset therefore need to be counted.
    """
    file_window = Window.partitionBy("file_path").orderBy("place")
    reset_count = count_if(col("opens") == col("stays_open")).over(file_window)
    toggle_count = count_if("opens").over(
        Window.partitionBy("file_path", "stretch").orderBy("place")
    )
    start = F.max(when(~col("begins_open"), col("place"))).over(file_window)
    return (
        segments.withColumn("stretch", reset_count)
        .withColumn("ends_open", toggle_count % 2 == 1)
        .withColumn("begins_open", lag("ends_open", default=False).over(file_window))
        .select("file_path", "place", start.alias("start"))
    )


def _concat_lines_in_order(order_column: str) -> Column:
    sorted_lines = sort_array(collect_list(struct(order_column, "text")))["text"]
    return array_join(sorted_lines, "\n").alias("text")
