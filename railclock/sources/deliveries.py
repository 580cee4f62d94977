"""Validation and parsing of delivered timetable folders, given as one row per file or chunk."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    bool_and,
    col,
    explode,
    get,
    is_valid_utf8,
    isnull,
    lit,
    map_from_arrays,
    reverse,
    size,
    when,
)

from railclock.functions import csv_text
from railclock.sources.schemas import TIMETABLE_COLUMNS

REQUIRED_COLUMNS = {
    f"{table}.txt": columns for table, columns in TIMETABLE_COLUMNS.items()
}


def check_files(files: DataFrame) -> DataFrame:
    """Validate delivered files, returning one row per folder and required file.

    ``status`` is ``missing_file``, ``bad_encoding``, ``missing_columns`` or ``ok``.
    When required columns are missing, the ``missing_columns`` column lists them.
    """
    is_readable = is_valid_utf8(_content_as_string())
    required_columns = map_from_arrays(
        lit(list(REQUIRED_COLUMNS)),
        lit([list(names) for names in REQUIRED_COLUMNS.values()]),
    )[col("file_name")]
    missing_columns = array_join(
        array_except(
            required_columns, csv_text.parse_header_names(_content_as_string())
        ),
        ",",
    )
    # List the required files for every folder with any file, so missing files still get a row.
    expected_files = files.select(
        "folder_id", explode(lit(list(REQUIRED_COLUMNS))).alias("file_name")
    )
    actual_files = files.filter(col("file_name").isin(*REQUIRED_COLUMNS)).select(
        "folder_id",
        "file_name",
        is_readable.alias("readable"),
        when(is_readable, missing_columns).alias("absent"),
    )
    file_checks = (
        expected_files.unionByName(actual_files, allowMissingColumns=True)
        .groupBy("folder_id", "file_name")
        .agg(bool_and("readable").alias("readable"), F.max("absent").alias("absent"))
    )
    has_missing_columns = col("readable") & (col("absent") != "")
    status = (
        when(isnull("readable"), "missing_file")
        .when(~col("readable"), "bad_encoding")
        .when(has_missing_columns, "missing_columns")
        .otherwise("ok")
    )
    return file_checks.select(
        "folder_id",
        "file_name",
        status.alias("status"),
        when(has_missing_columns, col("absent")).alias("missing_columns"),
    )


def get_valid_folders(file_checks: DataFrame) -> DataFrame:
    """Return the ``folder_id`` of each folder whose six files all passed :func:`check_files`."""
    folders = file_checks.groupBy("folder_id").agg(
        bool_and(col("status") == "ok").alias("ok")
    )
    return folders.filter("ok").select("folder_id")


def parse_table(files: DataFrame, table: str) -> DataFrame:
    """Parse one timetable table from validated files, keeping each record's ``folder_id``.

    Columns are resolved from each file's header, using the last occurrence of a duplicate name.
    Values are not trimmed, empty fields stay ``''``, and missing trailing fields are null.
    Files are split into blocks and rebalanced first, so a large file is parsed in parallel.
    """
    columns = TIMETABLE_COLUMNS[table]
    reversed_header = reverse("header")
    positions_from_end = array(
        *(array_position(reversed_header, name) for name in columns)
    )
    blocks = (
        files.filter(col("file_name") == f"{table}.txt")
        .select(
            "folder_id",
            "content",
            csv_text.parse_header_names(_content_as_string()).alias("header"),
        )
        .select(
            "folder_id",
            "header",
            explode(csv_text.split_body_into_blocks(_content_as_string())).alias(
                "block"
            ),
        )
        .select(
            "folder_id",
            "block",
            size("header").alias("width"),
            positions_from_end.alias("from_end"),
        )
        .hint("rebalance")
    )
    records = blocks.withColumn("record", explode(csv_text.split_records(col("block"))))
    fields = records.withColumn("fields", csv_text.split_fields(col("record")))
    selected_fields = fields.select(
        "folder_id",
        *(
            get("fields", (col("width") - get("from_end", index)).cast("int")).alias(
                name
            )
            for index, name in enumerate(columns)
        ),
    )
    return selected_fields.withColumns(
        {name: csv_text.unquote(col(name)) for name in columns}
    )


def _content_as_string() -> Column:
    return col("content").cast("string")
