"""Load delivered timetable folders into the warehouse."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from railclock.sources.deliveries import get_valid_folders, check_files, parse_table
from railclock.sources.schemas import (
    REGULAR,
    RELEASE,
    SUPPLEMENTED,
    TIMETABLE_COLUMNS,
    resolve_variant,
)
from railclock.storage.scratch import materialize, scratch_scope
from railclock.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


@scratch_scope()
def load_timetable(
    files: DataFrame, warehouse: Warehouse, loaded_at: datetime, variant: str = REGULAR
) -> int:
    """Overwrite a variant's six raw tables with data from the complete, readable folders.

    A ``release`` overwrites the six tables that jobs read: the supplemented tables plus routes
    and stops. All files are validated before writing, and the tables are published atomically,
    so an interrupted load changes nothing. A folder with any invalid file is skipped entirely,
    and the reason is recorded in the ``rejected_files`` report. If no folder is valid, the
    previous timetable is kept. Returns the number of folders loaded.
    """
    load_timestamp = lit(loaded_at.isoformat())
    file_checks = materialize(check_files(files))
    rejected = file_checks.filter("status != 'ok'").withColumn(
        "loaded_at_utc", load_timestamp
    )
    if rejected_count := rejected.count():
        report = warehouse.report("rejected_files")
        report.append(rejected)
        log.warning(
            "%d files make their folders unusable; see %s", rejected_count, report.path
        )

    valid_folders = materialize(get_valid_folders(file_checks))
    accepted = files.join(valid_folders, "folder_id", "left_semi")

    def get_key(table: str) -> tuple[str, str]:
        return (
            resolve_variant(table, SUPPLEMENTED) if variant == RELEASE else variant
        ), table

    def parse(table: str) -> DataFrame:
        return parse_table(accepted, table).withColumn("loaded_at_utc", load_timestamp)

    if folder_count := valid_folders.count():
        warehouse.timetables.replace(
            {get_key(table): parse(table) for table in TIMETABLE_COLUMNS}
        )
    log.info("loaded %d folders as the %s timetable", folder_count, variant)
    return folder_count
