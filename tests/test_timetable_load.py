"""Tests for validating and loading delivered CSV folders. All file contents are synthetic."""

import csv
import io
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, size

from railclock.diagnostics.timetable import diff_timetables
from railclock.frames import create_local_dataframe
from railclock.functions import csv_text
from railclock.jobs.timetable import load_timetable
from railclock.plans.models import Models
from railclock.queries.loading import timetable_file_check, timetable_load
from railclock.sources.deliveries import check_files, parse_table
from railclock.sources.files import read_delivered_files
from railclock.sources.schemas import (
    DELIVERED_FILES_SCHEMA,
    REGULAR,
    RELEASE,
    TIMETABLE_COLUMNS,
)
from railclock.storage.warehouse import Warehouse
from tests.networks import make_small_network
from tests.support import to_multiset, evaluate, utc

LOADED_AT = utc("2026-11-05")


def parse_with_python(content: bytes, table: str) -> list[tuple]:
    reader = csv.DictReader(io.StringIO(content.decode("utf-8-sig"), newline=""))
    return [
        tuple(record[name] for name in TIMETABLE_COLUMNS[table]) for record in reader
    ]


def validate_with_python(content: bytes | None, table: str) -> tuple:
    if content is None:
        return "missing_file", None
    try:
        header = next(
            csv.reader(io.StringIO(content.decode("utf-8-sig"), newline="")), []
        )
    except UnicodeDecodeError:
        return "bad_encoding", None
    missing_columns = ",".join(
        name for name in TIMETABLE_COLUMNS[table] if name not in header
    )
    return ("missing_columns", missing_columns) if missing_columns else ("ok", None)


def create_exception_files_df(spark, contents: list[bytes]):
    files = [
        (str(n), n, "calendar_dates.txt", content) for n, content in enumerate(contents)
    ]
    return create_local_dataframe(spark, files, DELIVERED_FILES_SCHEMA)


def test_sample_validation_and_load_match_python_reference(spark, sample):
    files = pq.read_table(f"{sample}/timetable_files.parquet").to_pylist()
    content_by_file = {
        (file["folder_id"], file["file_name"]): file["content"] for file in files
    }
    expected_statuses, expected_rows = [], []
    for folder in {folder for folder, _ in content_by_file}:
        contents = {
            table: content_by_file.get((folder, f"{table}.txt"))
            for table in TIMETABLE_COLUMNS
        }
        statuses = [
            (folder, f"{t}.txt", *validate_with_python(contents[t], t))
            for t in contents
        ]
        expected_statuses += statuses
        if all(status == "ok" for _, _, status, _ in statuses):
            loaded_at = LOADED_AT.isoformat()
            expected_rows += [
                (folder, t, loaded_at, r)
                for t in contents
                for r in parse_with_python(contents[t], t)
            ]
    assert {status for _, _, status, _ in expected_statuses} > {"ok"}
    assert to_multiset(timetable_file_check(spark, sample)) == to_multiset(
        expected_statuses
    )
    assert to_multiset(timetable_load(spark, sample)) == to_multiset(expected_rows)


def test_parsing_random_text_matches_python_csv(spark):
    rng = random.Random(3)
    headers = [
        "service_id,date,exception_type\n",
        '\ufeff"exception_type",extra,"da""te","a\nb",date,service_id\r\n',
        "date,service_id,date,exception_type,\n",
    ]
    tokens = [
        ",",
        ",",
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        "\\",
        " ",
        "a",
        "é",
        "𝄞",
        "\u2028",
        "\ufeff",
    ]
    contents = [
        (
            rng.choice(headers) + "".join(rng.choices(tokens, k=rng.randrange(40)))
        ).encode()
        for _ in range(1500)
    ]
    expected = [
        (folder, *record)
        for folder, content in enumerate(contents)
        for record in parse_with_python(content, "calendar_dates")
    ]
    assert to_multiset(
        parse_table(create_exception_files_df(spark, contents), "calendar_dates")
    ) == to_multiset(expected)


def test_large_file_is_split_only_at_record_boundaries(spark):
    body = "".join(
        f'"line {n}\nbreak, ""quoted""",5" nail,{n}\r\n\r\n' for n in range(35_000)
    )
    text = f'service_id,date,exception_type\n"{"long " * 20_000}"\n{body}'
    block_count = size(csv_text.split_body_into_blocks(col("text")))
    assert evaluate(spark, block_count, "text string", [text]) == [4]
    parsed_df = parse_table(
        create_exception_files_df(spark, [text.encode()]), "calendar_dates"
    )
    assert to_multiset(parsed_df.drop("folder_id")) == to_multiset(
        parse_with_python(text.encode(), "calendar_dates")
    )


def test_csv_files_are_split_across_tasks_even_with_multiline_values(spark, tmp_path):
    header = '\ufeff"date",service_id,exception_type\r\n'
    body = "".join(f'"a, ""b"" {n}",5" nail,\r\n\r\nshort {n}\n' for n in range(9_000))
    multiline_body = "".join(
        f'"x\r\n\n""y"" {n}",5" nail,"\n"\nshort\n' for n in range(12_000)
    )
    blank_lines = '"' + "\n" * 25_000 + '",after\n'
    texts = (
        header + body + header,
        header + multiline_body + blank_lines + multiline_body,
        header,
    )
    contents = [text.encode() for text in texts]
    contents.append(contents[0] + b"\xff")
    for folder, content in enumerate(contents):
        (tmp_path / "with space" / str(folder)).mkdir(parents=True)
        (tmp_path / "with space" / str(folder) / "calendar_dates.txt").write_bytes(
            content
        )

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "250k")
    files_df = read_delivered_files(session, str(tmp_path))
    split_counts = dict(files_df.groupBy("folder_id").count().collect())
    assert (
        split_counts[2] == 1
        and min(split_counts[0], split_counts[1], split_counts[3]) >= 3
    )
    statuses_df = (
        check_files(files_df)
        .filter("status != 'missing_file'")
        .select("folder_id", "status")
    )
    assert to_multiset(statuses_df) == to_multiset(
        enumerate(["ok", "ok", "ok", "bad_encoding"])
    )
    assert to_multiset(
        parse_table(files_df.filter("folder_id < 3"), "calendar_dates")
    ) == to_multiset(
        (folder, *record)
        for folder, content in enumerate(contents[:3])
        for record in parse_with_python(content, "calendar_dates")
    )


def test_check_files_reports_status_for_each_failure_type(spark):
    expected = {
        b"service_id,date,exception_type": ("ok", None),
        b"\r\n\nservice_id,date,exception_type\n": ("ok", None),
        b"": ("missing_columns", "service_id,date,exception_type"),
        b"Service_id,date, exception_type\n": (
            "missing_columns",
            "service_id,exception_type",
        ),
        b"date\n\xff": ("bad_encoding", None),
    }
    statuses_df = check_files(create_exception_files_df(spark, list(expected)))
    assert to_multiset(statuses_df.filter("status != 'missing_file'")) == to_multiset(
        (folder, "calendar_dates.txt", *result)
        for folder, result in enumerate(expected.values())
    )
    assert statuses_df.count() == 6 * len(expected)


def test_load_replaces_tables_unless_all_folders_are_rejected(spark, tmp_path):
    network = make_small_network()
    warehouse = Warehouse(spark, tmp_path)

    def load(files: list) -> int:
        return load_timetable(
            create_local_dataframe(spark, files, DELIVERED_FILES_SCHEMA),
            warehouse,
            LOADED_AT,
        )

    def read_stored_routes():
        store = warehouse.timetables
        return to_multiset(
            store.read(store.loads(), REGULAR, "routes").select("folder_id", "route_id")
        )

    assert load(network.delivery(1)) == 1
    assert load(network.delivery(2) + network.delivery(3, stops=None)) == 1
    assert read_stored_routes() == to_multiset([(2, "A"), (2, "B")])
    assert load(network.delivery(4, trips=b"trip_id\n")) == 0
    assert read_stored_routes() == to_multiset([(2, "A"), (2, "B")])
    rejected_df = (
        warehouse.report("rejected_files")
        .read()
        .select("folder_id", "file_name", "status")
    )
    assert to_multiset(rejected_df) == to_multiset(
        [(3, "stops.txt", "missing_file"), (4, "trips.txt", "missing_columns")]
    )


def test_load_publishes_all_six_tables_atomically(spark, tmp_path, monkeypatch):
    warehouse = Warehouse(spark, tmp_path)
    old_network = make_small_network()
    new_network = make_small_network()
    new_network.timetable["routes"] = [old_network.timetable["routes"][0]] * 3
    new_network.timetable["calendar_dates"] = []

    def load(network, load_date: str) -> None:
        files_df = create_local_dataframe(
            spark, network.delivery(1), DELIVERED_FILES_SCHEMA
        )
        load_timetable(files_df, warehouse, utc(load_date), RELEASE)

    def get_load_dates(models: Models) -> set[str]:
        tables = map(models.raw, TIMETABLE_COLUMNS)
        return {row.loaded_at_utc[:10] for table in tables for row in table.collect()}

    load(old_network, "2026-11-01")
    pinned_models = Models(warehouse)
    (tmp_path / "timetable/00000002").mkdir()
    (tmp_path / "timetable/00000002/supplemented_stop_times").write_text(
        "a file is in the way"
    )
    with pytest.raises(Exception, match="supplemented_stop_times"):
        load(new_network, "2026-11-02")
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(warehouse.timetables.versions, "publish", lambda *_: 1 / 0)
        load(new_network, "2026-11-03")
    assert get_load_dates(Models(warehouse)) == {"2026-11-01"}

    load(new_network, "2026-11-04")
    assert (get_load_dates(pinned_models), get_load_dates(Models(warehouse))) == (
        {"2026-11-01"},
        {"2026-11-04"},
    )
    changes_df = diff_timetables(pinned_models.tables, warehouse).filter(
        "rows_added + rows_removed > 0"
    )
    assert to_multiset(changes_df) == to_multiset(
        [("routes", 2, 3, 2, 1), ("calendar_dates", 1, 0, 0, 1)]
    )
    assert len(warehouse.superseded()) == 3
