"""End-to-end tests for the command-line interface."""

import re

import pytest

from railclock.cli import main
from railclock.storage.warehouse import Warehouse
from tests.networks import write_captures, make_small_network, update
from tests.support import to_multiset


def save(path, content: bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def test_catch_up_ingests_each_file_once_and_requires_fresh_capture(
    spark, silent, tmp_path
):
    landing_dir = tmp_path / "landing"
    warehouse_dir = tmp_path / "warehouse"
    command = [
        "catch-up",
        str(landing_dir),
        "--warehouse",
        str(warehouse_dir),
        "--source",
        silent,
    ]
    command += ["--as-of", "2026-11-02T13:00"]
    write_captures(landing_dir, [update(-300, 1)])
    assert main(command, spark) == 1
    write_captures(landing_dir, [update(-5, 2)])
    assert main(command, spark) == 0
    warehouse = Warehouse(spark, warehouse_dir)
    assert to_multiset(
        warehouse.fact.read().select("predicted_delay_seconds")
    ) == to_multiset([(1,), (2,)])
    assert to_multiset(
        warehouse.report("capture_decisions").read().select("decision")
    ) == {("load",): 2}


def test_late_capture_is_processed_by_monitor_and_refresh_with_since(
    spark, silent, tmp_path
):
    def run_cli(*args) -> None:
        path_args = "--warehouse", tmp_path / "warehouse", "--source", silent
        assert main([*map(str, args + path_args)], spark) == 0

    def ingest(row: dict) -> None:
        write_captures(tmp_path / "landing", [row])
        run_cli("ingest", "--landing", tmp_path / "landing")

    ingest(update(-5, 1))
    run_cli("backfill")
    ingest(update(-205, 2))
    run_cli("follow", "capture-gaps")
    run_cli("refresh", "--as-of", "2026-11-02T13:00", "--since", "2026-11-02T09:35")
    query = """
        SELECT gap_seconds AS seconds FROM stream_capture_gaps
        UNION ALL SELECT predicted_delay_seconds FROM fact_full_refresh
    """
    run_cli("sql", query, "--output", tmp_path / "found")
    assert to_multiset(spark.read.parquet(str(tmp_path / "found"))) == to_multiset(
        [(12_000,), (1,), (2,)]
    )


def test_monitor_includes_archived_history(spark, tmp_path):
    source = make_small_network(updates=[update(-100), update(-50)]).write(
        tmp_path / "source"
    )
    path_args = ["--warehouse", str(tmp_path / "warehouse"), "--source", source]
    write_captures(tmp_path / "landing", [update(-30)])
    for command in (
        ["ingest", "--landing", str(tmp_path / "landing")],
        ["follow", "capture-gaps"],
    ):
        assert main(command + path_args, spark) == 0
    gaps_df = (
        Warehouse(spark, tmp_path / "warehouse").stream_table("capture_gaps").read()
    )
    assert to_multiset(gaps_df.select("gap_seconds")) == to_multiset([(3000,), (1200,)])


def test_monitor_processes_backlog_in_bounded_micro_batches(
    spark, silent, tmp_path, monkeypatch
):
    monkeypatch.setattr("railclock.cli.BYTES_PER_BATCH", 1)
    path_args = ["--warehouse", str(tmp_path / "warehouse"), "--source", silent]
    for minute in (-100, -30, -50):
        write_captures(tmp_path / "landing", [update(minute)])
        assert (
            main(["ingest", "--landing", str(tmp_path / "landing"), *path_args], spark)
            == 0
        )
    assert main(["follow", "capture-gaps", *path_args], spark) == 0
    gaps_table = Warehouse(spark, tmp_path / "warehouse").stream_table("capture_gaps")
    assert gaps_table.progress() >= 2
    assert to_multiset(gaps_table.read().select("gap_seconds")) == to_multiset(
        [(3000,), (1200,)]
    )


def test_cutover_prints_change_summary(spark, silent, tmp_path, capsys):
    network = make_small_network()
    del network.timetable["trips"][0]
    for _, _, name, content in network.delivery(1):
        save(tmp_path / "release" / name, content)
    path_args = ["--warehouse", str(tmp_path / "warehouse"), "--source", silent]
    assert main(["cut-over", str(tmp_path / "release"), *path_args], spark) == 0
    assert "|trips|2|1|0|1|" in capsys.readouterr().out.replace(" ", "")
    assert main(["compact", *path_args], spark) == 0


def test_load_timetable_from_single_directory_requires_all_files(spark, tmp_path):
    *other_files, (_, _, last_name, last_content) = make_small_network().delivery(1)
    for _, _, name, content in other_files:
        save(tmp_path / "gtfs" / name, content)
    command = [
        "load-timetable",
        "--files",
        str(tmp_path / "gtfs"),
        "--variant",
        "regular",
    ]
    command += ["--warehouse", str(tmp_path / "warehouse")]
    assert main(command, spark) == 1
    save(tmp_path / "gtfs" / last_name, last_content)
    assert main(command, spark) == 0


def test_failed_validation_returns_nonzero_exit_code(spark, awkward):
    assert main(["validate", "--source", awkward], spark) == 1


def test_query_rejects_unknown_entry_point(capsys):
    with pytest.raises(SystemExit):
        main(["query", "no_such_query"])
    assert "route_delay_summary" in capsys.readouterr().err
