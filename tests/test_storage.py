"""Tests for versioned tables, append-only tables and scratch folders."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from railclock.frames import create_local_dataframe
from railclock.storage import versions
from railclock.storage.journal import AppendOnlyTable
from railclock.storage.scratch import materialize, create_scratch_folder, scratch_scope
from railclock.storage.table import Table
from railclock.storage.versions import LAST_ATTEMPT_FILE, PUBLISHED_FILE
from tests.support import to_multiset

SCHEMA = "day bigint, label string"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), SCHEMA, col("day"))


def rows(table: Table, *values: tuple):
    return create_local_dataframe(table.spark, values, SCHEMA)


def test_replace_partitions_overwrites_selectively_and_replace_overwrites_all(table):
    assert not table.exists() and table.read().isEmpty()
    table.replace(rows(table, (-1, "old"), (2, "old"), (None, "old")))
    table.replace_partitions(rows(table, (3, "added"), (2, "added")))
    table.replace_partitions(rows(table, (2, "new"), (None, "new")))
    assert to_multiset(table.read()) == to_multiset(
        [(-1, "old"), (3, "added"), (2, "new"), (None, "new")]
    )
    assert to_multiset(
        table.read_partitions_of(rows(table, (None, "")))
    ) == to_multiset([(None, "new")])
    table.replace(rows(table))
    assert table.exists() and table.read().isEmpty()


def test_failed_write_leaves_table_unchanged_and_allows_retry(table):
    table.replace(rows(table, (1, "kept")), progress=4)
    table.replace(rows(table, (1, "half written")), progress=5)
    Path(table.folder(2), PUBLISHED_FILE).unlink()
    assert to_multiset(table.read()) == to_multiset([(1, "kept")])
    assert table.progress() == 4
    table.replace(rows(table, (1, "retried")), progress=5)
    assert to_multiset(table.read()) == to_multiset([(1, "retried")])


def test_current_version_lookup_avoids_listing_unless_last_attempt_file_is_truncated(
    table, monkeypatch
):
    for label in "abc":
        table.replace(rows(table, (1, label)))
    table.versions.begin()
    with monkeypatch.context() as patch:
        patch.setattr(versions, "list_names", None)
        assert table.current().number == 3
        assert table.versions.begin() == 5
    Path(table.path, LAST_ATTEMPT_FILE).write_text("000")
    assert table.current().number == 3


def test_changed_since_reports_written_and_cleared_partitions(table):
    table.replace(rows(table, (1, "a"), (2, "a"), (3, "a")))
    table.replace_partitions(rows(table, (2, "b"), (4, "b")), also=[3])
    assert to_multiset(table.read()) == to_multiset([(1, "a"), (2, "b"), (4, "b")])
    assert [table.changed_since(version) for version in range(3)] == [
        None,
        {2, 3, 4},
        set(),
    ]


def test_reads_have_snapshot_isolation(table):
    table.replace(rows(table, (1, "old")))
    snapshot_df = table.read()
    table.replace(rows(table, (1, "new")))
    assert to_multiset(snapshot_df) == to_multiset([(1, "old")])


def test_only_versions_without_current_rows_are_superseded(table):
    table.replace(rows(table, (1, "a")))
    table.replace(rows(table, (1, "b"), (2, "b")))
    table.replace_partitions(rows(table, (2, "c")))
    table.replace_partitions(rows(table, (2, "d")))
    table.replace_partitions(rows(table))
    assert table.superseded() == [table.folder(1), table.folder(3)]


def test_table_is_relocatable_without_superseded_versions(table, tmp_path):
    table.replace(rows(table, (1, "hidden")))
    table.replace(rows(table, (2, "a")))
    table.replace_partitions(rows(table, (2, "b"), (3, "b")))
    table.replace_partitions(rows(table, (3, "c")))
    assert table.superseded() == [table.folder(1), table.folder(2)]
    for excluded_path in table.superseded():
        copy_path = tmp_path / f"without_{Path(excluded_path).name}"
        shutil.copytree(
            table.path,
            copy_path,
            ignore=shutil.ignore_patterns(Path(excluded_path).name),
        )
        assert to_multiset(Table(table.spark, str(copy_path)).read()) == to_multiset(
            [(2, "b"), (3, "c")]
        )


def test_append_only_table_preserves_all_rows_and_column_order(table, tmp_path):
    journal = AppendOnlyTable(table.spark, str(tmp_path / "journal"), SCHEMA, ["day"])
    assert journal.read().isEmpty()
    journal.append(rows(table))
    assert journal.read().isEmpty()
    journal.append(rows(table, (1, "a"), (None, "a")))
    journal.append(rows(table, (1, "a")))
    assert to_multiset(journal.read()) == to_multiset([(1, "a"), (1, "a"), (None, "a")])


def test_reading_missing_table_without_schema_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_folders(
    spark, tmp_path
):
    stub_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": str(tmp_path)},
        sparkContext=spark.sparkContext,
        _jvm=spark._jvm,
        _jsc=spark._jsc,
    )
    (tmp_path / "of_another_job").mkdir()
    with scratch_scope():
        assert Path(create_scratch_folder(stub_session)).parent == tmp_path
        assert materialize(spark.range(3)).count() == 3
    assert [entry.name for entry in tmp_path.iterdir()] == ["of_another_job"]


def test_scratch_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=stub_context))
