"""Tests for query entry points and parity with their SQL definitions."""

import pytest

from railclock.queries.catalog import get_entry_points
from railclock.queries.definitions import list_definition_names, load_definition

ENTRY_POINTS = get_entry_points()
SQL_DEFINED_NAMES = [name for name in ENTRY_POINTS if name in list_definition_names()]

CASES = [
    (dataset, name) for dataset in ("awkward", "sample") for name in SQL_DEFINED_NAMES
]


def test_all_entry_points_have_docstrings():
    assert [
        name for name, function in ENTRY_POINTS.items() if not function.__doc__
    ] == []
