"""Validation of a table against its declared schema before it is written."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame


class ColumnComparison(NamedTuple):
    """Result for one column. ``status`` is ``ok``, ``type_mismatch``, ``missing`` or ``undeclared``."""

    column_name: str
    declared_type: str | None
    actual_type: str | None
    status: str


class SchemaMismatchError(TypeError):
    """Raised when a DataFrame does not match its declared schema."""


def compare_schema(
    df: DataFrame, declared_schema: Mapping[str, str]
) -> list[ColumnComparison]:
    """Compare every column in the declared or actual schema, ignoring order and nullability."""
    actual_schema = dict(df.dtypes)
    comparisons = []
    for name in {**declared_schema, **actual_schema}:
        if name not in actual_schema:
            status = "missing"
        elif name not in declared_schema:
            status = "undeclared"
        else:
            status = (
                "ok"
                if declared_schema[name] == actual_schema[name]
                else "type_mismatch"
            )
        comparisons.append(
            ColumnComparison(
                name, declared_schema.get(name), actual_schema.get(name), status
            )
        )
    return comparisons


def require_schema(df: DataFrame, declared_schema: Mapping[str, str]) -> None:
    """Raise :class:`SchemaMismatchError` unless ``df`` matches the declared schema."""
    mismatches = [
        result
        for result in compare_schema(df, declared_schema)
        if result.status != "ok"
    ]
    if mismatches:
        raise SchemaMismatchError(
            "; ".join(
                f"{mismatch.column_name}: declared {mismatch.declared_type}, found {mismatch.actual_type}"
                for mismatch in mismatches
            )
        )
